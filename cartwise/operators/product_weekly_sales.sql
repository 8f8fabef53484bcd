-- Per product and week, with the week's volume rank.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
weekly AS (
    SELECT product_id, CAST(year(basket_date) AS BIGINT) AS purchase_year,
           CAST(strftime(basket_date, '%U') AS BIGINT) AS purchase_week,
           CAST(count(DISTINCT basket_id) AS BIGINT) AS lines, CAST(sum(basket_count) AS BIGINT) AS items,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers
    FROM clean_baskets GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY purchase_year, purchase_week ORDER BY items DESC NULLS LAST) AS BIGINT) AS week_rank
FROM weekly
