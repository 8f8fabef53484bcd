-- One row per basket.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
)
SELECT customer_id, basket_date, CAST(count(DISTINCT basket_id) AS BIGINT) AS lines,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products, CAST(sum(basket_count) AS BIGINT) AS items,
       CAST(count(*) AS BIGINT) AS rows
FROM clean_baskets GROUP BY customer_id, basket_date
