-- Baskets per number of distinct products.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
summary AS (
    SELECT customer_id, basket_date, count(DISTINCT product_id) AS products FROM clean_baskets GROUP BY ALL
)
SELECT CAST(products AS BIGINT) AS products, CAST(count(*) AS BIGINT) AS baskets,
       round(CAST(count(*) AS DOUBLE) * 100 / (SELECT count(*) FROM summary) * 100) / 100 AS share_pct,
       CAST(count(*) * products * (products - 1) / 2 AS BIGINT) AS pairs
FROM summary GROUP BY products
