-- Seven-day windows advancing one day.
WITH rows_ AS (
    SELECT *, md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-' || strftime(basket_date, '%Y-%m-%d')) AS basket_id
    FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
spread AS (
    SELECT CAST(basket_date - CAST(k AS INTEGER) AS DATE) AS window_start, basket_id, customer_id, basket_count
    FROM rows_, range(0, 7) AS t(k)
)
SELECT window_start, CAST(window_start + 7 AS DATE) AS window_end, CAST(count(DISTINCT basket_id) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers, CAST(sum(basket_count) AS BIGINT) AS items
FROM spread GROUP BY window_start
