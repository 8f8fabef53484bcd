-- On-time daily totals and late-row counts.
WITH rows_ AS (
    SELECT *, timezone('UTC', received_at) >= CAST(basket_date AS TIMESTAMP) + INTERVAL 7 DAY AS late,
           md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-' || strftime(basket_date, '%Y-%m-%d')) AS basket_id
    FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
)
SELECT basket_date, CAST(count(DISTINCT basket_id) FILTER (WHERE NOT late) AS BIGINT) AS total_transactions,
       CAST(count(DISTINCT customer_id) FILTER (WHERE NOT late) AS BIGINT) AS unique_customers,
       CAST(sum(basket_count) FILTER (WHERE NOT late) AS BIGINT) AS total_items_sold,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM rows_ GROUP BY basket_date
