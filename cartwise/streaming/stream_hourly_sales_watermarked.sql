-- Sales of each hour in which lines arrived.
SELECT date_trunc('hour', received_at) AS window_start, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT (customer_id, product_id, basket_date)) AS lines, count(DISTINCT customer_id) AS buyers,
       CAST(sum(basket_count) AS BIGINT) AS items
FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
GROUP BY ALL
