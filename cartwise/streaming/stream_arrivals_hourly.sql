-- Arrivals per UTC hour.
SELECT date_trunc('hour', timezone('UTC', received_at)) AS window_start,
       date_trunc('hour', timezone('UTC', received_at)) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT batch_file) AS BIGINT) AS files,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE timezone('UTC', received_at) >= CAST(basket_date AS TIMESTAMP) + INTERVAL 7 DAY) AS BIGINT) AS late_rows
FROM basket_lines GROUP BY ALL
