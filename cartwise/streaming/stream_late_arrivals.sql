-- Lines received a week or more after their purchase day.
SELECT customer_id, product_id, basket_date, basket_count, received_at, batch_file,
       CAST(floor((epoch_us(timezone('UTC', received_at)) - epoch_us(CAST(basket_date AS TIMESTAMP))) / 86400000000) AS BIGINT) AS lateness_days
FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL AND timezone('UTC', received_at) >= CAST(basket_date AS TIMESTAMP) + INTERVAL 7 DAY
