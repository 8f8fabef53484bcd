-- Product sales per purchase day, from the latest row of each line.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, product_id, basket_date
                                     ORDER BY received_at DESC, batch_file DESC, basket_count DESC NULLS LAST) AS r
        FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL) WHERE r = 1
)
SELECT basket_date, product_id, count(*) AS buyers, CAST(sum(basket_count) AS BIGINT) AS items,
       max(max(CAST(received_at AS DATE))) OVER (PARTITION BY basket_date) AS last_batch
FROM latest GROUP BY basket_date, product_id
