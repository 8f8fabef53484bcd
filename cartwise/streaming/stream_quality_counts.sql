-- Check failures and repeated rows per delivery file.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, product_id, basket_date, basket_count
                                 ORDER BY received_at, batch_file) AS r
    FROM basket_lines
)
SELECT batch_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT (customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL)) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE basket_count IS NULL) AS BIGINT) AS null_count_rows,
       CAST(count(*) FILTER (WHERE basket_count < 2) AS BIGINT) AS below_minimum_rows,
       CAST(count(*) FILTER (WHERE basket_date > DATE '2019-06-19') AS BIGINT) AS future_date_rows,
       CAST(count(*) FILTER (WHERE r > 1) AS BIGINT) AS repeat_rows
FROM ranked GROUP BY batch_file
