-- The line table after every delivery: per line key the last arrival wins.
SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-' || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
       customer_id, product_id, basket_date, basket_count, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, product_id, basket_date
                                 ORDER BY received_at DESC, batch_file DESC, basket_count DESC NULLS LAST) AS r
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
) WHERE r = 1
