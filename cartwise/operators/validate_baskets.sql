-- Every raw line with the first rule it fails.
SELECT customer_id, product_id, basket_date, basket_count, received_at, batch_file,
       CASE WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN product_id IS NULL THEN 'null_product_id'
            WHEN basket_date IS NULL THEN 'null_basket_date'
            WHEN basket_count IS NULL THEN 'null_basket_count'
            WHEN basket_count < 2 THEN 'count_below_minimum'
            WHEN basket_date > DATE '2019-06-19' THEN 'future_date' END AS reject_reason
FROM basket_lines
