-- Kept lines: earliest arrival of each (customer, product, date, count).
SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-' || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
       customer_id, product_id, basket_date, basket_count, min(received_at) AS received_at
FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
GROUP BY customer_id, product_id, basket_date, basket_count
