-- Running totals per product.
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(basket_count) AS BIGINT) AS items,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers, max(received_at) AS last_received_at
FROM basket_lines WHERE product_id IS NOT NULL GROUP BY product_id
