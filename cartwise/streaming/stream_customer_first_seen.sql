-- First arrival and least purchase date per buyer.
WITH rows_ AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at, batch_file) AS r,
           min(basket_date) OVER (PARTITION BY customer_id) AS first_basket_date
    FROM basket_lines WHERE customer_id IS NOT NULL AND basket_date IS NOT NULL
)
SELECT customer_id, received_at AS first_received_at, batch_file AS first_batch_file, first_basket_date
FROM rows_ WHERE r = 1
