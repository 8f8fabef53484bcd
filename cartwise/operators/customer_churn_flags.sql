-- Buyers who have been away for longer than their mean gap between purchase days.
WITH days AS (
    SELECT DISTINCT customer_id, basket_date FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date <= DATE '2019-06-19'
),
gaps AS (SELECT *, basket_date - lag(basket_date) OVER (PARTITION BY customer_id ORDER BY basket_date) AS gap FROM days)
SELECT customer_id, max(basket_date) AS last_purchase_date, DATE '2019-06-19' - max(basket_date) AS days_since_last,
       avg(gap) AS usual_gap_days, DATE '2019-06-19' - max(basket_date) > avg(gap) AS is_overdue
FROM gaps GROUP BY customer_id
