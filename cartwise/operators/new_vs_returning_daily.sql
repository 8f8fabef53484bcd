-- First-time and returning buyers per day.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
days AS (SELECT DISTINCT customer_id, basket_date FROM clean_baskets),
firsts AS (SELECT customer_id, min(basket_date) AS fd FROM days GROUP BY customer_id),
per_day AS (
    SELECT d.basket_date, count(*) FILTER (WHERE d.basket_date = f.fd) AS n, count(*) FILTER (WHERE d.basket_date > f.fd) AS r
    FROM days d JOIN firsts f USING (customer_id) GROUP BY d.basket_date
)
SELECT basket_date, CAST(n AS BIGINT) AS new_customers, CAST(r AS BIGINT) AS returning_customers,
       CAST(sum(n) OVER (ORDER BY basket_date) AS BIGINT) AS cumulative_customers
FROM per_day
