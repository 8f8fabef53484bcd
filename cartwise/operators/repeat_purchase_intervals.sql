-- Purchase days and gaps per buyer.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
days AS (
    SELECT DISTINCT customer_id, basket_date FROM clean_baskets WHERE basket_date <= DATE '2019-06-19'
),
gaps AS (
    SELECT *, date_diff('day', lag(basket_date) OVER (PARTITION BY customer_id ORDER BY basket_date), basket_date) AS gap
    FROM days
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days, min(basket_date) AS first_date, max(basket_date) AS last_date,
       CASE WHEN count(*) > 1 THEN CAST(date_diff('day', min(basket_date), max(basket_date)) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days,
       CAST(max(gap) AS BIGINT) AS max_gap_days
FROM gaps GROUP BY customer_id
