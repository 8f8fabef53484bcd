-- Every day of the range, zeros on days without sales.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
days AS (
    SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2018-11-20', DATE '2019-06-20', INTERVAL 1 DAY) AS r(d)
),
daily AS (
    SELECT basket_date AS calendar_date, count(DISTINCT basket_id) AS t, count(DISTINCT customer_id) AS u,
           sum(basket_count) AS i
    FROM clean_baskets WHERE basket_date >= DATE '2018-11-20' AND basket_date < DATE '2019-06-20' GROUP BY 1
),
filled AS (
    SELECT calendar_date, CAST(coalesce(t, 0) AS BIGINT) AS total_transactions,
           CAST(coalesce(u, 0) AS BIGINT) AS unique_customers, CAST(coalesce(i, 0) AS BIGINT) AS total_items_sold
    FROM days LEFT JOIN daily USING (calendar_date)
)
SELECT *, avg(total_transactions) OVER (ORDER BY calendar_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_transactions,
       CAST(sum(total_items_sold) OVER (ORDER BY calendar_date) AS BIGINT) AS cumulative_items_sold
FROM filled
