-- Distinct buyers of every period of whole months.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2018-11-01', DATE '2019-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
periods AS (SELECT a.month AS period_start, last_day(b.month) AS period_end FROM months a JOIN months b ON b.month >= a.month)
SELECT period_start, period_end, count(DISTINCT customer_id) AS buyers
FROM periods LEFT JOIN (SELECT customer_id, basket_date FROM basket_lines WHERE product_id IS NOT NULL) l
ON l.basket_date BETWEEN period_start AND period_end
GROUP BY ALL
