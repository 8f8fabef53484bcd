-- Weekly cohorts and retention.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
weeks AS (
    SELECT DISTINCT customer_id, CAST(basket_date - CAST(dayofweek(basket_date) AS INTEGER) AS DATE) AS week
    FROM clean_baskets WHERE basket_date <= DATE '2019-06-19'
),
cohort AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS BIGINT) AS weeks_since,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       round(CAST(count(*) AS DOUBLE) * 100 / s.cohort_size * 10) / 10 AS retention_pct
FROM weeks w JOIN cohort c USING (customer_id) JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, weeks_since, s.cohort_size
