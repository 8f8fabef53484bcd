-- Raw ages that are zero or negative.
SELECT customer_age AS failing_value, CAST(count(*) AS BIGINT) AS row_count FROM customer_profiles
WHERE customer_age <= 0 GROUP BY customer_age
