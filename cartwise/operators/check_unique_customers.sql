-- Customer ids on two or more export rows.
SELECT customer_id AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM customer_profiles WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
