-- Raw sex values outside the documented codes.
SELECT sex AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM customer_profiles
WHERE sex IS NOT NULL AND sex NOT IN ('Male', 'Female', 'UNKNOWN', 'kvkktalepsilindi') GROUP BY sex
