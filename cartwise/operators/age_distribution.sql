-- Customers and mean tenure per age band.
WITH trimmed AS (
    SELECT *, regexp_replace(sex, '^[\x{09}-\x{0D}\x{85}\pZ]+|[\x{09}-\x{0D}\x{85}\pZ]+$', '', 'g') AS s
    FROM customer_profiles
    WHERE customer_id IS NOT NULL
),
clean_customers AS (
    SELECT customer_id,
           CASE WHEN upper(s) = 'MALE' THEN 'Male'
                WHEN upper(s) = 'FEMALE' THEN 'Female'
                WHEN s = 'kvkktalepsilindi' THEN 'GDPR_Deleted'
                ELSE 'Unknown' END AS gender,
           coalesce(s = 'kvkktalepsilindi', false) AS is_gdpr_deleted,
           CASE WHEN customer_age BETWEEN 18 AND 100 THEN CAST(round(customer_age) AS BIGINT) END AS customer_age,
           CASE WHEN customer_age BETWEEN 18 AND 24 THEN '18-24'
                WHEN customer_age BETWEEN 25 AND 34 THEN '25-34'
                WHEN customer_age BETWEEN 35 AND 44 THEN '35-44'
                WHEN customer_age BETWEEN 45 AND 54 THEN '45-54'
                WHEN customer_age BETWEEN 55 AND 64 THEN '55-64'
                WHEN customer_age >= 65 THEN '65+'
                ELSE 'Unknown' END AS age_band,
           tenure AS tenure_days,
           CASE WHEN tenure <= 30 THEN 'New (≤30 days)'
                WHEN tenure <= 60 THEN 'Growing (31-60 days)'
                WHEN tenure <= 90 THEN 'Established (61-90 days)'
                ELSE 'Loyal (90+ days)' END AS tenure_segment
    FROM trimmed
)
SELECT age_band, CAST(count(*) AS BIGINT) AS customers, round(avg(tenure_days)) AS avg_tenure_days
FROM clean_customers WHERE customer_age IS NOT NULL GROUP BY age_band
