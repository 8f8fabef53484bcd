-- Clean lines with the last profile version that began on or before the purchase day.
WITH export AS (
    SELECT customer_id, sex, customer_age, tenure FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY sex ASC NULLS FIRST, customer_age ASC NULLS FIRST, tenure ASC NULLS FIRST) AS r
        FROM customer_profiles WHERE customer_id IS NOT NULL) WHERE r = 1
),
candidates AS (
    SELECT *, 0 AS kind, CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS change_id FROM export
    UNION ALL
    SELECT customer_id, sex, customer_age, tenure, 1, changed_at, change_id FROM profile_changes
),
kept AS (
    SELECT *, row_number() OVER w = 1 OR (sex, customer_age, tenure) IS DISTINCT FROM
              (lag(sex) OVER w, lag(customer_age) OVER w, lag(tenure) OVER w) AS keep
    FROM candidates WINDOW w AS (PARTITION BY customer_id ORDER BY kind, valid_from, change_id)
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY kind, valid_from, change_id) AS version,
           regexp_replace(sex, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS code
    FROM kept WHERE keep
),
lines AS (
    SELECT *, row_number() OVER () AS n FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
found AS (
    SELECT l.n, max(v.version) AS version FROM lines l JOIN versions v
    ON l.customer_id = v.customer_id AND (v.valid_from IS NULL OR CAST(v.valid_from AS DATE) <= l.basket_date) GROUP BY l.n
)
SELECT md5(concat_ws('-', l.customer_id, l.product_id, l.basket_date)) AS basket_id, l.customer_id, l.product_id, l.basket_date, l.basket_count,
       f.version AS profile_version,
       CASE WHEN f.version IS NULL THEN NULL WHEN upper(code) = 'MALE' THEN 'Male' WHEN upper(code) = 'FEMALE' THEN 'Female'
            WHEN code = 'kvkktalepsilindi' THEN 'GDPR_Deleted' ELSE 'Unknown' END AS gender,
       CASE WHEN f.version IS NOT NULL THEN coalesce(code = 'kvkktalepsilindi', false) END AS is_gdpr_deleted,
       CASE WHEN v.customer_age BETWEEN 18 AND 100 THEN CAST(floor(v.customer_age + 0.5) AS BIGINT) END AS customer_age,
       CASE WHEN f.version IS NULL THEN NULL WHEN v.customer_age BETWEEN 18 AND 24 THEN '18-24' WHEN v.customer_age BETWEEN 25 AND 34 THEN '25-34'
            WHEN v.customer_age BETWEEN 35 AND 44 THEN '35-44' WHEN v.customer_age BETWEEN 45 AND 54 THEN '45-54'
            WHEN v.customer_age BETWEEN 55 AND 64 THEN '55-64' WHEN v.customer_age >= 65 THEN '65+' ELSE 'Unknown' END AS age_band,
       v.tenure AS tenure_days,
       CASE WHEN f.version IS NULL THEN NULL WHEN v.tenure <= 30 THEN 'New (≤30 days)' WHEN v.tenure <= 60 THEN 'Growing (31-60 days)'
            WHEN v.tenure <= 90 THEN 'Established (61-90 days)' ELSE 'Loyal (90+ days)' END AS tenure_segment
FROM lines l LEFT JOIN found f USING (n) LEFT JOIN versions v ON v.customer_id = l.customer_id AND v.version = f.version
