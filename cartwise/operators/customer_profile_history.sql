-- Profile versions with validity intervals.
WITH export AS (
    SELECT customer_id, sex, customer_age, tenure FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY sex ASC NULLS FIRST, customer_age ASC NULLS FIRST, tenure ASC NULLS FIRST) AS r
        FROM customer_profiles WHERE customer_id IS NOT NULL) WHERE r = 1
),
latest AS (
    SELECT customer_id, sex, customer_age, tenure, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS r
        FROM profile_changes) WHERE r = 1
),
cands AS (
    SELECT customer_id, sex, customer_age, tenure, 0 AS kind, CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS cid FROM export
    UNION ALL
    SELECT customer_id, sex, customer_age, tenure, 1, changed_at, change_id FROM profile_changes
),
marked AS (
    SELECT *, row_number() OVER w = 1
              OR (sex IS DISTINCT FROM lag(sex) OVER w) OR (customer_age IS DISTINCT FROM lag(customer_age) OVER w)
              OR (tenure IS DISTINCT FROM lag(tenure) OVER w) AS keep
    FROM cands WINDOW w AS (PARTITION BY customer_id ORDER BY kind, valid_from, cid)
)
SELECT customer_id, CAST(row_number() OVER w AS BIGINT) AS version, sex, customer_age, tenure, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(kind) OVER w IS NULL AS is_current
FROM marked WHERE keep WINDOW w AS (PARTITION BY customer_id ORDER BY kind, valid_from, cid)
