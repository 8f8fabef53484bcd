-- Current customer table after every change.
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
)
SELECT coalesce(l.customer_id, e.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NOT NULL THEN l.sex ELSE e.sex END AS sex,
       CASE WHEN l.customer_id IS NOT NULL THEN l.customer_age ELSE e.customer_age END AS customer_age,
       CASE WHEN l.customer_id IS NOT NULL THEN l.tenure ELSE e.tenure END AS tenure,
       l.changed_at AS updated_at
FROM export e FULL OUTER JOIN latest l ON e.customer_id = l.customer_id
