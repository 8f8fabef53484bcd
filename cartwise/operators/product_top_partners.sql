-- Five strongest partners per product by lift.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
trimmed AS (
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
),
enrich AS (
    SELECT b.basket_id, b.customer_id, b.product_id, b.basket_date,
           CAST(year(b.basket_date) AS BIGINT) AS purchase_year,
           CAST(month(b.basket_date) AS BIGINT) AS purchase_month,
           CAST(strftime(b.basket_date, '%U') AS BIGINT) AS purchase_week,
           CAST(dayofweek(b.basket_date) + 1 AS BIGINT) AS day_of_week,
           dayname(b.basket_date) AS day_name,
           b.basket_count, c.gender, c.customer_age, c.age_band, c.tenure_days, c.tenure_segment,
           c.is_gdpr_deleted, c.customer_id IS NOT NULL AS has_customer_profile
    FROM clean_baskets b LEFT JOIN clean_customers c ON b.customer_id = c.customer_id
),
items AS (
    SELECT DISTINCT customer_id, basket_date, product_id FROM enrich
),
n AS (
    SELECT count(*) AS n_baskets FROM (SELECT DISTINCT customer_id, basket_date FROM items) t
    
),
c AS (
    SELECT product_id, count(*) AS cnt FROM items GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co
    FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.basket_date = b.basket_date
     AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING count(*) >= 10
),
scored AS (
    SELECT p.product_a, p.product_b, CAST(p.co AS BIGINT) AS co_purchases,
           round(CAST(p.co AS DOUBLE) * 100 / n.n_baskets * 10000) / 10000 AS support_pct,
           round((CAST(p.co AS DOUBLE) / n.n_baskets) / ((CAST(ca.cnt AS DOUBLE) / n.n_baskets) * (CAST(cb.cnt AS DOUBLE) / n.n_baskets)) * 100) / 100 AS lift
    FROM pairs p
    JOIN c ca ON ca.product_id = p.product_a
    JOIN c cb ON cb.product_id = p.product_b
    CROSS JOIN n
),
affinity AS (
    SELECT *, CASE WHEN lift >= 2 THEN 'Strong Affinity' WHEN lift >= 1.5 THEN 'Moderate Affinity'
                   ELSE 'Weak Affinity' END AS affinity_label
    FROM scored
),
edges AS (
    SELECT product_a AS product_id, product_b AS partner_id, lift, co_purchases FROM affinity
    UNION ALL
    SELECT product_b, product_a, lift, co_purchases FROM affinity
)
SELECT product_id, partner_rank, partner_id, lift, co_purchases FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, co_purchases DESC, partner_id) AS BIGINT) AS partner_rank
    FROM edges) WHERE partner_rank <= 5
