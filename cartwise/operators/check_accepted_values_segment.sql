-- Segment labels outside the seven defined.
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
rfm AS (
    SELECT customer_id, gender, age_band, tenure_segment,
           CAST(date_diff('day', max(basket_date), DATE '2019-06-19') AS BIGINT) AS recency_days,
           CAST(count(DISTINCT basket_date) AS BIGINT) AS frequency,
           CAST(sum(basket_count) AS BIGINT) AS monetary_value,
           min(basket_date) AS first_purchase_date, max(basket_date) AS last_purchase_date,
           CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products_purchased,
           CAST(count(DISTINCT basket_id) AS BIGINT) AS total_transactions
    FROM enrich
    GROUP BY customer_id, gender, age_band, tenure_segment
),
scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id ASC NULLS FIRST, gender ASC NULLS FIRST, age_band ASC NULLS FIRST, tenure_segment ASC NULLS FIRST) AS BIGINT) AS recency_score,
           CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST, gender ASC NULLS FIRST, age_band ASC NULLS FIRST, tenure_segment ASC NULLS FIRST) AS BIGINT) AS frequency_score,
           CAST(ntile(5) OVER (ORDER BY monetary_value ASC NULLS FIRST, customer_id ASC NULLS FIRST, gender ASC NULLS FIRST, age_band ASC NULLS FIRST, tenure_segment ASC NULLS FIRST) AS BIGINT) AS monetary_score
    FROM rfm
),
segments AS (
    SELECT customer_id, gender, age_band, tenure_segment, first_purchase_date, last_purchase_date,
           recency_days, frequency, monetary_value, unique_products_purchased, total_transactions,
           recency_score, frequency_score, monetary_score,
           round(CAST(recency_score + frequency_score + monetary_score AS DOUBLE) / 3 * 10) / 10 + 0.0 AS rfm_combined_score,
           CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champion'
                WHEN frequency_score >= 4 THEN 'Loyal Customer'
                WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'Promising'
                WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'Potential Loyalist'
                WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
                WHEN recency_score = 1 THEN 'Lost'
                ELSE 'Needs Attention' END AS rfm_segment
    FROM scored
)
SELECT rfm_segment AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM segments
WHERE rfm_segment NOT IN ('Champion', 'Loyal Customer', 'Promising', 'Potential Loyalist', 'At Risk', 'Lost', 'Needs Attention')
GROUP BY rfm_segment
