-- Affinity within each calendar month.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
monthly_lines AS (
    SELECT CAST(year(basket_date) AS BIGINT) AS purchase_year, CAST(month(basket_date) AS BIGINT) AS purchase_month,
           customer_id, basket_date, product_id
    FROM clean_baskets
),
items AS (
    SELECT DISTINCT purchase_year, purchase_month, customer_id, basket_date, product_id FROM monthly_lines
),
n AS (
    SELECT purchase_year, purchase_month, count(*) AS n_baskets FROM (SELECT DISTINCT purchase_year, purchase_month, customer_id, basket_date FROM items) t
    GROUP BY purchase_year, purchase_month
),
c AS (
    SELECT purchase_year, purchase_month, product_id, count(*) AS cnt FROM items GROUP BY purchase_year, purchase_month, product_id
),
pairs AS (
    SELECT a.purchase_year, a.purchase_month, a.product_id AS product_a, b.product_id AS product_b, count(*) AS co
    FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.basket_date = b.basket_date AND a.purchase_year = b.purchase_year AND a.purchase_month = b.purchase_month
     AND a.product_id < b.product_id
    GROUP BY a.purchase_year, a.purchase_month, a.product_id, b.product_id
    HAVING count(*) >= 10
),
scored AS (
    SELECT p.purchase_year, p.purchase_month, p.product_a, p.product_b, CAST(p.co AS BIGINT) AS co_purchases,
           round(CAST(p.co AS DOUBLE) * 100 / n.n_baskets * 10000) / 10000 AS support_pct,
           round((CAST(p.co AS DOUBLE) / n.n_baskets) / ((CAST(ca.cnt AS DOUBLE) / n.n_baskets) * (CAST(cb.cnt AS DOUBLE) / n.n_baskets)) * 100) / 100 AS lift
    FROM pairs p
    JOIN c ca ON ca.product_id = p.product_a AND ca.purchase_year = p.purchase_year AND ca.purchase_month = p.purchase_month
    JOIN c cb ON cb.product_id = p.product_b AND cb.purchase_year = p.purchase_year AND cb.purchase_month = p.purchase_month
    JOIN n ON n.purchase_year = p.purchase_year AND n.purchase_month = p.purchase_month
),
affinity AS (
    SELECT *, CASE WHEN lift >= 2 THEN 'Strong Affinity' WHEN lift >= 1.5 THEN 'Moderate Affinity'
                   ELSE 'Weak Affinity' END AS affinity_label
    FROM scored
)
SELECT purchase_year, purchase_month, product_a, product_b, co_purchases, support_pct, lift, affinity_label FROM affinity
