-- Monthly sales with change from the previous calendar month.
WITH clean_baskets AS (
    SELECT md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-'
               || strftime(basket_date, '%Y-%m-%d')) AS basket_id,
           customer_id, product_id, basket_date, basket_count
    FROM basket_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
monthly AS (
    SELECT CAST(year(basket_date) AS BIGINT) AS purchase_year, CAST(month(basket_date) AS BIGINT) AS purchase_month,
           count(DISTINCT basket_id) AS t, count(DISTINCT customer_id) AS u, count(DISTINCT product_id) AS p,
           sum(basket_count) AS i, avg(basket_count) AS a
    FROM clean_baskets GROUP BY ALL
)
SELECT m.purchase_year, m.purchase_month, CAST(m.t AS BIGINT) AS total_transactions, CAST(m.u AS BIGINT) AS unique_customers,
       CAST(m.p AS BIGINT) AS unique_products, CAST(m.i AS BIGINT) AS total_items_sold,
       round(m.a * 100) / 100 AS avg_basket_size, CAST(prev.t AS BIGINT) AS prev_month_transactions,
       round((CAST(m.t AS DOUBLE) - prev.t) / prev.t * 100 * 10) / 10 + 0.0 AS mom_pct_change
FROM monthly m LEFT JOIN monthly prev
  ON prev.purchase_year * 12 + prev.purchase_month + 1 = m.purchase_year * 12 + m.purchase_month
