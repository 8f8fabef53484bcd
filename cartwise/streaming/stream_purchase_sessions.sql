-- Shopping spells: purchase days at most seven days apart.
WITH rows_ AS (
    SELECT *, md5(CAST(customer_id AS VARCHAR) || '-' || CAST(product_id AS VARCHAR) || '-' || strftime(basket_date, '%Y-%m-%d')) AS basket_id
    FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL
),
days AS (
    SELECT customer_id, basket_date, count(DISTINCT basket_id) AS lines, sum(basket_count) AS items FROM rows_ GROUP BY ALL
),
starts AS (
    SELECT *, CASE WHEN date_diff('day', lag(basket_date) OVER w, basket_date) <= 7 THEN 0 ELSE 1 END AS new_spell
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY basket_date)
),
marked AS (
    SELECT *, sum(new_spell) OVER (PARTITION BY customer_id ORDER BY basket_date) AS s FROM starts
)
SELECT customer_id, min(basket_date) AS session_start, max(basket_date) AS session_end,
       CAST(count(*) AS BIGINT) AS purchase_days, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(items) AS BIGINT) AS items
FROM marked GROUP BY customer_id, s
