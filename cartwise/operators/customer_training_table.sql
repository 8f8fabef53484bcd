-- What was known of each buyer at the start of five months, and whether it bought in the 31 days after.
WITH snapshots AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2019-05-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot),
lines AS (SELECT * FROM basket_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND basket_date IS NOT NULL),
known AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot, customer_id, product_id, basket_date
                                     ORDER BY received_at DESC, batch_file DESC, basket_count DESC NULLS LAST) AS r
        FROM snapshots JOIN lines ON received_at < CAST(snapshot AS TIMESTAMPTZ) AND basket_date < snapshot) WHERE r = 1
)
SELECT snapshot, customer_id, count(*) AS lines, count(DISTINCT basket_date) AS purchase_days,
       count(DISTINCT basket_date) FILTER (basket_date >= snapshot - 30) AS recent_days, count(DISTINCT product_id) AS products,
       CAST(sum(basket_count) AS BIGINT) AS items, min(snapshot - basket_date) AS days_since_last,
       EXISTS (SELECT 1 FROM lines l WHERE l.customer_id = k.customer_id AND l.basket_date >= k.snapshot AND l.basket_date < k.snapshot + 31) AS bought_next
FROM known k GROUP BY snapshot, customer_id
