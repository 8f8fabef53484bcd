-- Days from the first basket date up to the last date on or before the cutoff.
WITH bounds AS (
    SELECT min(basket_date) AS lo, max(basket_date) FILTER (WHERE basket_date <= DATE '2019-06-19') + 1 AS hi
    FROM basket_lines
)
SELECT CAST(d AS DATE) AS calendar_date
FROM bounds, range(lo, hi, INTERVAL 1 DAY) AS r(d)
WHERE lo IS NOT NULL AND hi IS NOT NULL AND hi > lo
