-- What maintenance leaves of each landing day, without the numbers of files.
WITH days AS (
    SELECT (timezone('UTC', landed_at) + INTERVAL 330 MINUTE)::DATE AS landing_date,
        count(*) AS row_count, coalesce(sum(order_total), 0) AS total
    FROM order_events GROUP BY ALL
),
judged AS (
    SELECT *, CASE max(landing_date) OVER () - landing_date
        WHEN 0 THEN 'OPEN' WHEN 1 THEN 'COMPACTED' ELSE 'EXPIRED' END AS action
    FROM days
)
SELECT landing_date, action, row_count AS rows_before,
    if(action = 'EXPIRED', 0, row_count) AS rows_after,
    if(action = 'EXPIRED', 0, total) AS total_after
FROM judged
