-- Rows, originals and duplicates per minute.
WITH valid AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
        AS original
    FROM valid
)
SELECT time_bucket(INTERVAL 1 MINUTE, order_ts) AS window_start, count(*) AS row_count,
    count(*) FILTER (original) AS order_count, count(*) FILTER (NOT original) AS duplicate_count,
    coalesce(sum(order_total), 0) AS raw_total,
    coalesce(sum(order_total) FILTER (original), 0) AS deduped_total
FROM ranked GROUP BY ALL
