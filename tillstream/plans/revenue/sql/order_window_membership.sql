-- Every window that holds each order, for two pairs of length and slide.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
candidates AS (
    SELECT order_id, order_ts, length_seconds, slide_seconds,
        time_bucket(to_seconds(slide_seconds), order_ts)
            - to_seconds(unnest(range(0, length_seconds, slide_seconds))) AS window_start
    FROM (
        SELECT *, unnest([120, 600]) AS length_seconds, unnest([30, 300]) AS slide_seconds
        FROM first_orders
    )
)
SELECT *, window_start + to_seconds(length_seconds) AS window_end
FROM candidates WHERE window_end > order_ts
