-- Orders dropped per channel and delay, with passes cut by broker time and by landing time.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
seen AS (
    SELECT channel, order_ts,
        max(order_ts) OVER (
            ORDER BY time_bucket(INTERVAL 2 MINUTE, produced_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS newest_direct,
        max(order_ts) OVER (
            ORDER BY time_bucket(INTERVAL 2 MINUTE, landed_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS newest_bridged
    FROM first_orders WHERE produced_at IS NOT NULL
),
trials AS (
    SELECT channel, delay_seconds,
        order_ts <= newest_direct - to_seconds(delay_seconds) AS direct,
        order_ts <= newest_bridged - to_seconds(delay_seconds) AS bridged
    FROM (SELECT *, unnest([30, 60, 120, 300, 480, 600, 1800]) AS delay_seconds FROM seen)
)
SELECT channel, delay_seconds, count(*) AS order_count, count(*) FILTER (direct) AS dropped_direct,
    count(*) FILTER (bridged) AS dropped_bridged,
    count(*) FILTER (direct AND bridged) AS dropped_by_both
FROM trials GROUP BY ALL
