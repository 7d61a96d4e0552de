-- The size of the four tables after each 30-minute block of landed lines.
WITH objects AS (
    SELECT *, try(line_text::JSON) AS body,
        body ->> if(folder = 'orders', 'order_ts', 'payment_ts') AS time_text
    FROM landing_lines
),
checked AS (
    SELECT *, body ->> 'order_id' AS order_id,
        CASE WHEN time_text ~ '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time,
        order_id IS NOT NULL AND event_time IS NOT NULL AS accepted
    FROM objects
),
blocks AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, landed_at) AS block_start,
        count(*) FILTER (accepted AND folder = 'orders') AS orders,
        count(*) FILTER (accepted AND folder = 'payments') AS payments,
        sum(json_array_length(body -> 'items')) FILTER (accepted AND folder = 'orders') AS lines,
        count(*) FILTER (NOT accepted AND folder IN ('orders', 'payments')) AS rejected
    FROM checked GROUP BY ALL
)
SELECT block_start, (sum(orders) OVER so_far)::BIGINT AS bronze_orders,
    (sum(payments) OVER so_far)::BIGINT AS bronze_payments,
    coalesce(sum(lines) OVER so_far, 0)::BIGINT AS silver_lines,
    (sum(rejected) OVER so_far)::BIGINT AS quarantined
FROM blocks
WINDOW so_far AS (ORDER BY block_start)
