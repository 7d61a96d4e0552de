-- Each order row against the cutoff of its 2-minute pass.
WITH landed AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, landed_at) AS pass_start
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
passes AS (
    SELECT pass_start,
        max(max(order_ts)) OVER earlier - INTERVAL 2 MINUTE AS cutoff,
        max(max(order_ts)) OVER (ORDER BY pass_start) - INTERVAL 2 MINUTE AS cutoff_after
    FROM landed GROUP BY pass_start
    WINDOW earlier AS (ORDER BY pass_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
marked AS (
    SELECT *, coalesce(order_ts <= cutoff, false) AS late FROM landed JOIN passes USING (pass_start)
)
SELECT file_name, line_no, order_id, pass_start, cutoff,
    epoch_ms(landed_at) - epoch_ms(order_ts) AS lag_ms,
    time_bucket(INTERVAL 1 MINUTE, order_ts) AS window_start,
    CASE WHEN late THEN 'LATE_OUTSIDE'
        WHEN order_ts < cutoff + INTERVAL 2 MINUTE THEN 'LATE_INSIDE'
        ELSE 'ON_TIME' END AS lateness,
    coalesce(window_start + INTERVAL 1 MINUTE <= cutoff, false) AS window_closed
FROM marked
