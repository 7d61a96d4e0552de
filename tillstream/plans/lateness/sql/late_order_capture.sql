-- The order rows that 8-hour passes drop as late.
WITH landed AS (
    SELECT *, time_bucket(INTERVAL 8 HOUR, landed_at) AS pass_start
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
SELECT file_name, line_no, order_id, store_id, order_ts, order_total, pass_start, cutoff,
    epoch_ms(cutoff) - epoch_ms(order_ts) AS late_by_ms,
    EXISTS (
        SELECT 1 FROM marked AS kept
        WHERE NOT kept.late AND kept.order_id = dropped.order_id
            AND kept.pass_start < dropped.pass_start
    ) AS already_counted
FROM marked AS dropped WHERE late
