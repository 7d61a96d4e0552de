-- Each repeat of an order id and time, and what stopped it under the 2-minute schedule.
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
SELECT file_name, line_no, order_id, cutoff,
    CASE WHEN first_value(late) OVER copies THEN 'ORIGINAL_LATE'
        WHEN NOT late THEN 'REMEMBERED'
        WHEN cutoff >= order_ts + INTERVAL 2 MINUTE THEN 'LATE_AFTER_EXPIRY'
        ELSE 'LATE_BEFORE_EXPIRY' END AS fate
FROM marked
WINDOW copies AS (PARTITION BY order_id, order_ts ORDER BY landed_at, file_name, line_no)
QUALIFY row_number() OVER copies > 1
