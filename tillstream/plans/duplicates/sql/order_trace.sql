-- Every landed row of three order ids, with its fate, in each window that holds it.
WITH landed AS (
    SELECT *, time_bucket(INTERVAL 8 HOUR, landed_at) AS pass_start,
        epoch_ms(landed_at) - epoch_ms(order_ts) AS lag_ms
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
passes AS (
    SELECT pass_start, max(max(order_ts)) OVER earlier - INTERVAL 2 MINUTE AS cutoff
    FROM landed GROUP BY pass_start
    WINDOW earlier AS (ORDER BY pass_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
wanted AS (
    SELECT 'QO-1000000412' AS order_id
    UNION (SELECT order_id FROM landed GROUP BY 1 ORDER BY count(*) DESC, order_id LIMIT 1)
    UNION (SELECT order_id FROM landed ORDER BY lag_ms DESC, order_id LIMIT 1)
),
marked AS (
    SELECT *, coalesce(order_ts <= cutoff, false) AS late
    FROM landed JOIN passes USING (pass_start) JOIN wanted USING (order_id)
),
judged AS (
    SELECT order_id, file_name, line_no, store_id, order_ts, landed_at, lag_ms, cutoff,
        CASE WHEN late THEN 'LATE' WHEN row_number() OVER copies = 1 THEN 'KEPT'
            ELSE 'DUPLICATE' END AS fate,
        bool_or(NOT late) OVER (PARTITION BY order_id) AS in_silver
    FROM marked
    WINDOW copies AS (PARTITION BY order_id, late ORDER BY landed_at, file_name, line_no)
)
SELECT *, 'TUMBLING' AS window_type, time_bucket(INTERVAL 1 MINUTE, order_ts) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end
FROM judged
UNION ALL
SELECT judged.*, 'SLIDING', time_bucket(INTERVAL 30 SECOND, order_ts) - to_seconds(back) AS opens,
    opens + INTERVAL 2 MINUTE
FROM judged, range(0, 120, 30) AS steps(back)
