-- The first row of each order id whose rows are all late for their 8-hour passes.
WITH landed AS (
    SELECT *, time_bucket(INTERVAL 8 HOUR, landed_at) AS pass_start
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
passes AS (
    SELECT pass_start, max(max(order_ts)) OVER earlier - INTERVAL 2 MINUTE AS cutoff
    FROM landed GROUP BY pass_start
    WINDOW earlier AS (ORDER BY pass_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_id, order_ts, store_id, order_total, file_name, line_no,
    epoch_ms(landed_at) - epoch_ms(order_ts) AS lag_ms
FROM landed JOIN passes USING (pass_start)
QUALIFY bool_and(coalesce(order_ts <= cutoff, false)) OVER (PARTITION BY order_id)
    AND row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
