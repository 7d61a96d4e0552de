-- All lags from placing an order to its landing, sorted, per channel and hour.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
)
SELECT channel, time_bucket(INTERVAL 1 HOUR, landed_at) AS hour_start, count(*) AS order_count,
    count(*) FILTER (lag_ms > 60000) AS over_minute, max(lag_ms) AS max_ms,
    list(lag_ms ORDER BY lag_ms) AS sorted_ms
FROM (SELECT *, epoch_ms(landed_at) - epoch_ms(order_ts) AS lag_ms FROM first_orders)
GROUP BY ALL
