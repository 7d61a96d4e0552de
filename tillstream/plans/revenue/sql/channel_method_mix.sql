-- Orders per closed 10-minute window, channel and payment method, with their share.
WITH messages AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
totals AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, order_ts) AS window_start, channel, payment_method,
        count(*) AS order_count, coalesce(sum(order_total), 0) AS order_value
    FROM messages GROUP BY ALL
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY window_start) AS order_share
FROM totals
WHERE window_start + INTERVAL 12 MINUTE <= (SELECT max(order_ts) FROM messages)
