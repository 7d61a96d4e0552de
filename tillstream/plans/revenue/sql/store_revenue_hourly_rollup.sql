-- Closed hours per store, totalled from their minutes.
WITH messages AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
minutes AS (
    SELECT store_id, time_bucket(INTERVAL 1 MINUTE, order_ts) AS minute_start, count(*) AS orders,
        sum(coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0))
            AS amount,
        sum(coalesce(list_sum([item.qty FOR item IN items]), 0)) AS units
    FROM messages GROUP BY ALL
)
SELECT store_id, time_bucket(INTERVAL 1 HOUR, minute_start) AS hour_start,
    sum(orders)::BIGINT AS order_count, sum(amount) AS revenue, sum(units)::BIGINT AS units_sold,
    count(*) AS active_minutes, max(amount) AS peak_minute_revenue
FROM minutes
WHERE hour_start + INTERVAL 62 MINUTE <= (SELECT max(order_ts) FROM messages)
GROUP BY ALL
