-- Each pair of a distinct order and a distinct payment made for it in time.
WITH messages AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
successes AS (
    SELECT * FROM payment_events
    WHERE status = 'SUCCESS' AND order_id IS NOT NULL AND payment_ts IS NOT NULL
)
SELECT order_id, store_id, order_ts, order_total, payment_id, payment_ts, amount, method,
    epoch_ms(payment_ts) - epoch_ms(order_ts) AS delay_ms
FROM messages
JOIN (SELECT DISTINCT payment_id, order_id, payment_ts, amount, method FROM successes)
    USING (order_id)
WHERE payment_ts BETWEEN order_ts AND order_ts + INTERVAL 15 MINUTE
