-- Distinct orders with at least one payment in time.
WITH messages AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
successes AS (
    SELECT * FROM payment_events
    WHERE status = 'SUCCESS' AND order_id IS NOT NULL AND payment_ts IS NOT NULL
)
SELECT order_id, store_id, channel, payment_method, order_ts, order_total
FROM messages
WHERE EXISTS (
    SELECT 1 FROM successes
    WHERE successes.order_id = messages.order_id
        AND payment_ts BETWEEN order_ts AND order_ts + INTERVAL 15 MINUTE
)
