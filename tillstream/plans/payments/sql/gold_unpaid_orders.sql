-- Distinct orders without a payment in time whose deadline the joint cutoff has passed.
WITH messages AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
successes AS (
    SELECT * FROM payment_events
    WHERE status = 'SUCCESS' AND order_id IS NOT NULL AND payment_ts IS NOT NULL
),
joint AS (
    SELECT CASE WHEN count(newest) = 2 THEN min(newest) - INTERVAL 2 MINUTE END AS cutoff
    FROM (
        SELECT max(order_ts) AS newest FROM messages
        UNION ALL
        SELECT max(payment_ts) FROM successes
    )
)
SELECT order_id, store_id, channel, payment_method, order_ts, order_total,
    order_ts + INTERVAL 15 MINUTE AS deadline
FROM messages
WHERE deadline < (SELECT cutoff FROM joint) AND NOT EXISTS (
    SELECT 1 FROM successes
    WHERE successes.order_id = messages.order_id
        AND payment_ts BETWEEN order_ts AND order_ts + INTERVAL 15 MINUTE
)
