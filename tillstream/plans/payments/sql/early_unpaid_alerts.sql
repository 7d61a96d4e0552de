-- Distinct orders unpaid after 5 minutes, and how they stand at the 15-minute deadline.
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
),
first_paid AS (
    SELECT order_id, store_id, order_ts, order_total, order_ts + INTERVAL 5 MINUTE AS alert_ts, (
        SELECT min(payment_ts) FROM successes
        WHERE successes.order_id = messages.order_id
            AND payment_ts BETWEEN order_ts AND order_ts + INTERVAL 15 MINUTE
    ) AS paid_ts
    FROM messages
)
SELECT *, CASE WHEN paid_ts IS NOT NULL THEN 'FALSE_ALARM'
    WHEN order_ts + INTERVAL 15 MINUTE < (SELECT cutoff FROM joint) THEN 'CONFIRMED'
    ELSE 'OPEN' END AS outcome
FROM first_paid
WHERE alert_ts < (SELECT cutoff FROM joint) AND (paid_ts IS NULL OR paid_ts > alert_ts)
