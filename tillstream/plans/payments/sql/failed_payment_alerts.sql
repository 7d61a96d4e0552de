-- The first moment at which an order has three failed attempts within 10 minutes.
WITH attempts AS (
    SELECT DISTINCT order_id, payment_id, payment_ts FROM payment_events
    WHERE status = 'FAILED'
        AND order_id IS NOT NULL AND payment_id IS NOT NULL AND payment_ts IS NOT NULL
),
counted AS (
    SELECT order_id, payment_ts AS alert_ts, count(*) OVER recent AS failed_attempts,
        min(payment_ts) OVER recent AS first_failed_ts
    FROM attempts
    WINDOW recent AS (PARTITION BY order_id ORDER BY payment_ts RANGE INTERVAL 10 MINUTE PRECEDING)
)
SELECT * FROM counted WHERE failed_attempts >= 3
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY alert_ts) = 1
