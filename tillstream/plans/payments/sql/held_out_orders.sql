-- The orders that the risk model scores, and whether each really went unpaid.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
)
SELECT order_id, store_id, order_ts, NOT EXISTS (
    FROM payment_events
    WHERE payment_events.order_id = first_orders.order_id AND status = 'SUCCESS'
        AND payment_ts BETWEEN order_ts AND order_ts + INTERVAL 15 MINUTE
) AS unpaid
FROM first_orders WHERE order_ts >= TIMESTAMPTZ '2026-03-14 08:00:00+00'
