-- Each order with its failed attempts and its earliest successful payment.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
attempts AS (
    SELECT DISTINCT order_id, payment_id, payment_ts, status
    FROM payment_events WHERE payment_ts IS NOT NULL
)
SELECT order_id, store_id, order_ts, order_total,
    count(*) FILTER (status = 'FAILED') AS failed_attempts,
    min(payment_ts) FILTER (status = 'SUCCESS') AS paid_ts,
    CASE WHEN paid_ts IS NOT NULL THEN 'PAID'
        WHEN failed_attempts > 0 THEN 'FAILING'
        ELSE 'WAITING' END AS payment_state
FROM first_orders LEFT JOIN attempts USING (order_id)
GROUP BY order_id, store_id, order_ts, order_total
