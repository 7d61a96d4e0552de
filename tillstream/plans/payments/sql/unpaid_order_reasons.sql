-- Orders without a successful payment within 15 minutes, each with the reason.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
attempts AS (
    SELECT order_id, payment_ts, status = 'SUCCESS' AS success
    FROM payment_events WHERE payment_ts IS NOT NULL
),
paired AS (
    SELECT *, order_ts + INTERVAL 15 MINUTE AS deadline
    FROM first_orders LEFT JOIN attempts USING (order_id)
)
SELECT order_id, store_id, order_ts, order_total,
    CASE WHEN coalesce((SELECT max(payment_ts) FROM attempts) <= deadline, true) THEN 'UNDECIDED'
        WHEN bool_or(success AND payment_ts > deadline) THEN 'PAID_LATE'
        WHEN bool_or(success AND payment_ts < order_ts) THEN 'PAID_EARLY'
        WHEN count(payment_ts) > 0 THEN 'NO_SUCCESS'
        ELSE 'NO_ATTEMPT' END AS reason,
    min(payment_ts) FILTER (success AND payment_ts > deadline) AS late_payment_ts
FROM paired
GROUP BY order_id, store_id, order_ts, order_total, deadline
HAVING count(*) FILTER (success AND payment_ts BETWEEN order_ts AND deadline) = 0
