-- Order ids whose distinct charges are not exactly one order's total.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
charges AS (
    SELECT order_id, count(*) AS charge_count, sum(amount) AS paid_total
    FROM (
        SELECT DISTINCT order_id, payment_id, payment_ts, amount
        FROM payment_events WHERE status = 'SUCCESS' AND order_id IS NOT NULL
    )
    GROUP BY order_id
)
SELECT order_id, order_total, charge_count, paid_total,
    CASE WHEN first_orders.order_id IS NULL THEN 'NO_ORDER'
        WHEN charge_count > 1 THEN 'CHARGED_TWICE'
        WHEN paid_total IS NULL OR order_total IS NULL THEN 'AMOUNT_UNKNOWN'
        WHEN paid_total < order_total THEN 'UNDERPAID'
        WHEN paid_total > order_total THEN 'OVERPAID' END AS finding
FROM charges LEFT JOIN first_orders USING (order_id)
WHERE finding IS NOT NULL
