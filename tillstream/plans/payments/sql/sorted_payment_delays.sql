-- All delays from order to first payment, sorted, per channel and payment method.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
successes AS (
    SELECT * FROM payment_events
    WHERE status = 'SUCCESS' AND order_id IS NOT NULL AND payment_ts IS NOT NULL
),
delays AS (
    SELECT *, (
        SELECT epoch_ms(min(payment_ts)) FROM successes
        WHERE successes.order_id = first_orders.order_id AND payment_ts >= order_ts
    ) - epoch_ms(order_ts) AS delay_ms
    FROM first_orders
)
SELECT channel, payment_method, count(*) AS paid_orders,
    count(*) FILTER (delay_ms > 900000) AS over_limit,
    list(delay_ms ORDER BY delay_ms) AS sorted_ms
FROM delays WHERE delay_ms IS NOT NULL GROUP BY ALL
