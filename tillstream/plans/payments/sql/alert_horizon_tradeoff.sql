-- Alerts and false alarms among decided orders, per horizon and payment method.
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
    WHERE order_ts + INTERVAL 15 MINUTE < (SELECT max(payment_ts) FROM successes)
)
SELECT horizon_minutes, payment_method, count(*) AS order_count,
    count(*) FILTER (delay_ms IS NULL OR delay_ms > horizon_minutes * 60000) AS alerts,
    count(*) FILTER (delay_ms > horizon_minutes * 60000 AND delay_ms <= 900000) AS false_alarms,
    false_alarms / nullif(alerts, 0) AS false_share
FROM (SELECT *, unnest([1, 2, 3, 5, 10, 15]) AS horizon_minutes FROM delays)
GROUP BY horizon_minutes, payment_method
