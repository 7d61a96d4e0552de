-- Decided orders and the unpaid among them, per store and business day.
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
SELECT store_id, (timezone('UTC', order_ts) + INTERVAL 330 MINUTE)::DATE AS order_date,
    count(*) AS order_count,
    count(*) FILTER (delay_ms IS NULL OR delay_ms > 900000) AS unpaid_count,
    unpaid_count / order_count AS unpaid_rate,
    coalesce(sum(order_total) FILTER (delay_ms IS NULL OR delay_ms > 900000), 0) AS unpaid_total
FROM delays GROUP BY store_id, order_date
