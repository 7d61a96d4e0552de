-- The orders of the default store in the default period.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
)
SELECT order_id, order_ts, channel, order_total, file_name, landed_at,
    coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
    coalesce(list_sum([item.qty FOR item IN items]), 0)::BIGINT AS units_sold
FROM first_orders
WHERE store_id = 'OUT-017'
    AND order_ts >= TIMESTAMPTZ '2026-03-13 06:30:00+00'
    AND order_ts < TIMESTAMPTZ '2026-03-13 09:30:00+00'
