-- Each order once, with the business dates on which it was placed and landed.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
)
SELECT order_id, store_id, order_ts, order_total,
    (timezone('UTC', order_ts) + INTERVAL 330 MINUTE)::DATE AS order_date,
    (timezone('UTC', landed_at) + INTERVAL 330 MINUTE)::DATE AS load_date,
    coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
    coalesce(list_sum([item.qty FOR item IN items]), 0)::BIGINT AS units_sold
FROM first_orders
