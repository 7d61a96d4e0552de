-- One row per item of every landed order.
WITH lines AS (
    SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT file_name, line_no, item_no::INT AS item_no,
    order_id, store_id, channel, payment_method, currency, order_ts AS event_time,
    (timezone('UTC', order_ts) + INTERVAL 330 MINUTE)::DATE AS order_date,
    item.item_id, item.qty, item.unit_price,
    item.qty::BIGINT * item.unit_price AS line_amount
FROM lines
