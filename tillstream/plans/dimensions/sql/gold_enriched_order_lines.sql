-- Every landed order line with the attributes of its store and item.
WITH lines AS (
    SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT file_name, line_no, item_no::INT AS item_no, order_id, store_id, order_ts AS event_time,
    (timezone('UTC', order_ts) + INTERVAL 330 MINUTE)::DATE AS order_date,
    item.item_id, item.qty, item.unit_price,
    item.qty::BIGINT * item.unit_price AS line_amount,
    city, region, item_name, category
FROM lines
LEFT JOIN stores USING (store_id)
LEFT JOIN menu_items ON menu_items.item_id = item.item_id
