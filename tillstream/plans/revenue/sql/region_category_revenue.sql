-- Lines, revenue and units per region, category and closed 10-minute window.
WITH messages AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
lines AS (
    SELECT store_id, order_ts, unnest(items) AS item FROM messages
)
SELECT region, category, time_bucket(INTERVAL 10 MINUTE, order_ts) AS window_start,
    count(*) AS line_count, coalesce(sum(item.qty::BIGINT * item.unit_price), 0) AS revenue,
    coalesce(sum(item.qty), 0)::BIGINT AS units_sold
FROM lines
LEFT JOIN stores USING (store_id)
LEFT JOIN menu_items ON menu_items.item_id = item.item_id
WHERE window_start + INTERVAL 12 MINUTE <= (SELECT max(order_ts) FROM messages)
GROUP BY ALL
