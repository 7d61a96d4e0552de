-- Store and item ids of orders that the dimensions lack.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
)
SELECT 'stores' AS dimension, store_id AS member_id, count(*) AS order_count,
    coalesce(sum(len(items)), 0)::BIGINT AS line_count,
    sum(coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0)) AS revenue,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM first_orders ANTI JOIN stores USING (store_id)
GROUP BY store_id
UNION ALL
SELECT 'menu_items', item.item_id, count(DISTINCT order_id), count(*),
    coalesce(sum(item.qty::BIGINT * item.unit_price), 0), min(order_ts), max(order_ts)
FROM (SELECT order_id, order_ts, unnest(items) AS item FROM first_orders)
ANTI JOIN menu_items ON menu_items.item_id = item.item_id
GROUP BY item.item_id
