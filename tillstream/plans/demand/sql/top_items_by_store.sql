-- The five best-selling items per store and business day.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
sales AS (
    SELECT store_id, (timezone('UTC', order_ts) + INTERVAL 330 MINUTE)::DATE AS order_date,
        item.item_id, coalesce(sum(item.qty), 0)::BIGINT AS units_sold,
        coalesce(sum(item.qty::BIGINT * item.unit_price), 0) AS revenue
    FROM (SELECT store_id, order_ts, unnest(items) AS item FROM first_orders)
    WHERE item.item_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, order_date, (row_number() OVER ranking)::INT AS item_rank,
    item_id, item_name, category, units_sold, revenue
FROM sales LEFT JOIN menu_items USING (item_id)
WINDOW ranking AS (
    PARTITION BY store_id, order_date ORDER BY units_sold DESC, revenue DESC, item_id
)
QUALIFY item_rank <= 5
