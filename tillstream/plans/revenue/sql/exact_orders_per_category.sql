-- The true number of distinct orders per category and closed hour, which the stream estimates.
WITH valid AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
lines AS (
    SELECT order_id, order_ts, unnest(items) AS item FROM valid
)
SELECT category, time_bucket(INTERVAL 1 HOUR, order_ts) AS hour_start,
    count(*) AS line_count, count(DISTINCT order_id) AS exact_orders
FROM lines LEFT JOIN menu_items ON menu_items.item_id = item.item_id
WHERE hour_start + INTERVAL 62 MINUTE <= (SELECT max(order_ts) FROM valid)
GROUP BY ALL
