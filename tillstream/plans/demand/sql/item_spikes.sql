-- The 10-minute windows in which an item sold three times its mean of the hour before.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
sales AS (
    SELECT item.item_id, time_bucket(INTERVAL 10 MINUTE, order_ts) AS window_start,
        coalesce(sum(item.qty), 0)::BIGINT AS units_sold
    FROM (SELECT order_ts, unnest(items) AS item FROM first_orders)
    WHERE item.item_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(units_sold), 0)::BIGINT FROM sales AS earlier
        WHERE earlier.item_id = sales.item_id
            AND earlier.window_start >= sales.window_start - INTERVAL 1 HOUR
            AND earlier.window_start < sales.window_start
    ) AS prior_units
    FROM sales
)
SELECT item_id, window_start, item_name, units_sold, prior_units,
    if(prior_units > 0, units_sold / (prior_units / 6), NULL) AS spike_ratio
FROM compared LEFT JOIN menu_items USING (item_id)
WHERE units_sold >= 10 AND 2 * units_sold >= prior_units
