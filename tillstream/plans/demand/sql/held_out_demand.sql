-- Each item's sales in the 48 forecast windows, beside its mean over the day before them.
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
ahead AS (
    SELECT item_id, TIMESTAMPTZ '2026-03-14 08:00:00+00' AS cutoff,
        cutoff + to_minutes(unnest(range(0, 480, 10))) AS window_start
    FROM menu_items
)
SELECT item_id, window_start, coalesce(units_sold, 0) AS units_sold, (
    SELECT coalesce(sum(past.units_sold), 0) / 144 FROM sales AS past
    WHERE past.item_id = ahead.item_id
        AND past.window_start >= cutoff - INTERVAL 24 HOUR AND past.window_start < cutoff
) AS daily_mean
FROM ahead LEFT JOIN sales USING (item_id, window_start)
