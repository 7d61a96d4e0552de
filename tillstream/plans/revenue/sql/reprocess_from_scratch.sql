-- The closed store minutes that gain orders when nothing is dropped as late.
WITH landed AS (
    SELECT *, time_bucket(INTERVAL 8 HOUR, landed_at) AS pass_start
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
passes AS (
    SELECT pass_start,
        max(max(order_ts)) OVER earlier - INTERVAL 2 MINUTE AS cutoff,
        max(max(order_ts)) OVER (ORDER BY pass_start) - INTERVAL 2 MINUTE AS cutoff_after
    FROM landed GROUP BY pass_start
    WINDOW earlier AS (ORDER BY pass_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
marked AS (
    SELECT *, coalesce(order_ts <= cutoff, false) AS late FROM landed JOIN passes USING (pass_start)
),
messages AS (
    SELECT order_id, store_id, channel, payment_method, order_ts, currency, order_total, items,
        coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
        bool_or(NOT late) AS kept
    FROM marked GROUP BY ALL
)
SELECT store_id, time_bucket(INTERVAL 1 MINUTE, order_ts) AS window_start,
    count(*) FILTER (kept) AS live_orders, sum(if(kept, revenue, 0)) AS live_revenue,
    count(*) AS rebuilt_orders, sum(revenue) AS rebuilt_revenue
FROM messages
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max(cutoff_after) FROM passes)
GROUP BY store_id, window_start
HAVING live_orders <> rebuilt_orders
