-- Each store's revenue over its closed tumbling and closed sliding windows.
WITH messages AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
placed AS (
    SELECT store_id, max(order_ts) OVER () - INTERVAL 2 MINUTE AS cutoff,
        coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
        time_bucket(INTERVAL 1 MINUTE, order_ts) + INTERVAL 1 MINUTE AS minute_end,
        [time_bucket(INTERVAL 30 SECOND, order_ts) + to_seconds(n) FOR n IN [30, 60, 90, 120]]
            AS sliding_ends
    FROM messages
)
SELECT store_id, sum(if(minute_end <= cutoff, revenue, 0)) AS tumbling_revenue,
    sum(revenue * len([e FOR e IN sliding_ends IF e <= cutoff])) AS sliding_revenue,
    sliding_revenue - 4 * tumbling_revenue AS edge_gap,
    sliding_revenue / nullif(tumbling_revenue, 0) AS ratio
FROM placed GROUP BY store_id
