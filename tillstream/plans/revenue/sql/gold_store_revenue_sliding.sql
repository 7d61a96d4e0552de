-- Revenue per store and closed 2-minute window, over the orders that 8-hour passes keep.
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
kept AS (
    SELECT DISTINCT
        order_id, store_id, channel, payment_method, order_ts, currency, order_total, items
    FROM marked WHERE NOT late
),
placed AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, order_ts)
        - to_seconds(unnest([0, 30, 60, 90])) AS window_start
    FROM kept
)
SELECT store_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
    sum(coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0)) AS revenue,
    count(*) AS order_count,
    sum(coalesce(list_sum([item.qty FOR item IN items]), 0))::BIGINT AS units_sold
FROM placed
WHERE window_end <= (SELECT max(cutoff_after) FROM passes)
GROUP BY ALL
