-- Each store's direct revenue, split into repeats, late drops, closed and open minutes.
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
        count(*) AS copies, bool_or(NOT late) AS kept
    FROM marked GROUP BY ALL
),
placed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, order_ts) + INTERVAL 1 MINUTE
        <= (SELECT max(cutoff_after) FROM passes) AS closed
    FROM messages
)
SELECT store_id, sum(revenue * copies) AS direct_revenue,
    sum(revenue * (copies - 1)) AS repeat_revenue,
    sum(if(kept, 0, revenue)) AS dropped_revenue,
    sum(if(kept AND closed, revenue, 0)) AS window_revenue,
    sum(if(kept AND NOT closed, revenue, 0)) AS open_revenue
FROM placed GROUP BY store_id
