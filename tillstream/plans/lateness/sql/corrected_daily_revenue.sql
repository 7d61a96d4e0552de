-- Streamed and recovered orders per business day and store.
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
        bool_or(NOT late) AS streamed
    FROM marked GROUP BY ALL
)
SELECT (timezone('UTC', order_ts) + INTERVAL 330 MINUTE)::DATE AS order_date, store_id,
    count(*) FILTER (streamed) AS streamed_orders,
    count(*) FILTER (NOT streamed) AS recovered_orders,
    sum(if(streamed, revenue, 0)) AS streamed_revenue,
    sum(if(streamed, 0, revenue)) AS recovered_revenue,
    sum(revenue) AS corrected_revenue
FROM messages GROUP BY ALL
