-- The running day total of a store after each 8-hour pass that brought it a new order.
WITH new_orders AS (
    SELECT order_id, store_id, channel, payment_method, order_ts, currency, order_total, items,
        time_bucket(INTERVAL 8 HOUR, min(landed_at)) AS pass_start
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL
),
additions AS (
    SELECT pass_start, store_id,
        (timezone('UTC', order_ts) + INTERVAL 330 MINUTE)::DATE AS order_date,
        count(*) AS orders,
        sum(coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0))
            AS amount,
        sum(coalesce(list_sum([item.qty FOR item IN items]), 0)) AS units
    FROM new_orders GROUP BY ALL
)
SELECT pass_start, store_id, order_date, (sum(orders) OVER so_far)::BIGINT AS order_count,
    sum(amount) OVER so_far AS revenue, (sum(units) OVER so_far)::BIGINT AS units_sold
FROM additions
WINDOW so_far AS (PARTITION BY store_id, order_date ORDER BY pass_start)
