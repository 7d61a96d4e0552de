-- Distinct orders, closed revenue and unpaid orders per store, from the raw lines.
WITH objects AS (
    SELECT *, try(line_text::JSON) AS body,
        body ->> if(folder = 'orders', 'order_ts', 'payment_ts') AS time_text
    FROM landing_lines WHERE folder IN ('orders', 'payments')
),
checked AS (
    SELECT *, body ->> 'order_id' AS order_id,
        CASE WHEN time_text ~ '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time,
        order_id IS NOT NULL AND event_time IS NOT NULL AS accepted
    FROM objects
),
messages AS (
    SELECT DISTINCT order_id, body ->> 'store_id' AS store_id, body ->> 'channel' AS channel,
        body ->> 'payment_method' AS payment_method, event_time AS order_ts,
        body ->> 'currency' AS currency,
        try_cast(body ->> 'order_total' AS DECIMAL(12, 2)) AS order_total,
        from_json(
            body -> 'items',
            '[{"item_id": "VARCHAR", "qty": "INT", "unit_price": "DECIMAL(12, 2)"}]'
        ) AS items
    FROM checked WHERE accepted AND folder = 'orders'
),
successes AS (
    SELECT order_id, event_time AS payment_ts
    FROM checked WHERE accepted AND folder = 'payments' AND (body ->> 'status') = 'SUCCESS'
),
settled AS (
    SELECT store_id,
        coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
        time_bucket(INTERVAL 1 MINUTE, order_ts) + INTERVAL 3 MINUTE <= max(order_ts) OVER ()
            AS closed,
        order_ts + INTERVAL 17 MINUTE < max(order_ts) OVER ()
            AND order_ts + INTERVAL 17 MINUTE < (SELECT max(payment_ts) FROM successes)
            AND NOT EXISTS (
                SELECT 1 FROM successes
                WHERE successes.order_id = messages.order_id
                    AND payment_ts BETWEEN order_ts AND order_ts + INTERVAL 15 MINUTE
            ) AS unpaid
    FROM messages
)
SELECT store_id, city, count(*) AS order_count, sum(if(closed, revenue, 0)) AS closed_revenue,
    count(*) FILTER (unpaid) AS unpaid_count
FROM settled LEFT JOIN stores USING (store_id)
GROUP BY ALL
