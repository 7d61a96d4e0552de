-- The accepted order lines, without the time of their ingestion.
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
)
SELECT file_name, line_no, order_id, body ->> 'store_id' AS store_id, body ->> 'channel' AS channel,
    body ->> 'payment_method' AS payment_method, event_time AS order_ts,
    body ->> 'currency' AS currency,
    try_cast(body ->> 'order_total' AS DECIMAL(12, 2)) AS order_total,
    from_json(
        body -> 'items', '[{"item_id": "VARCHAR", "qty": "INT", "unit_price": "DECIMAL(12, 2)"}]'
    ) AS items,
    event_time
FROM checked WHERE accepted AND folder = 'orders'
