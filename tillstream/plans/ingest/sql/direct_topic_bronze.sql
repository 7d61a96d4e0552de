-- The accepted records of the order and payment topics.
WITH objects AS (
    SELECT *, try(decode(record_value)::JSON) AS body,
        body ->> if(topic = 'orders', 'order_ts', 'payment_ts') AS time_text
    FROM topic_records WHERE topic IN ('orders', 'payments')
),
checked AS (
    SELECT *, body ->> 'order_id' AS order_id,
        CASE WHEN time_text ~ '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time,
        order_id IS NOT NULL AND event_time IS NOT NULL AS accepted
    FROM objects
)
SELECT topic, partition_no, offset_no, produced_at, order_id, event_time,
    try_cast((body -> if(topic = 'orders', 'order_total', 'amount'))::VARCHAR AS DECIMAL(12, 2))
        AS amount,
    if(topic = 'orders', body ->> 'store_id', NULL) AS store_id,
    if(topic = 'payments', body ->> 'status', NULL) AS status
FROM checked WHERE accepted
