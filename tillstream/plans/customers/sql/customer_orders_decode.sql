-- Every record of the flat order topic, with the fields that can be read from it.
WITH objects AS (
    SELECT *, try(decode(record_value)::JSON) AS body FROM customer_records
),
decoded AS (
    SELECT partition_no, offset_no, produced_at,
        body ->> 'order_id' AS order_id, body ->> 'customer' AS customer,
        try_cast((body -> 'amount')::VARCHAR AS DOUBLE) AS amount,
        CASE WHEN json_type(body -> 'order_ts') LIKE '%INT'
            THEN try_cast(body ->> 'order_ts' AS BIGINT) END AS order_ts
    FROM objects
)
SELECT partition_no, offset_no, order_id, customer, amount, order_ts,
    timezone('UTC', epoch_ms(order_ts)) AS event_time
FROM decoded
