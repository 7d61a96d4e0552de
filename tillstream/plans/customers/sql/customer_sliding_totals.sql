-- Orders and spend per customer and closed sliding minute, under 30-minute passes.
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
),
timed AS (
    SELECT customer, amount, timezone('UTC', epoch_ms(order_ts)) AS event_time,
        time_bucket(INTERVAL 30 MINUTE, produced_at) AS pass_start
    FROM decoded WHERE order_ts IS NOT NULL
),
passes AS (
    SELECT pass_start, max(max(event_time)) OVER earlier - INTERVAL 30 SECOND AS cutoff
    FROM timed GROUP BY pass_start
    WINDOW earlier AS (ORDER BY pass_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
    SELECT *,
        time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(unnest([0, 30])) AS window_start
    FROM timed
)
SELECT customer, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS order_count, sum(amount) AS total_amount
FROM placed JOIN passes USING (pass_start)
WHERE (cutoff IS NULL OR window_end > cutoff)
    AND window_end <= (SELECT max(event_time) - INTERVAL 30 SECOND FROM timed)
GROUP BY ALL
