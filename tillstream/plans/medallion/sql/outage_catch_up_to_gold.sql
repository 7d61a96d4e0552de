-- What each stage of the catch-up reads and writes, however the rows are cut into batches.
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
orders AS (FROM checked WHERE accepted AND folder = 'orders'),
payments AS (FROM checked WHERE accepted AND folder = 'payments'),
successes AS (FROM payments WHERE (body ->> 'status') = 'SUCCESS'),
silver AS (
    FROM orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
minutes AS (
    SELECT body ->> 'store_id' AS store_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS opens,
        count(*) AS order_count
    FROM silver WHERE opens + INTERVAL 3 MINUTE <= (SELECT max(event_time) FROM silver)
    GROUP BY ALL
),
unpaid AS (
    FROM silver
    WHERE event_time + INTERVAL 17 MINUTE < (SELECT max(event_time) FROM silver)
        AND event_time + INTERVAL 17 MINUTE < (SELECT max(event_time) FROM successes)
        AND NOT EXISTS (
            FROM successes
            WHERE successes.order_id = silver.order_id AND successes.event_time
                BETWEEN silver.event_time AND silver.event_time + INTERVAL 15 MINUTE
        )
)
SELECT 'bronze' AS stage, count(*) AS rows_read, count(*) FILTER (accepted) AS rows_written,
    (SELECT count(*) FROM orders) AS orders_covered
FROM checked
UNION ALL SELECT 'silver', (SELECT count(*) FROM orders), count(*), count(*) FROM silver
UNION ALL
SELECT 'revenue', (SELECT count(*) FROM silver), count(*), coalesce(sum(order_count), 0)::BIGINT
FROM minutes
UNION ALL
SELECT 'unpaid', (SELECT count(*) FROM silver) + (SELECT count(*) FROM payments), count(*), count(*)
FROM unpaid
