-- An id's first timely pass, and after each emission the first pass that has forgotten it.
WITH RECURSIVE parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) END AS event_time
    )
    FROM lab_orders
),
usable AS (
    SELECT * FROM parsed WHERE order_id IS NOT NULL AND event_time IS NOT NULL
),
passes AS (
    SELECT batch_no,
        (SELECT max(event_time) FROM usable WHERE usable.batch_no < batches.batch_no)
            - INTERVAL 5 MINUTE AS cutoff
    FROM (SELECT DISTINCT batch_no FROM lab_orders) AS batches
),
kept AS (
    SELECT * FROM usable JOIN passes USING (batch_no) WHERE cutoff IS NULL OR event_time > cutoff
),
candidates AS (
    SELECT order_id, batch_no, cutoff, min(event_time) AS event_time FROM kept GROUP BY ALL
),
emissions AS (
    SELECT order_id, min(batch_no) AS batch_no, arg_min(event_time, batch_no) AS event_time
    FROM candidates GROUP BY order_id
    UNION ALL
    SELECT order_id, min(later.batch_no), arg_min(later.event_time, later.batch_no)
    FROM emissions JOIN candidates AS later USING (order_id)
    WHERE later.cutoff >= emissions.event_time + INTERVAL 5 MINUTE
    GROUP BY order_id
)
SELECT * FROM emissions
