-- The batch that emits each pair of id and time. Which of its rows it emits is open.
WITH parsed AS (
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
)
SELECT order_id, event_time, min(batch_no) AS batch_no FROM kept GROUP BY ALL
