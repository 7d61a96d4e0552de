-- Every lab row, with its time parsed.
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) END AS event_time
    )
    FROM lab_orders
)
SELECT batch_no, order_id, event_time, amount, scenario FROM parsed
