-- Count and amount per closed sliding window, over the rows that came while it was open.
WITH parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN timezone('UTC', try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) END AS event_time
    )
    FROM lab_orders
),
passes AS (
    SELECT batch_no, count(*) AS rows_in,
        max(max(event_time)) OVER earlier - INTERVAL 5 MINUTE AS cutoff,
        max(max(event_time)) OVER (ORDER BY batch_no) - INTERVAL 5 MINUTE AS cutoff_after
    FROM parsed GROUP BY batch_no
    WINDOW earlier AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
placed AS (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM parsed
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS order_count, sum(amount)::BIGINT AS total_amount
FROM placed JOIN passes USING (batch_no)
WHERE (cutoff IS NULL OR window_end > cutoff)
    AND window_end <= (SELECT max(cutoff_after) FROM passes)
GROUP BY ALL
