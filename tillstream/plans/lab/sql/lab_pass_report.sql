-- Rows, cutoff and windows of each tumbling pass, without Spark's own drop counter.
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
opened AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
        min(batch_no) AS opened_in
    FROM parsed JOIN passes USING (batch_no)
    WHERE window_end > coalesce(cutoff, '-infinity')
    GROUP BY ALL
)
SELECT batch_no, rows_in, cutoff_after AS cutoff,
    count(*) FILTER (window_end > cutoff_after) AS windows_open,
    count(*) FILTER (
        window_end <= cutoff_after AND window_end > coalesce(passes.cutoff, '-infinity')
    ) AS windows_written
FROM passes LEFT JOIN opened ON opened_in <= batch_no
GROUP BY batch_no, rows_in, cutoff_after
