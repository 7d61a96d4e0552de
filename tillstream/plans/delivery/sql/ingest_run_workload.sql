-- Each scheduled run with the landed rows that it was the first to take in.
WITH successful AS (
    SELECT * FROM ingest_runs WHERE outcome = 'SUCCEEDED' AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY started_at ORDER BY run_id) = 1
),
landed AS (
    SELECT 'orders' AS topic, landed_at FROM order_events
    UNION ALL SELECT 'payments', landed_at FROM payment_events
),
taken AS (
    SELECT run_id, topic, landed_at FROM landed ASOF JOIN successful ON landed_at <= started_at
)
SELECT run_id, started_at, outcome, epoch_ms(finished_at) - epoch_ms(started_at) AS duration_ms,
    count(*) FILTER (topic = 'orders') AS order_rows,
    count(*) FILTER (topic = 'payments') AS payment_rows,
    epoch_ms(started_at) - epoch_ms(min(landed_at)) AS longest_wait_ms
FROM ingest_runs LEFT JOIN taken USING (run_id)
GROUP BY run_id, started_at, outcome, finished_at
