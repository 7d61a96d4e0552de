-- Distinct attempts and failures per method and closed 10-minute window.
WITH messages AS (
    SELECT DISTINCT payment_id, order_id, payment_ts, status, amount, method
    FROM payment_events WHERE order_id IS NOT NULL AND payment_ts IS NOT NULL
)
SELECT method, time_bucket(INTERVAL 10 MINUTE, payment_ts) AS window_start, count(*) AS attempts,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    failed / attempts AS failure_rate,
    coalesce(sum(amount) FILTER (status = 'FAILED'), 0) AS failed_amount
FROM messages
WHERE window_start + INTERVAL 12 MINUTE <= (SELECT max(payment_ts) FROM messages)
GROUP BY method, window_start
