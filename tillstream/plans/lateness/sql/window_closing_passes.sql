-- The 2-minute pass that closed each minute, and the rows landed before and after it.
WITH landed AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, landed_at) AS pass_start
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
passes AS (
    SELECT pass_start,
        max(max(order_ts)) OVER earlier - INTERVAL 2 MINUTE AS cutoff,
        max(max(order_ts)) OVER (ORDER BY pass_start) - INTERVAL 2 MINUTE AS cutoff_after
    FROM landed GROUP BY pass_start
    WINDOW earlier AS (ORDER BY pass_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
marked AS (
    SELECT *, coalesce(order_ts <= cutoff, false) AS late FROM landed JOIN passes USING (pass_start)
),
placed AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, order_ts) AS window_start, pass_start FROM marked
),
minutes AS (
    SELECT window_start, (
        SELECT min(pass_start) FROM passes WHERE cutoff_after >= window_start + INTERVAL 1 MINUTE
    ) AS closing_pass
    FROM (SELECT DISTINCT window_start FROM placed)
)
SELECT window_start, closing_pass,
    (epoch(closing_pass) + 120 - epoch(window_start) - 60)::BIGINT AS wait_seconds,
    count(*) FILTER (closing_pass IS NULL OR pass_start <= closing_pass) AS rows_before,
    count(*) FILTER (pass_start > closing_pass) AS rows_after
FROM placed JOIN minutes USING (window_start)
GROUP BY ALL
