-- Store windows opened, closed and held per 2-minute pass and kind of window.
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
memberships AS (
    SELECT 'TUMBLING' AS window_type, store_id, pass_start,
        time_bucket(INTERVAL 1 MINUTE, order_ts) + INTERVAL 1 MINUTE AS window_end
    FROM marked WHERE NOT late
    UNION ALL
    SELECT 'SLIDING', store_id, pass_start,
        time_bucket(INTERVAL 30 SECOND, order_ts) + to_seconds(unnest([30, 60, 90, 120]))
    FROM marked WHERE NOT late
),
lives AS (
    SELECT *, (SELECT min(pass_start) FROM passes WHERE cutoff_after >= window_end) AS closed_in
    FROM (
        SELECT window_type, store_id, window_end, min(pass_start) AS opened_in
        FROM memberships GROUP BY ALL
    )
),
changes AS (
    SELECT pass_start, kind AS window_type,
        (SELECT count(*) FROM lives WHERE window_type = kind AND opened_in = pass_start) AS opened,
        (SELECT count(*) FROM lives WHERE window_type = kind AND closed_in = pass_start) AS closed
    FROM (SELECT pass_start, unnest(['TUMBLING', 'SLIDING']) AS kind FROM passes)
)
SELECT *, (sum(opened - closed) OVER (PARTITION BY window_type ORDER BY pass_start))::BIGINT AS held
FROM changes
