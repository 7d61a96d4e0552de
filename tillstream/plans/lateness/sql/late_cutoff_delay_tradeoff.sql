-- Orders dropped and the mean wait for publication, per candidate delay and channel.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
trials AS (
    SELECT channel, order_ts, time_bucket(INTERVAL 2 MINUTE, landed_at) AS pass_start,
        time_bucket(INTERVAL 1 MINUTE, order_ts) + INTERVAL 1 MINUTE AS minute_end,
        unnest([30, 60, 120, 300, 480, 600, 1800]) AS delay_seconds
    FROM first_orders
),
passes AS (
    SELECT *, lag(cutoff_after) OVER (PARTITION BY delay_seconds ORDER BY pass_start) AS cutoff
    FROM (
        SELECT delay_seconds, pass_start,
            max(max(order_ts)) OVER (PARTITION BY delay_seconds ORDER BY pass_start)
                - to_seconds(delay_seconds) AS cutoff_after
        FROM trials GROUP BY delay_seconds, pass_start
    )
),
publications AS (
    SELECT delay_seconds, minute_end, min(pass_start) + INTERVAL 2 MINUTE AS published_at
    FROM (SELECT DISTINCT delay_seconds, minute_end FROM trials) JOIN passes USING (delay_seconds)
    WHERE cutoff_after >= minute_end
    GROUP BY ALL
),
fates AS (
    SELECT delay_seconds, channel, coalesce(order_ts <= cutoff, false) AS dropped,
        if(dropped, NULL, epoch_ms(published_at) - epoch_ms(order_ts)) AS wait_ms
    FROM trials
    JOIN passes USING (delay_seconds, pass_start)
    LEFT JOIN publications USING (delay_seconds, minute_end)
)
SELECT delay_seconds, channel, count(*) AS order_count,
    count(*) FILTER (dropped) AS dropped_orders, dropped_orders / order_count AS dropped_share,
    count(wait_ms) AS published_orders, avg(wait_ms) / 1000 AS mean_wait_seconds
FROM fates GROUP BY delay_seconds, channel
