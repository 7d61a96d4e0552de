-- The rows and revenue of the six named tables after each 8-hour pass.
WITH landed AS (
    SELECT *, time_bucket(INTERVAL 8 HOUR, landed_at) AS pass_start,
        coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
        order_id IS NOT NULL AND order_ts IS NOT NULL AS valid
    FROM order_events
),
passes AS (
    SELECT pass_start,
        max(max(order_ts) FILTER (valid)) OVER earlier - INTERVAL 2 MINUTE AS cutoff
    FROM landed GROUP BY pass_start
    WINDOW earlier AS (ORDER BY pass_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
silver AS (
    FROM landed JOIN passes USING (pass_start) WHERE valid AND (cutoff IS NULL OR order_ts > cutoff)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
windows AS (
    SELECT 'gold_store_revenue_tumbling' AS table_name, store_id,
        time_bucket(INTERVAL 1 MINUTE, order_ts) + INTERVAL 1 MINUTE AS window_end,
        sum(revenue) AS revenue
    FROM silver GROUP BY ALL
    UNION ALL
    SELECT 'gold_store_revenue_sliding', store_id,
        time_bucket(INTERVAL 30 SECOND, order_ts) + to_seconds(ahead), sum(revenue)
    FROM silver, range(30, 150, 30) AS steps(ahead) GROUP BY ALL
),
newest AS (SELECT pass_start, max(order_ts) AS order_ts FROM silver GROUP BY pass_start),
written AS (
    SELECT 'bronze_orders' AS table_name, pass_start, 1 AS n, revenue FROM landed WHERE valid
    UNION ALL SELECT 'silver_orders', pass_start, 1, revenue FROM silver
    UNION ALL SELECT 'silver_order_lines', pass_start, len(items), revenue FROM silver
    UNION ALL SELECT 'gold_enriched_order_lines', pass_start, len(items), revenue FROM silver
    UNION ALL
    SELECT table_name,
        (SELECT min(pass_start) FROM newest WHERE window_end + INTERVAL 2 MINUTE <= order_ts),
        1, revenue
    FROM windows
),
asked AS (
    SELECT pass_start, unnest([
        'bronze_orders', 'silver_orders', 'silver_order_lines', 'gold_enriched_order_lines',
        'gold_store_revenue_tumbling', 'gold_store_revenue_sliding'
    ]) AS table_name
    FROM passes
)
SELECT asked.pass_start, asked.table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(revenue), 0) AS revenue
FROM asked LEFT JOIN written
    ON written.table_name = asked.table_name AND written.pass_start <= asked.pass_start
GROUP BY ALL
