-- Records produced and landed per topic and minute, with the running balance.
WITH landed AS (
    SELECT 'orders' AS topic, file_name, landed_at, partition_no, offset_no, produced_at
    FROM order_events
    UNION ALL
    SELECT 'payments', file_name, landed_at, partition_no, offset_no, produced_at
    FROM payment_events
),
records AS (
    SELECT topic, partition_no, offset_no,
        min(produced_at) AS produced_at, min(landed_at) AS landed_at
    FROM landed
    WHERE partition_no IS NOT NULL AND offset_no IS NOT NULL AND produced_at IS NOT NULL
    GROUP BY ALL
),
minutes AS (
    SELECT topic, time_bucket(INTERVAL 1 MINUTE, moment) AS minute_start,
        count(*) FILTER (incoming) AS produced, count(*) FILTER (NOT incoming) AS landed
    FROM (
        SELECT topic, unnest([produced_at, landed_at]) AS moment, unnest([true, false]) AS incoming
        FROM records
    )
    GROUP BY ALL
)
SELECT *,
    (sum(produced - landed) OVER (PARTITION BY topic ORDER BY minute_start))::BIGINT AS backlog
FROM minutes
