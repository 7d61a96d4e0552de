-- The runs of absent offsets between landed ones.
WITH landed AS (
    SELECT 'orders' AS topic, file_name, landed_at, partition_no, offset_no, produced_at
    FROM order_events
    UNION ALL
    SELECT 'payments', file_name, landed_at, partition_no, offset_no, produced_at
    FROM payment_events
),
records AS (
    SELECT topic, partition_no, offset_no, min(landed_at) AS landed_at
    FROM landed WHERE partition_no IS NOT NULL AND offset_no IS NOT NULL GROUP BY ALL
)
SELECT topic, partition_no, lag(offset_no) OVER in_order + 1 AS first_missing,
    offset_no - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
    lag(landed_at) OVER in_order AS landed_before, landed_at AS landed_after
FROM records
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
