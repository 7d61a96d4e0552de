-- Rows and offsets per topic, landing file and partition.
WITH landed AS (
    SELECT 'orders' AS topic, file_name, landed_at, partition_no, offset_no, produced_at
    FROM order_events
    UNION ALL
    SELECT 'payments', file_name, landed_at, partition_no, offset_no, produced_at
    FROM payment_events
),
files AS (
    SELECT topic, file_name, count(*) AS file_records, min(landed_at) AS landed_at
    FROM landed GROUP BY ALL
)
SELECT topic, file_name, partition_no, count(*) AS record_count,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset, file_records, files.landed_at
FROM landed JOIN files USING (topic, file_name)
GROUP BY ALL
