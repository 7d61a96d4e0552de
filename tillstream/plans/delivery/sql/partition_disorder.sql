-- Per partition, the records whose event time is behind that of a lower offset.
WITH records AS (
    SELECT partition_no, offset_no, epoch_ms(min(order_ts)) AS ms FROM order_events
    WHERE partition_no IS NOT NULL AND offset_no IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT partition_no, max(ms) OVER (PARTITION BY partition_no ORDER BY offset_no) - ms AS behind
    FROM records
)
SELECT partition_no, count(*) AS record_count, count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind >= 120000) AS beyond_delay, max(behind) AS max_behind_ms
FROM compared GROUP BY partition_no
