-- The first landed row of each broker record, and all rows that name none.
SELECT file_name, line_no, partition_no, offset_no, order_id, order_ts, order_total
FROM order_events
QUALIFY partition_no IS NULL OR offset_no IS NULL OR row_number() OVER (
    PARTITION BY partition_no, offset_no ORDER BY landed_at, file_name, line_no
) = 1
