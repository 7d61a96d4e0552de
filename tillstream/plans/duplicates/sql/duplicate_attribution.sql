-- Each later row of an order id, with its original and its cause.
WITH identified AS (
    SELECT *, partition_no IS NULL OR offset_no IS NULL AS unplaced,
        (store_id, channel, payment_method, order_ts, currency, order_total, items) AS message
    FROM order_events WHERE order_id IS NOT NULL
)
SELECT file_name, line_no, order_id,
    first_value(file_name) OVER of_order AS original_file_name,
    first_value(line_no) OVER of_order AS original_line_no,
    epoch_ms(landed_at) - epoch_ms(first_value(landed_at) OVER of_order) AS delay_ms,
    message IS NOT DISTINCT FROM first_value(message) OVER of_order AS same_message,
    CASE WHEN NOT unplaced AND row_number() OVER of_record > 1 THEN 'BRIDGE'
        WHEN bool_or(unplaced) OVER of_order THEN 'AMBIGUOUS'
        ELSE 'APPLICATION' END AS cause
FROM identified
WINDOW of_order AS (PARTITION BY order_id ORDER BY landed_at, file_name, line_no),
    of_record AS (
        PARTITION BY order_id, partition_no, offset_no ORDER BY landed_at, file_name, line_no
    )
QUALIFY row_number() OVER of_order > 1
