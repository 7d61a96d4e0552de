-- Each order's milliseconds on every hop, up to the first successful run after it landed.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
runs AS (
    SELECT * FROM ingest_runs WHERE outcome = 'SUCCEEDED' AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY started_at ORDER BY run_id) = 1
)
SELECT order_id, run_id,
    epoch_ms(produced_at) - epoch_ms(order_ts) AS send_ms,
    epoch_ms(consumed_at) - epoch_ms(produced_at) AS consume_ms,
    epoch_ms(landed_at) - epoch_ms(consumed_at) AS upload_ms,
    epoch_ms(started_at) - epoch_ms(landed_at) AS wait_ms,
    epoch_ms(finished_at) - epoch_ms(started_at) AS ingest_ms,
    epoch_ms(finished_at) - epoch_ms(order_ts) AS total_ms,
    CASE greatest(send_ms, consume_ms, upload_ms, wait_ms, ingest_ms)
        WHEN send_ms THEN 'send' WHEN consume_ms THEN 'consume' WHEN upload_ms THEN 'upload'
        WHEN wait_ms THEN 'wait' WHEN ingest_ms THEN 'ingest' END AS slowest_hop
FROM first_orders ASOF LEFT JOIN runs ON landed_at <= started_at
