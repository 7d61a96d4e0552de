-- Every landed order line with its store as of the end of its 8-hour pass.
WITH lines AS (
    SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
passed AS (
    SELECT *, time_bucket(INTERVAL 8 HOUR, landed_at) AS pass_start FROM lines
),
versions AS (
    SELECT * FROM stores UNION ALL BY NAME SELECT * FROM store_changes
)
SELECT file_name, line_no, item_no::INT AS item_no, order_id, passed.store_id, item.item_id,
    item.qty::BIGINT * item.unit_price AS line_amount, pass_start, city, region
FROM passed LEFT JOIN versions ON versions.store_id = passed.store_id
    AND coalesce(changed_at, '-infinity') < pass_start + INTERVAL 8 HOUR
QUALIFY row_number() OVER (
    PARTITION BY file_name, line_no, item_no ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
