-- The order lines whose store had another city or region than the stale list says.
WITH lines AS (
    SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
),
changes AS (
    FROM store_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY store_id, changed_at)
),
versions AS (
    SELECT *, coalesce(lead(changed_at) OVER in_order, 'infinity') AS valid_until,
        CASE WHEN row_number() OVER in_order = 1 AND store_id NOT IN (SELECT store_id FROM stores)
            THEN '-infinity' ELSE changed_at END AS valid_from
    FROM changes
    WINDOW in_order AS (PARTITION BY store_id ORDER BY changed_at)
)
SELECT file_name, line_no, item_no::INT AS item_no, order_id, store_id, order_ts,
    item.qty::BIGINT * item.unit_price AS line_amount,
    stores.city AS old_city, stores.region AS old_region, change_id, versions.city, versions.region
FROM lines JOIN versions USING (store_id) LEFT JOIN stores USING (store_id)
WHERE order_ts >= valid_from AND order_ts < valid_until AND (
    stores.city IS DISTINCT FROM versions.city OR stores.region IS DISTINCT FROM versions.region
)
