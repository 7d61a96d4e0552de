-- Orders that landed under a store change which the first store list does not reflect.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
changed AS (
    SELECT change_id, store_id, city, region,
        coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS amount
    FROM first_orders JOIN store_changes USING (store_id)
    WHERE changed_at <= landed_at
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT change_id, changed.store_id, if(stores.store_id IS NULL, 'MISSING', 'OUTDATED') AS problem,
    stores.city AS stale_city, stores.region AS stale_region, changed.city, changed.region,
    count(*) AS order_count, sum(amount) AS revenue
FROM changed LEFT JOIN stores ON stores.store_id = changed.store_id
WHERE stores.store_id IS NULL
    OR changed.city IS DISTINCT FROM stores.city
    OR changed.region IS DISTINCT FROM stores.region
GROUP BY ALL
