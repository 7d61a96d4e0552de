-- Orders whose stated total cannot be confirmed from their lines.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
)
SELECT order_id, store_id, order_total, coalesce(len(items), 0) AS line_count,
    coalesce(list_sum([item.qty FOR item IN items]), 0)::BIGINT AS units_sold,
    coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
    order_total - revenue AS difference,
    CASE WHEN line_count = 0 THEN 'NO_ITEMS'
        WHEN list_bool_or([item.qty IS NULL OR item.unit_price IS NULL FOR item IN items])
            THEN 'INCOMPLETE_LINE'
        WHEN order_total IS NULL THEN 'NO_TOTAL'
        WHEN difference <> 0 THEN 'MISMATCH' END AS finding
FROM first_orders WHERE finding IS NOT NULL
