-- Top-level field names and JSON types per landing folder.
WITH objects AS (
    SELECT *, try(line_text::JSON) AS body
    FROM landing_lines WHERE folder IN ('orders', 'payments') AND json_type(body) = 'OBJECT'
),
fields AS (
    SELECT folder, landed_at, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type
    FROM objects, LATERAL json_each(body) AS field
    QUALIFY row_number() OVER (
        PARTITION BY file_name, line_no, field.key ORDER BY field.id DESC
    ) = 1
)
SELECT folder, field_name, json_type, count(*) AS line_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    CASE folder
        WHEN 'orders' THEN field_name IN (
            'order_id', 'store_id', 'channel', 'payment_method',
            'order_ts', 'currency', 'order_total', 'items'
        )
        ELSE field_name IN ('payment_id', 'order_id', 'payment_ts', 'status', 'amount', 'method')
    END AS declared
FROM fields GROUP BY folder, field_name, json_type
