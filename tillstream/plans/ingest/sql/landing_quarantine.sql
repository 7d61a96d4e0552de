-- The rejected landing lines, each with the first reason that applies.
WITH objects AS (
    SELECT *, try(line_text::JSON) AS body,
        body ->> if(folder = 'orders', 'order_ts', 'payment_ts') AS time_text
    FROM landing_lines WHERE folder IN ('orders', 'payments')
),
checked AS (
    SELECT *, body ->> 'order_id' AS order_id,
        CASE WHEN time_text ~ '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time,
        order_id IS NOT NULL AND event_time IS NOT NULL AS accepted
    FROM objects
)
SELECT file_name, line_no, folder, line_text,
    CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'BLANK'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'NOT_AN_OBJECT'
        WHEN order_id IS NULL THEN 'NO_ORDER_ID'
        WHEN time_text IS NULL THEN 'NO_TIME'
        ELSE 'BAD_TIME' END AS reason
FROM checked WHERE NOT accepted
