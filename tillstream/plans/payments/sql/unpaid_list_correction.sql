-- The orders that are unpaid by the rows that 8-hour passes keep, or by all rows.
WITH events AS (
    SELECT true AS is_order, order_id, order_ts AS event_time, landed_at FROM order_events
    UNION ALL
    SELECT false, order_id, payment_ts, landed_at FROM payment_events WHERE status = 'SUCCESS'
),
landed AS (
    SELECT *, time_bucket(INTERVAL 8 HOUR, landed_at) AS pass_start
    FROM events WHERE order_id IS NOT NULL AND event_time IS NOT NULL
),
newest AS (
    SELECT pass_start,
        max(max(event_time) FILTER (is_order)) OVER (ORDER BY pass_start) AS of_orders,
        max(max(event_time) FILTER (NOT is_order)) OVER (ORDER BY pass_start) AS of_payments
    FROM landed GROUP BY pass_start
),
cutoffs AS (
    SELECT pass_start, CASE WHEN of_orders IS NOT NULL AND of_payments IS NOT NULL
        THEN least(of_orders, of_payments) - INTERVAL 2 MINUTE END AS cutoff
    FROM newest
),
marked AS (
    SELECT is_order, order_id, event_time,
        bool_or(entering IS NULL OR event_time > entering) AS kept
    FROM landed JOIN (
        SELECT pass_start, lag(cutoff) OVER (ORDER BY pass_start) AS entering FROM cutoffs
    ) USING (pass_start)
    GROUP BY ALL
),
judged AS (
    SELECT placed.order_id, placed.event_time AS order_ts, min(paid.event_time) AS paid_ts,
        placed.kept AND NOT coalesce(bool_or(paid.kept), false) AS listed
    FROM (FROM marked WHERE is_order) AS placed
    LEFT JOIN (FROM marked WHERE NOT is_order) AS paid ON paid.order_id = placed.order_id
        AND paid.event_time BETWEEN placed.event_time AND placed.event_time + INTERVAL 15 MINUTE
    WHERE placed.event_time + INTERVAL 15 MINUTE < (SELECT max(cutoff) FROM cutoffs)
    GROUP BY placed.order_id, placed.event_time, placed.kept
)
SELECT order_id, order_ts,
    CASE WHEN NOT listed THEN 'ADDED' WHEN paid_ts IS NULL THEN 'CONFIRMED'
        ELSE 'WITHDRAWN' END AS outcome,
    paid_ts
FROM judged WHERE listed OR paid_ts IS NULL
