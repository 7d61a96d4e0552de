-- The orders and payments that could still match after each 2-minute pass.
WITH arrivals AS (
    SELECT time_bucket(INTERVAL 2 MINUTE, landed_at) AS pass_start, order_ts, NULL AS payment_ts
    FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    UNION ALL
    SELECT time_bucket(INTERVAL 2 MINUTE, landed_at), NULL, payment_ts
    FROM payment_events WHERE order_id IS NOT NULL AND payment_ts IS NOT NULL AND status = 'SUCCESS'
),
passes AS (
    SELECT pass_start, count(order_ts) AS order_rows, count(payment_ts) AS payment_rows,
        max(max(order_ts)) OVER (ORDER BY pass_start) - INTERVAL 2 MINUTE AS order_cutoff,
        max(max(payment_ts)) OVER (ORDER BY pass_start) - INTERVAL 2 MINUTE AS payment_cutoff
    FROM arrivals GROUP BY pass_start
),
cutoffs AS (
    SELECT pass_start, CASE WHEN order_cutoff <= payment_cutoff THEN order_cutoff
        WHEN payment_cutoff < order_cutoff THEN payment_cutoff END AS joint_cutoff
    FROM passes
)
SELECT cutoffs.pass_start, joint_cutoff,
    count(order_ts) FILTER (
        joint_cutoff IS NULL OR epoch_ms(order_ts) + 900000 >= epoch_ms(joint_cutoff)
    ) AS orders_held,
    count(payment_ts) FILTER (joint_cutoff IS NULL OR payment_ts >= joint_cutoff) AS payments_held
FROM cutoffs JOIN arrivals ON arrivals.pass_start <= cutoffs.pass_start
GROUP BY ALL
