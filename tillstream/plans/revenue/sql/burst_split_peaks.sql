-- The minute boundaries with a burst on both sides, and the revenue around them.
WITH first_orders AS (
    SELECT * FROM order_events WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) = 1
),
nearby AS (
    SELECT order_ts,
        coalesce(list_sum([item.qty::BIGINT * item.unit_price FOR item IN items]), 0) AS revenue,
        time_bucket(INTERVAL 1 MINUTE, order_ts) + to_minutes(unnest([0, 1])) AS boundary_ts
    FROM first_orders
),
boundaries AS (
    SELECT boundary_ts, count(*) AS orders,
        count(*) FILTER (order_ts >= boundary_ts - INTERVAL 10 SECOND AND order_ts < boundary_ts)
            AS just_before,
        count(*) FILTER (order_ts >= boundary_ts AND order_ts < boundary_ts + INTERVAL 10 SECOND)
            AS just_after,
        sum(if(order_ts < boundary_ts, revenue, 0)) AS before_revenue,
        sum(if(order_ts >= boundary_ts, revenue, 0)) AS after_revenue,
        sum(revenue) AS sliding_revenue
    FROM nearby GROUP BY boundary_ts
)
SELECT boundary_ts, just_before + just_after AS burst_orders,
    before_revenue, after_revenue, sliding_revenue,
    sliding_revenue - greatest(before_revenue, after_revenue) AS understated_by
FROM boundaries
WHERE just_before >= greatest(1, orders / 6) AND just_after >= greatest(1, orders / 6)
