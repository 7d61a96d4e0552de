-- The number of rows up to and including each batch.
SELECT batch_no, (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS order_count
FROM lab_orders GROUP BY batch_no
