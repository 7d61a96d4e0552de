-- The records at or after the bridge group's latest commit in their partition.
WITH positions AS (
    SELECT topic, partition_no, next_offset AS resumed_from
    FROM offset_commits WHERE group_id = 'bridge'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_no ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)
SELECT topic, partition_no, offset_no, produced_at,
    octet_length(record_value) AS value_bytes, resumed_from
FROM topic_records LEFT JOIN positions USING (topic, partition_no)
WHERE topic IN ('orders', 'payments') AND (resumed_from IS NULL OR offset_no >= resumed_from)
