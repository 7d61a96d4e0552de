-- Each consumer group's positions in the order and payment topics, as starting offsets.
WITH partitions AS (
    FROM (
        SELECT topic, partition_no FROM topic_records
        UNION SELECT topic, partition_no FROM offset_commits
    ) WHERE topic IN ('orders', 'payments')
),
positions AS (
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_no ORDER BY committed_at DESC, next_offset DESC
    ) = 1
),
readers AS (SELECT DISTINCT group_id FROM offset_commits),
starts AS (
    SELECT group_id, topic, partition_no, next_offset,
        count(offset_no) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS unread
    FROM readers CROSS JOIN partitions
        LEFT JOIN positions USING (group_id, topic, partition_no)
        LEFT JOIN topic_records USING (topic, partition_no)
    GROUP BY ALL
),
topics AS (
    SELECT group_id, topic, count(*) AS n, count(*) - count(next_offset) AS earliest,
        sum(unread) AS unread,
        string_agg(
            format('"{}":{}', partition_no, coalesce(next_offset, -2)), ',' ORDER BY partition_no
        ) AS offsets
    FROM starts GROUP BY group_id, topic
)
SELECT group_id,
    concat('{', string_agg('"' || topic || '":{' || offsets || '}', ',' ORDER BY topic), '}')
        AS starting_offsets,
    coalesce(sum(n), 0)::BIGINT AS partition_count,
    coalesce(sum(earliest), 0)::BIGINT AS from_earliest,
    coalesce(sum(unread), 0)::BIGINT AS records_to_read
FROM readers LEFT JOIN topics USING (group_id)
GROUP BY group_id
