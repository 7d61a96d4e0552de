-- The unread records of each group and partition at the end of each 10-minute block.
WITH readers AS (
    SELECT *, unnest((
        SELECT list(DISTINCT time_bucket(INTERVAL 10 MINUTE, produced_at) + INTERVAL 10 MINUTE)
        FROM topic_records
    )) AS checked_at
    FROM (SELECT DISTINCT group_id, topic FROM offset_commits)
    JOIN (SELECT DISTINCT topic, partition_no FROM topic_records) USING (topic)
),
positions AS (
    SELECT *, (
        SELECT next_offset FROM offset_commits AS commits
        WHERE commits.group_id = readers.group_id AND commits.topic = readers.topic
            AND commits.partition_no = readers.partition_no AND committed_at < checked_at
        ORDER BY committed_at DESC, next_offset DESC LIMIT 1
    ) AS committed_offset
    FROM readers
)
SELECT positions.*, count(offset_no) AS lag_records, min(produced_at) AS oldest_waiting_at
FROM positions LEFT JOIN topic_records AS records
    ON records.topic = positions.topic AND records.partition_no = positions.partition_no
    AND produced_at < checked_at AND (committed_offset IS NULL OR offset_no >= committed_offset)
GROUP BY ALL
