-- Sets of landing files that are connected through shared records.
WITH RECURSIVE landed AS (
    SELECT 'orders' AS topic, file_name, landed_at, partition_no, offset_no, produced_at
    FROM order_events
    UNION ALL
    SELECT 'payments', file_name, landed_at, partition_no, offset_no, produced_at
    FROM payment_events
),
placed AS (
    SELECT * FROM landed WHERE partition_no IS NOT NULL AND offset_no IS NOT NULL
),
holders AS (
    SELECT DISTINCT topic, file_name,
        min(file_name) OVER (PARTITION BY topic, partition_no, offset_no) AS first_holder
    FROM placed QUALIFY file_name <> first_holder
),
links AS (
    SELECT topic, file_name, first_holder AS neighbour FROM holders
    UNION
    SELECT topic, first_holder, file_name FROM holders
),
members (topic, file_name, first_file) USING KEY (topic, file_name) AS (
    SELECT DISTINCT topic, file_name, file_name FROM links
    UNION ALL
    SELECT links.topic, links.neighbour, min(members.first_file)
    FROM members
    JOIN links USING (topic, file_name)
    JOIN recurring.members AS known
        ON known.topic = links.topic AND known.file_name = links.neighbour
    WHERE members.first_file < known.first_file
    GROUP BY links.topic, links.neighbour
)
SELECT topic, first_file, count(DISTINCT file_name) AS file_count,
    count(DISTINCT (partition_no, offset_no)) AS record_count,
    count(*) - record_count AS extra_rows,
    min(landed_at) AS started_at, max(landed_at) AS ended_at
FROM placed JOIN members USING (topic, file_name)
GROUP BY topic, first_file
