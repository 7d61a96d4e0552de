-- Records and keys per partition, and the keys that also turn up in another partition.
WITH marked AS (
    SELECT topic, partition_no, record_key,
        count(*) OVER (PARTITION BY topic) AS in_topic,
        count(*) OVER (PARTITION BY topic, record_key) AS with_key,
        count(*) OVER (PARTITION BY topic, record_key, partition_no) AS with_key_here
    FROM topic_records
)
SELECT topic, partition_no, count(*) AS record_count, record_count / max(in_topic) AS topic_share,
    record_count - count(record_key) AS keyless_records, count(DISTINCT record_key) AS key_count,
    count(DISTINCT record_key) FILTER (with_key > with_key_here) AS scattered_keys,
    max(with_key_here) FILTER (record_key IS NOT NULL) AS hottest_key_records
FROM marked GROUP BY topic, partition_no
