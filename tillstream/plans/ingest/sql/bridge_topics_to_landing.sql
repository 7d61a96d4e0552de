-- The line that each readable record lands as, without the name of its file.
SELECT topic, partition_no, offset_no,
    replace(replace(try(decode(record_value)), chr(13), ' '), chr(10), ' ') AS line_text
FROM topic_records WHERE topic IN ('orders', 'payments') AND line_text IS NOT NULL
