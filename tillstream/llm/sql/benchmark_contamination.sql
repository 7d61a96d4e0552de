WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT row_no, is_item, id, n_words, place,
           list(word) OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS ahead
    FROM (SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM texts)
), patterns AS (
    SELECT id::VARCHAR AS item_id, ahead AS pattern, len(ahead) AS size
    FROM places WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + patterns.size)) AS hit
    FROM (SELECT row_no, place, ahead[1:size] AS pattern
          FROM places, (SELECT DISTINCT size FROM patterns) WHERE NOT is_item)
    JOIN patterns USING (pattern)
)
SELECT id AS doc_id,
       len(words) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
