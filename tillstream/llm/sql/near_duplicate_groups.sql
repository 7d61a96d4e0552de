WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
           string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM docs)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT row_no, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (row_no)
    GROUP BY row_no
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (row_no)
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS other_no
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM docs
    UNION
    SELECT other_no, reached_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id,
       doc_id IS NOT DISTINCT FROM min(reached_id) AS kept
FROM docs JOIN sizes USING (row_no) JOIN reached USING (row_no)
GROUP BY row_no, doc_id, n_shingles
