WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text AS original,
           coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), word_rows AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place,
           word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM word_rows
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(3) AS steps(step)
    GROUP BY row_no
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           lower(regexp_replace(line, '[^\pL\pM\pN]+', '', 'g')) AS content
    FROM (SELECT row_no, source, original, unnest(string_split(text, chr(10))) AS line FROM docs)
), judged_lines AS (
    SELECT *,
           content <> ''
               AND count(DISTINCT original) OVER (PARTITION BY source, content) > 5 AS removed
    FROM lines
), line_totals AS (
    SELECT row_no,
           count(*) FILTER (line_words > 0)
               - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           coalesce(sum(line_words) FILTER (removed), 0)::BIGINT AS n_removed_words
    FROM judged_lines
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines,
       coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept,
       n_removed_lines,
       n_removed_words
FROM docs JOIN line_totals USING (row_no) LEFT JOIN covered USING (row_no)
