"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

from ludolake.llm.quality import ABUSIVE_WORDS
from ludolake.llm.word_lists import LABELLED_ROWS, MAX_WORDS

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeats)
    GROUP BY doc_id
), given AS (
    SELECT doc_id, toxic::BOOLEAN AS toxic FROM labels
    WHERE doc_id IS NOT NULL AND toxic IS NOT NULL
    QUALIFY ('0x' || left(md5(doc_id::VARCHAR), 8))::BIGINT
            < {LABELLED_ROWS * 2**32} // count(*) OVER ()
), labelled AS (
    SELECT body, bool_and(toxic) AS toxic FROM split JOIN given USING (doc_id) GROUP BY body
), totals AS (
    SELECT count_if(toxic) AS n_toxic, count_if(NOT toxic) AS n_clean FROM labelled
), tallies AS (
    SELECT word, count_if(toxic) AS in_toxic, count_if(NOT toxic) AS in_clean
    FROM (SELECT toxic, unnest(list_distinct(regexp_extract_all(lower(body), '\pL+'))) AS word
          FROM labelled)
    WHERE length(word) <= 64 GROUP BY word
), learnt AS (
    SELECT word FROM tallies, totals
    WHERE in_toxic >= 5 AND in_toxic * n_clean >= 20 * in_clean * n_toxic
      AND 500 * in_clean < n_clean
    ORDER BY in_toxic DESC, word LIMIT {MAX_WORDS}
), abused AS (
    SELECT doc_id, count(*) AS hits
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(body), '\pL+')) AS word FROM split)
    JOIN learnt USING (word) GROUP BY doc_id HAVING hits >= 3
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed
            OR 10 * n_symbols > n_words
            OR 2 * n_dup_lines > len(lines)
            OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words
            OR 10 * len(regexp_extract_all(body, '\p{{Lu}}')) > 3 * word_chars
            OR 10 * len(regexp_extract_all(body, '[0-9]')) > 3 * word_chars
            OR 100 * coalesce(hits, 0) > n_words
            OR 400 * len(regexp_extract_all(lower(body), '\b({"|".join(ABUSIVE_WORDS)})\b'))
               > n_words) AS kept
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN abused USING (doc_id)
"""
