"""DuckDB reference queries for testing the parts of the text jobs that SQL can express."""

import string

_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERED = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words_sql(pattern: str, text_expr: str = _LOWERED) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}')"


def _ngrams_sql(table: str, key: str, n: int) -> str:
    """Build SQL for the position (`place`) of each word in `words` and its n-gram (`run`)."""
    return f"""
    SELECT {key}, place, n_words, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING) AS run
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                 len(words) AS n_words FROM {table})"""


CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_words_sql(_ALPHANUMERIC)} AS words FROM documents),
items AS (SELECT item_id, row_number() OVER () AS line, {_words_sql(_ALPHANUMERIC)} AS words
          FROM benchmark),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, run, least(n_words, 10) AS width
    FROM ({_ngrams_sql("items", "item_id, line", 10)}) WHERE place <= greatest(n_words - 9, 1)
), passages AS (
    SELECT doc_id, place, width, array_to_string(string_split(run, ' ')[:width], ' ') AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width
          FROM ({_ngrams_sql("texts", "doc_id", 10)}))
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM passages JOIN windows USING (run, width)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_words_sql(_NON_SPACE, "text")} AS words FROM documents
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (FROM ({_ngrams_sql("texts", "doc_id", 3)}) WHERE place <= n_words - 2
                QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, list_filter(string_split(text, chr(10)),
                            lambda line: regexp_matches(line, '{_NON_SPACE}')) AS lines FROM texts)
LEFT JOIN repeats USING (doc_id)
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_words_sql(_NON_SPACE)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("texts", "doc_id", 5)})
          WHERE place <= greatest(n_words - 4, 1))
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM shingles a JOIN shingles b USING (run)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS relative FROM texts
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = relative
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(relative) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""
