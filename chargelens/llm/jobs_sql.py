"""DuckDB queries for the corpus job outputs that can be expressed in SQL."""

from __future__ import annotations

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _covered_words_sql(width: int, condition: str) -> str:
    """Build SQL counting words per document in n-grams whose ``content`` meets ``condition``."""
    return f"""
    SELECT doc_id, count(*) FILTER (is_covered) AS covered,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered) AS rest
    FROM (
        SELECT *, bool_or(is_hit) OVER (PARTITION BY doc_id ORDER BY place
            ROWS {width - 1} PRECEDING) AS is_covered
        FROM (
            SELECT doc_id, place, word, place + {width - 1} <= n_words AND {condition} AS is_hit
            FROM (
                SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                    ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS content
                FROM (
                    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                        generate_subscripts(words, 1) AS place
                    FROM split
                )
            )
        )
    ) GROUP BY doc_id"""


REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN ({_covered_words_sql(50, "min(doc_id) OVER (PARTITION BY content) < doc_id")})
    USING (doc_id)
"""

QUALITY_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeats AS ({_covered_words_sql(8, "count(*) OVER (PARTITION BY doc_id, content) > 1")})
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

SECRET_COUNTS = r"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(
        coalesce(text, ''),
        '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
    ) IF length(value) >= 12]) AS n_assign,
    len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{14,}')) AS n_access,
    len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{16,}')) AS n_hex
FROM documents
"""
