"""DuckDB reference queries for the exact operators, over ``documents`` and ``benchmark``.

The queries assume that ``doc_id`` is unique and non-null.
"""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _extract_words(pattern: str) -> str:
    return f"regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '{pattern}')"


_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_WHITESPACE_TOKENS = _extract_words(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_TOKENS = _extract_words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, text_sha256
    FROM (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[at_word : at_word + 4], ' ')
            FOR at_word IN generate_series(1, greatest(len(words) - 4, sign(len(words))))
        ]) AS shingle
        FROM (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS neighbour
        FROM sized one JOIN sized other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
    reached AS (
        SELECT doc_id AS origin, doc_id FROM documents
        UNION SELECT origin, neighbour FROM reached JOIN links USING (doc_id))
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY ALL"""

REPEATED_LINES = f"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (
        SELECT *, {_ascii_lower(f"regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')")} AS key
        FROM lines),
    repeated AS (
        SELECT key, max(doc_id) AS keep_id FROM keyed
        WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keep_id) AS n_dropped,
        sha256(coalesce(
            string_agg(line, chr(10) ORDER BY place) FILTER ((doc_id < keep_id) IS NOT TRUE), ''
        )) AS kept_sha256
    FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
    WITH items AS (
        SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 10) AS width
        FROM benchmark WHERE width > 0),
    known AS (
        SELECT item_id, unnest([
            array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)
        ]) AS phrase
        FROM items),
    texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM (
            SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest([
                array_to_string(words[n + 1 : n + width], ' ')
                FOR n IN range(len(words) - width + 1)
            ]) AS phrase
            FROM texts, (SELECT DISTINCT width FROM items))
        JOIN known USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""
