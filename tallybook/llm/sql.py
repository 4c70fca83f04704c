"""Reference DuckDB SQL for the exact corpus queries, enumerating every word window explicitly."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_TEXT = "coalesce(text, '')"
_PLAIN_WORDS = (
    rf"regexp_extract_all({_ascii_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
    WITH docs AS (
        SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
    ), windows AS (
        SELECT item_id, least(len(words), 10) AS width,
            unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
        FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0
    ), passages AS (
        SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
            unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS passage
        FROM docs, (SELECT DISTINCT width FROM windows)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM passages JOIN windows USING (passage)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = rf"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
            unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, len(words) - 48)])
                AS passage
        FROM docs
    ), removed AS (
        SELECT doc_id, unnest(range(place, place + 50)) AS place
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
    ), kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
        )
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc_id)
"""

EXACT_COPIES = rf"""
    SELECT doc_id,
        first(doc_id) OVER (PARTITION BY squeezed ORDER BY length({_TEXT}) DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY squeezed) AS group_size, doc_id = keep_id AS kept,
        sha256(squeezed) AS text_sha256
    FROM (SELECT *, regexp_replace({_TEXT}, '[\x20\x09-\x0D]', '', 'g') AS squeezed FROM documents)
"""
