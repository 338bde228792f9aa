"""DuckDB reference implementations of the text queries expressible in SQL, written directly from their definitions."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SEPARATOR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_sql(text_expr: str, pattern: str = _NON_WHITESPACE_PATTERN) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}')"


def _windows_sql(table: str, key: str, width: str) -> str:
    """Build SQL that selects every `width`-word n-gram of a table's `words` as `phrase`, with its `start` and `size`."""
    return f"""
    SELECT {key}, {width} AS size, unnest(starts) AS start,
        unnest(list_transform(starts, lambda i: array_to_string(words[i:i + {width} - 1], ' '))) AS phrase
    FROM (SELECT *, range(1, len(words) - {width} + 2) AS starts FROM {table} WHERE len(words) > 0)"""


# Covers every column of `language_model_scores` except the log-bilinear model's score.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_words_sql(_LOWERCASE_TEXT)}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_words_sql(_LOWERCASE_TEXT, _NON_SEPARATOR_PATTERN)} AS words FROM documents),
items AS (SELECT item_id, {_words_sql(_LOWERCASE_TEXT, _NON_SEPARATOR_PATTERN)} AS words FROM benchmark),
wanted AS ({_windows_sql("items", "item_id", "least(len(words), 13)")}),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM wanted)) AS width FROM docs),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(found.start, found.start + found.size)) AS place
    FROM ({_windows_sql("sized", "doc_id", "width")}) AS found JOIN wanted USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n, count(DISTINCT item) AS m,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(m, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id,
        CASE WHEN strlen(payload) >= 1000 THEN nullif(last_id, page_id) END AS original
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type, original AS refers_to
FROM marked"""

UNREPEATED_WORDS = f"""
WITH docs AS (SELECT doc_id, {_words_sql("text")} AS words FROM documents),
repeated AS (SELECT * FROM ({_windows_sql("docs", "doc_id", "35")}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
covered AS (SELECT doc_id, unnest(range(start, start + size)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256(coalesce(joined, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_words_sql(_LOWERCASE_TEXT)} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT DISTINCT doc_id, phrase FROM ({_windows_sql("docs", "doc_id", "least(len(words), 5)")}))
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id) GROUP BY doc_id"""
