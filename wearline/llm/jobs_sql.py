"""DuckDB reference queries for the jobs in `jobs`. Columns produced by a model are omitted."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x20\x09-\x0D]+')"
)


def _runs(table: str, width: str) -> str:
    """Return SQL that explodes word list ``w`` into n-grams of `width` words, as ``start`` (0-based) and ``run``."""
    ngrams = f"[array_to_string(w[i + 1 : i + {width}], ' ') FOR i IN range(len(w) - {width} + 1)]"
    return f"SELECT * EXCLUDE (w), unnest(range(len(w) - {width} + 1)) AS start, unnest({ngrams}) AS run FROM {table}"


CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 13) AS width FROM benchmark),
widths AS (SELECT DISTINCT width FROM items WHERE width > 0),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(d.start, d.start + d.width)) AS place
    FROM ({_runs("(FROM docs, widths)", "width")}) d JOIN ({_runs("items", "width")}) USING (run)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS ids FROM hit_words GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

WORD_COUNT_SCORES = f"""
WITH tokens AS MATERIALIZED (SELECT doc_id, held_out, unnest({_WHITESPACE_SPLIT_WORDS} || ['']) AS word FROM documents),
counts AS MATERIALIZED (SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1e0) / (n + 0.1e0 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY ALL
"""

KEY_PHRASE_POSITIONS = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
phrases (run, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')),
places AS (FROM ({_runs("docs", "3")} UNION ALL {_runs("docs", "4")}) JOIN phrases USING (run))
SELECT doc_id, len(w) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""

ARCHIVED_RECORDS = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL)
                AS refers_to
      FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
            FROM pages))
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
QUALIFY rank <= 20
"""

SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len({_WHITESPACE_SPLIT_WORDS}) AS size FROM documents)
"""

MATCHING_URL_RULES = f"""
WITH parts AS (
    SELECT page_id, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
rules (domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON (host = domain OR suffix(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS w, least(len(w), 3) AS width FROM documents),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, run FROM ({_runs("docs", "width")}) WHERE width > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (run) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)),
reach (doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
