"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_LOWERCASE_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAREST_VECTORS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.value * c.value)::BIGINT AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item, width, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
    FROM items
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), phrases AS (
    SELECT doc_id, place, array_to_string(words[:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON len(words) >= width
), hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS place
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""
