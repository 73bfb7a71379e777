"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([words[i : i + 4] FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
                   AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id),
    shared AS (
        SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS common
        FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 75 * (x.n + y.n - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

BENCHMARK_OVERLAP_SQL = r"""
    WITH split AS (
        SELECT is_item, id, regexp_extract_all(
                   translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)),
    widths AS (
        SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
    runs AS (
        SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS first,
               unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
        FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)),
    hits AS (
        SELECT doc.id, item.id::VARCHAR AS item_id,
               unnest(range(doc.first, doc.first + doc.width)) AS word
        FROM runs doc JOIN runs item USING (run) WHERE item.is_item AND NOT doc.is_item),
    totals AS (
        SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
        FROM hits GROUP BY id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
           totals.n_hit IS NOT NULL AS contaminated
    FROM split LEFT JOIN totals USING (id) WHERE NOT is_item"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id,
               list_dot_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
        WHERE query.vec_id % 50 = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5"""
