"""DuckDB reference implementations of the corpus queries that can be expressed in SQL, used as test oracles."""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )
"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
    windows AS (
        SELECT item_id, width,
               unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
        FROM items WHERE width > 0
    ),
    runs AS (
        SELECT row_no, unnest(range(len(words) - width + 1)) AS start,
               unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
        FROM docs, (SELECT DISTINCT width FROM windows)
    ),
    hits AS (
        SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
        FROM (SELECT row_no, item_id, unnest(range(start, start + width)) AS word_no FROM runs JOIN windows USING (run))
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (row_no)
"""
