"""DuckDB reference implementations of the corpus queries, where they can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

EXACT_COPY_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

LICENSE_PHRASE_COUNTS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
),
phrases(label, parts) AS (
    VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
        ('reserved', ['all', 'rights', 'reserved'])
),
places AS (
    SELECT doc, label,
        unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(parts)] = parts]) AS word
    FROM docs JOIN phrases ON list_contains(words, parts[1])
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(word) AS n_base,
    min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc)
GROUP BY doc
"""
