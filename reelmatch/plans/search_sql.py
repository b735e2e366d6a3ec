"""DuckDB SQL for the search index and search queries. Scores every pair that shares a term."""

from reelmatch.plans.inputs_sql import MOVIE_SUMMARIES, CATALOGUE
from reelmatch.plans.statistics_sql import TAG_ROLLUP


def tokens_sql(expr: str) -> str:
    """Build SQL that tokenizes `expr` into one row per search token."""
    return rf"unnest(regexp_extract_all(lower({expr}), '[\p{{L}}\p{{Nd}}]+'))"


POSTINGS = f"""
    SELECT field_name, term, mid, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY field_name, mid)::BIGINT AS doc_len,
           count(*) OVER (PARTITION BY field_name, term) AS df
    FROM (
        SELECT field_name, mid, {tokens_sql("text")} AS term
        FROM (SELECT * FROM {CATALOGUE} LEFT JOIN ({TAG_ROLLUP}) USING (mid))
        UNPIVOT (text FOR field_name IN (name, descri, genres, actors, directors, tags))
    ) GROUP BY field_name, term, mid
"""

BM25_POSTINGS = f"""
    SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * doc_len / (n_tokens / n))) AS weight
    FROM (
        SELECT *, count(DISTINCT mid) OVER (PARTITION BY field_name) AS n,
               sum(tf) OVER (PARTITION BY field_name) AS n_tokens
        FROM ({POSTINGS})
    )
"""


def _top_results_sql(scores_query: str) -> str:
    return f"""
        SELECT query_text, mid, pos, score, name, avg_score
        FROM (
            SELECT *, row_number() OVER (PARTITION BY query_text ORDER BY score DESC, mid) AS pos
            FROM ({scores_query})
        ) JOIN {MOVIE_SUMMARIES} USING (mid) WHERE pos <= 100
    """


SEARCH_RESULTS = _top_results_sql(f"""
    SELECT query_text, mid, round(max(total), 6) AS score
    FROM (
        SELECT query_text, mid, field_name, sum(weight) AS total
        FROM (
            SELECT DISTINCT arg AS query_text, {tokens_sql("arg")} AS term
            FROM service_calls WHERE route = 'search'
        ) JOIN ({BM25_POSTINGS}) USING (term)
        WHERE field_name IN ('name', 'descri') GROUP BY ALL
    ) GROUP BY ALL
""")

# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to one byte each.
_ALPHABET = "array_to_string(list_distinct(string_split(typed || term, '')), '')"
_ONE_BYTE_CHARACTERS = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"

FUZZY_GENRE_RESULTS = _top_results_sql(f"""
    WITH words AS (SELECT DISTINCT mid, {tokens_sql("genres")} AS term FROM movies),
    pairs AS (
        SELECT *, {_ALPHABET} AS alphabet, {_ONE_BYTE_CHARACTERS} AS bytes
        FROM (SELECT DISTINCT arg, lower(arg) AS typed FROM service_calls WHERE route = 'genres')
        JOIN (SELECT DISTINCT term FROM words) ON abs(length(typed) - length(term)) <= 2
    ),
    distances AS (
        SELECT *,
               levenshtein(translate(typed, alphabet, bytes), translate(term, alphabet, bytes)) AS d
        FROM pairs
    )
    SELECT arg AS query_text, mid,
           round(max(1 - d / greatest(length(typed), length(term))), 6) AS score
    FROM distances JOIN words USING (term)
    WHERE d <= CASE WHEN length(typed) <= 2 THEN 0 WHEN length(typed) <= 5 THEN 1 ELSE 2 END
    GROUP BY ALL
""")

NEAREST_BY_TEXT = f"""
    WITH postings AS ({BM25_POSTINGS}),
    picked AS (
        SELECT mid, field_name, term FROM postings
        QUALIFY row_number() OVER (
            PARTITION BY mid ORDER BY round(tf * idf, 6) DESC, field_name, term
        ) <= 25
    ),
    scores AS (
        SELECT picked.mid, other.mid AS sim_mid, round(sum(weight), 6) AS score
        FROM picked JOIN postings other USING (field_name, term)
        WHERE other.mid <> picked.mid GROUP BY ALL
    )
    SELECT mid, sim_mid,
           row_number() OVER (PARTITION BY mid ORDER BY score DESC, sim_mid) AS pos, score
    FROM scores QUALIFY pos <= 6
"""
