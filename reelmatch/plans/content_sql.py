"""DuckDB reference queries for genre features and similarity, computed per movie, not profile."""

from reelmatch.plans.inputs_sql import CATALOGUE, split_sql

_GENRE_WORDS = split_sql("lower(coalesce(genres, ''))", r"[| \t\n\v\f\r]")

GENRE_TOKENS = f"SELECT mid, {_GENRE_WORDS} AS words FROM {CATALOGUE}"

GENRE_TFIDF = f"""
    SELECT *, tf * ln(((SELECT count(DISTINCT mid) FROM movies) + 1) / (df + 1)) AS weight
    FROM (
        SELECT mid, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT mid, unnest(words) AS term FROM ({GENRE_TOKENS})) GROUP BY mid, term
    )
"""

NEAREST_BY_GENRE = f"""
    WITH units AS (
        SELECT mid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS weight
        FROM ({GENRE_TFIDF}) WHERE weight > 0
    ),
    scores AS (
        SELECT a.mid, b.mid AS sim_mid, round(sum(a.weight * b.weight), 6) AS score
        FROM units a JOIN units b USING (term) WHERE a.mid <> b.mid GROUP BY ALL
    )
    SELECT mid, sim_mid,
           row_number() OVER (PARTITION BY mid ORDER BY score DESC, sim_mid) AS pos, score
    FROM scores WHERE score > 0.6 QUALIFY pos <= 20
"""
