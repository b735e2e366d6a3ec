"""DuckDB SQL for queries on the stored factor model, using brute-force scoring of all pairs."""

from reelmatch.plans.inputs_sql import CATALOGUE

_FINITE_FEATURES = "[x FOR x IN features IF isfinite(x)]"

VALID_USER_VECTORS = f"(SELECT uid, {_FINITE_FEATURES} AS u FROM user_vectors WHERE len(features) = 32 AND len(u) = 32)"
VALID_MOVIE_VECTORS = f"(SELECT mid, {_FINITE_FEATURES} AS m FROM movie_vectors WHERE len(features) = 32 AND len(m) = 32)"
ALL_PREDICTIONS = f"""(
    SELECT uid, mid, round(list_dot_product(u, m), 6) AS score FROM {VALID_USER_VECTORS}, {VALID_MOVIE_VECTORS}
)"""
ALL_SIMILARITIES = f"""(
    WITH sized AS (SELECT *, sqrt(list_dot_product(m, m)) AS norm FROM {VALID_MOVIE_VECTORS})
    SELECT a.mid, b.mid AS sim_mid,
           round(list_dot_product(a.m, b.m) / (a.norm * b.norm), 6) AS cosine,
           round(list_dot_product(a.m, b.m) / a.norm * b.norm, 6) AS legacy
    FROM sized a, sized b WHERE a.mid <> b.mid AND a.norm > 0 AND b.norm > 0
)"""

PREDICTED_RATINGS = f"""
    SELECT uid, mid, round(list_dot_product(u, m), 6) AS prediction
    FROM (SELECT DISTINCT uid, mid FROM ratings) JOIN {VALID_USER_VECTORS} USING (uid) JOIN {VALID_MOVIE_VECTORS} USING (mid)
"""

MODEL_RMSE = f"""
    SELECT count(*) AS n_scored, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
           sqrt(avg((score - list_dot_product(u, m)) ** 2)) AS rmse,
           stddev_pop(score) AS baseline_rmse
    FROM ratings JOIN {VALID_USER_VECTORS} USING (uid) JOIN {VALID_MOVIE_VECTORS} USING (mid) WHERE isfinite(score)
"""

USER_RECS = f"""
    SELECT uid, mid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS pos, score
    FROM {ALL_PREDICTIONS} WHERE score > 0 QUALIFY pos <= 20
"""

UNSEEN_USER_RECS = f"""
    SELECT uid, mid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS pos,
           score, name
    FROM {ALL_PREDICTIONS} JOIN {CATALOGUE} USING (mid) ANTI JOIN ratings USING (uid, mid)
    WHERE score > 0 QUALIFY pos <= 20
"""

SIMILAR_PAIRS = (
    f"SELECT mid, sim_mid, cosine AS score FROM {ALL_SIMILARITIES} WHERE cosine > 0.6"
)

NEAREST_BY_FORMULA = f"""
    SELECT formula, mid, sim_mid,
           row_number() OVER (PARTITION BY formula, mid ORDER BY score DESC, sim_mid) AS pos, score
    FROM {ALL_SIMILARITIES} UNPIVOT (score FOR formula IN (cosine, legacy))
    WHERE score > 0.6 QUALIFY pos <= 20
"""
