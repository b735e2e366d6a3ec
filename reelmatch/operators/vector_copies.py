"""Approximate similarity self-join for vectors that may contain many duplicates.

Duplicates would dominate the calibration samples and concentrate all recall loss on pairs of
distinct vectors. Vectors are therefore deduplicated before the search, and the results are expanded
back to all duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr

from reelmatch.functions.numeric import round_score
from reelmatch.functions.vectors import dot
from reelmatch.operators.skew import MAX_HOT_KEYS, balanced_join
from reelmatch.operators.vector_cells import approximate_matches
from reelmatch.operators.vector_search import exact_matches
from reelmatch.sources.scratch import materialize
from reelmatch.sources.sizes import n_cores


def approximate_pairs(
    vectors: DataFrame, min_score: float, recall: float, seed: int
) -> DataFrame:
    """Approximate `exact_pairs`, returning each pair once.

    All qualifying pairs of identical vectors are found; the rest at roughly the target `recall`.
    """
    groups = vectors.groupBy("features").agg(
        F.min("id").alias("id"), count("*").alias("n")
    )
    groups = materialize(groups, "distinct-vectors")
    distinct = groups.select("id", "features")
    duplicated = groups.filter("n > 1")
    # Missing a match between large groups would lose many pairs, so match the largest exactly.
    hot_ids = [
        row.id
        for row in duplicated.orderBy(desc("n"), "id").select("id").take(MAX_HOT_KEYS)
    ]
    cold_vectors = distinct.filter(~col("id").isin(hot_ids))
    cold_pairs = approximate_matches(
        cold_vectors, cold_vectors, min_score, None, recall, seed, once=True
    )
    if not hot_ids:
        return cold_pairs

    hot_pairs = exact_matches(
        distinct.filter(col("id").isin(hot_ids)), distinct, min_score
    )
    hot_pairs = hot_pairs.filter(~col("match").isin(hot_ids) | expr("id < match"))
    self_score = round_score(dot(col("features"), col("features"))).alias("score")
    self_pairs = duplicated.select("id", col("id").alias("match"), self_score)
    self_pairs = self_pairs.filter(col("score") > min_score)
    members = balanced_join(
        vectors.withColumnRenamed("id", "copy"), duplicated, ["features"]
    )
    id_mapping = materialize(members.select("id", "copy"), "vector-copies")

    def expand_ids(pairs: DataFrame, id_col: str) -> DataFrame:
        lookup = id_mapping.toDF(id_col, "copy")
        joined = balanced_join(pairs, lookup, [id_col], "left", like=lookup)
        return joined.withColumn(id_col, coalesce("copy", id_col)).select(
            "id", "match", "score"
        )

    def expand_with_repartition(pairs: DataFrame) -> DataFrame:
        # Repartition so that a single task does not generate all the pairs of a large group.
        return expand_ids(
            expand_ids(pairs, "id").repartition(n_cores(pairs), "id"), "match"
        )

    return (
        expand_ids(expand_ids(cold_pairs, "id"), "match")
        .union(expand_with_repartition(hot_pairs))
        .union(expand_with_repartition(self_pairs).filter("id < match"))
    )
