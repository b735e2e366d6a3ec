"""Movie neighbours, backed by either precomputed lists or a factor model.

In a well-fitted model most movie pairs exceed the threshold, so the full lists would be quadratic
in catalogue size. The unit vectors and threshold encode them losslessly in linear space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from reelmatch.functions.lists import collect_in_order, make_rec_entry
from reelmatch.functions.numeric import round_score
from reelmatch.functions.vectors import dot
from reelmatch.operators import lists
from reelmatch.operators.factors import (
    MIN_SIMILARITY,
    to_symmetric_edges,
    nearest_by_cosine,
    other_movies,
    unit_vectors,
)
from reelmatch.operators.skew import balanced_join, semi_join
from reelmatch.operators.vector_cells import approximate_matches
from reelmatch.operators.vector_search import exact_matches, exact_pairs
from reelmatch.schemas import TABLE_SCHEMAS
from reelmatch.session import literal_table
from reelmatch.sources.scratch import materialize
from reelmatch.sources.store import Store

HEAD_SIZE = 100
ENTRIES_PER_PAGE = 1000


@dataclass(frozen=True)
class StoredNeighbours:
    """One `recs` array per movie, which may be unsorted or contain invalid or duplicate entries."""

    packed: DataFrame

    def edges(self) -> DataFrame:
        """Return all valid `(mid, sim_mid, score)` edges, deduplicated by movie pair."""
        return lists.top_recs(self.packed, "mid", movie="sim_mid").drop("pos")

    def entries(self) -> DataFrame:
        """Return all `(mid, pos, sim_mid, score)` entries exactly as stored."""
        return lists.unpack_recs(self.packed, "mid", "sim_mid")

    def first(self, n: int) -> DataFrame:
        """Return `recs` arrays containing at least each movie's top `n` neighbours."""
        return self.packed

    def pages(self) -> DataFrame:
        """Return the sorted lists as `(mid, page, recs)`, with a single page per list."""
        return lists.rank_lists(self.packed, "mid").select(
            "mid", lit(0).alias("page"), "recs"
        )

    def explain(self, recs: DataFrame, ratings: DataFrame) -> DataFrame:
        """See `lists.explain_recs`."""
        return lists.explain_recs(recs, ratings, self.packed)


@dataclass(frozen=True)
class LearnedNeighbours:
    """Pairs of `units` with cosine similarity above `threshold`, with the `StoredNeighbours` API.

    `heads` caches each movie's top `head_size` neighbours and does not affect results.
    """

    units: DataFrame
    threshold: float
    heads: DataFrame
    head_size: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        head_size: int = HEAD_SIZE,
        recall: float = 1.0,
        threshold: float = MIN_SIMILARITY,
    ) -> LearnedNeighbours:
        """Build from movie vectors. The cached neighbours are exact unless `recall` is below 1."""
        normalized = materialize(unit_vectors(vectors), "unit-vectors")
        if recall >= 1:
            edges = nearest_by_cosine(normalized, threshold, head_size)
        else:
            matches = approximate_matches(
                normalized, normalized, threshold, head_size + 1, recall
            )
            edges = other_movies(matches, head_size)
        return cls(
            normalized, threshold, lists.pack_recs(edges, "mid", "sim_mid"), head_size
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames that `read_neighbours` loads, keyed by table name."""
        spark = self.units.sparkSession
        metadata = [(self.threshold, self.head_size)]
        return {
            "neighbour_vectors": self.units,
            "neighbour_heads": self.heads,
            "neighbour_info": literal_table(
                spark, metadata, TABLE_SCHEMAS["neighbour_info"]
            ),
        }

    def edges(self) -> DataFrame:
        return to_symmetric_edges(exact_pairs(self.units, self.threshold))

    def entries(self) -> DataFrame:
        return lists.with_positions(self.edges()).select(
            "mid", "pos", "sim_mid", "score"
        )

    def nearest(self, n: int, query_movies: DataFrame | None = None) -> DataFrame:
        """Return the top `n` edges with `pos` per `mid` in `query_movies` (default: all movies)."""
        query_vectors = self.units
        if query_movies is not None:
            query_vectors = semi_join(
                query_vectors, query_movies.select(col("mid").alias("id")), ["id"]
            )
        return other_movies(
            exact_matches(query_vectors, self.units, self.threshold, n + 1), n
        )

    def first(self, n: int) -> DataFrame:
        if n <= self.head_size:
            return self.heads
        return lists.pack_recs(self.nearest(n), "mid", "sim_mid")

    def pages(self) -> DataFrame:
        """Split the full lists into bounded-size pages, with the top entries on page 0."""
        page = ((col("pos") - 1) / ENTRIES_PER_PAGE).cast("int").alias("page")
        recs = collect_in_order(make_rec_entry(col("sim_mid"), col("score")), "pos")
        return self.entries().groupBy("mid", page).agg(recs.alias("recs"))

    def similar_among(self, pairs: DataFrame) -> DataFrame:
        """Add `similarity` to `(mid, sim_mid)` rows and keep non-self pairs above the threshold."""
        joined = balanced_join(pairs, self.units.toDF("mid", "own"), ["mid"])
        joined = balanced_join(
            joined, self.units.toDF("sim_mid", "other"), ["sim_mid"], like=pairs
        )
        cosine = round_score(dot(col("own"), col("other"))).alias("similarity")
        scored = joined.filter("mid != sim_mid").select(*pairs.columns, cosine)
        return scored.filter(col("similarity") > self.threshold)

    def explain(self, recs: DataFrame, ratings: DataFrame) -> DataFrame:
        """Explain a user's few `recs` by comparing them to each rated movie, building no lists."""
        recs = recs.select("uid", "mid")
        rated = ratings.select("uid", col("mid").alias("sim_mid")).distinct()
        matches = self.similar_among(balanced_join(rated, recs, ["uid"], like=ratings))
        explanations = matches.groupBy("uid", "mid").agg(
            F.min(struct(-col("similarity"), "sim_mid"))["sim_mid"].alias(
                "because_mid"
            ),
            F.max("similarity").alias("similarity"),
            count("*").alias("n_links"),
        )
        return recs.join(explanations, ["uid", "mid"], "left").fillna(
            {"similarity": 0.0, "n_links": 0}
        )


Neighbours = StoredNeighbours | LearnedNeighbours


def read_neighbours(source: Store) -> Neighbours:
    """Read the latest neighbours from a store, in whichever format they were written."""
    layer = source.layer_of("neighbour_info", "movie_neighbours")
    if not layer.has("neighbour_info"):
        return StoredNeighbours(layer.read("movie_neighbours"))
    threshold, head_size = layer.read("neighbour_info").first()
    vectors = layer.read("neighbour_vectors")
    heads = layer.read("neighbour_heads")
    return LearnedNeighbours(vectors, threshold, heads, head_size)
