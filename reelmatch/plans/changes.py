"""Jobs that apply the service's write requests to the stored tables.

Each job reads one snapshot and writes the next to its own output directory. A rerun starts from the
same snapshot, so no request is applied twice. Jobs with non-idempotent updates also record the
calls they applied, so downstream jobs can skip them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, zeroifnull

from reelmatch.operators import accounts as users
from reelmatch.operators import changes, events, statistics
from reelmatch.operators.calls import CALL_ORDER, filter_by_route
from reelmatch.operators.catalogue import deduplicate_movies, hydrate_recs
from reelmatch.operators.feeds import cold_start_recs
from reelmatch.operators.live import recent_ratings
from reelmatch.operators.search import (
    extend_tag_postings,
    search_documents,
    with_tag_field,
)
from reelmatch.operators.skew import anti_join, semi_join
from reelmatch.operators.writes import WRITE_ROUTES, apply_writes
from reelmatch.plans.inputs import (
    read_averages,
    read_collections,
    read_genre_charts,
    read_pending_calls,
    read_rating_counts,
    read_ratings,
)
from reelmatch.plans.search import index_tables
from reelmatch.session import run_concurrently
from reelmatch.sources.layouts import write_keyed, write_preserving_layouts
from reelmatch.sources.scratch import materialize, materialize_all
from reelmatch.sources.store import Store, open_stores, write_table


def rating_submission_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submitted ratings, update the recent-rating queues and write the event log.

    Request scores are out of ten and are halved to stars. The latest request for a user-movie pair
    sets its score, and existing rows keep their timestamp. Returns the full updated table with each
    row's `outcome`: `kept`, `updated` or `inserted`.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    calls = events.prepare_ratings(read_pending_calls(source), source.read("accounts"))
    accepted = materialize(calls.accepted, "rating-events")
    net_changes = events.aggregate_rating_events(accepted, CALL_ORDER)
    tables = {
        "ratings": changes.upsert_ratings(read_ratings(source), net_changes),
        "recent_ratings": recent_ratings(
            _with_queued_ratings(accepted, source), order=CALL_ORDER
        ),
        "quarantine/rate_calls": calls.refused,
    }
    ratings = write_preserving_layouts(source, output, **tables)["ratings"]
    _write_rating_log(events.emit_rating_events(accepted), output)
    return ratings


def emit_rating_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert rating requests to events and write the prefixed log lines that the stream consumes.

    A valid request has a known user, a movie and a finite score. Returns the events, each with the
    `line` that was written for it.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    calls = events.prepare_ratings(
        source.read("service_calls"), source.read("accounts")
    )
    rating_events = events.emit_rating_events(calls.accepted.drop("called_ms"))
    _write_rating_log(rating_events, output)
    return rating_events


def statistics_after_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update rating counts and average scores from rating and delete requests.

    Only affected movies are re-aggregated, from their remaining rows, because subtracting a very
    large score from a stored sum would lose precision. Results are merged into the input store's
    statistics, which are computed from its ratings if missing. The ratings table is not rewritten,
    so the uncommitted calls are stored alongside the statistics for the next run.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    calls = output.write("counted_rating_calls", _uncommitted_rating_calls(source))
    affected_mids = calls.select("mid")
    updated_ratings = changes.apply_rating_calls(
        semi_join(read_ratings(source, affected_mids), affected_mids, ["mid"]),
        rated=calls.filter("score IS NOT NULL"),
        removed=calls.filter("score IS NULL"),
    )
    counts, averages, totals = materialize_all(
        counts=read_rating_counts(source),
        averages=read_averages(source),
        totals=statistics.monthly_totals(updated_ratings),
    )
    updated_stats = output.write_all(
        rating_counts=statistics.merge_partial_counts(
            anti_join(counts, affected_mids, ["mid"]), totals
        ),
        average_scores=statistics.merge_partial_averages(
            anti_join(averages, affected_mids, ["mid"]), totals
        ),
    )

    def join_stats(counts: DataFrame, averages: DataFrame, suffix: str) -> DataFrame:
        joined = counts.join(averages.select("mid", "avg_score"), "mid", "left")
        return joined.toDF("mid", f"n_{suffix}", f"avg_{suffix}")

    return (
        join_stats(counts, averages, "before")
        .join(join_stats(*updated_stats.values(), "after"), "mid", "full")
        .fillna({"n_before": 0, "n_after": 0})
        .select("mid", "n_before", "n_after", "avg_before", "avg_after")
    )


def tag_submission_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append submitted tags to the tag table and to the movies' search documents.

    New tags follow a document's existing tags in call order, without deduplication. Returns each
    movie's `tags`, the number added, and its row count in the updated tag table.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    tags = source.read("movie_tags")
    pending = read_pending_calls(source, "applied_tag_calls")
    calls = changes.prepare_tags(pending, source.read("accounts"))
    documents = source.read_or(
        "search_documents", lambda: search_documents(source.read("movies"), tags)
    )
    tables = {
        "movie_tags": changes.append_tags(tags, calls.accepted),
        "search_documents": changes.append_document_tags(documents, calls.accepted),
        **_build_updated_ledger(source, "applied_tag_calls", calls.accepted),
        "quarantine/tag_calls": calls.refused,
        **_add_tags_to_index(source, calls.accepted),
    }
    written_tables = write_preserving_layouts(source, output, **tables)
    tag_counts = written_tables["movie_tags"].groupBy("mid").count()
    return (
        written_tables["search_documents"]
        .join(tag_counts, "mid", "left")
        .select("mid", "tags", "n_added", zeroifnull("count").alias("n_tag_rows"))
    )


def user_registration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create accounts from sign-ups, rejecting duplicate usernames and flagging `uid` collisions.

    The first sign-up for an available username is `accepted`. Its `uid` is a 32-bit hash of the
    username; on a hash collision, the account is still created and is marked `uid_shared`.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    accounts = source.read("accounts")
    signups = users.filter_signups(read_pending_calls(source))
    new_accounts = users.register_users(accounts, signups)
    updated_accounts = output.write(
        "accounts", users.add_accounts(accounts, new_accounts)
    )
    return users.signup_outcomes(signups, new_accounts, updated_accounts)


def update_preferences_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append users' genre preferences to their accounts and clear the first-visit flag.

    Preferences are appended verbatim, including duplicates, so a repeated genre is more likely to
    be picked for the cold-start feed. Returns all accounts, with the `n_calls` applied to each.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    accounts = source.read("accounts")
    calls = users.prepare_preferences(
        read_pending_calls(source, "applied_pref_calls"), accounts
    )
    tables = {
        "accounts": users.update_preferences(accounts, calls.accepted),
        **_build_updated_ledger(source, "applied_pref_calls", calls.accepted),
        "quarantine/pref_calls": calls.refused,
    }
    return output.write_all(**tables)["accounts"]


def new_user_onboarding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Register new users, apply their genre preferences and build their first feed.

    Only preferences submitted after sign-up are applied, in this job or a later one. Writes the
    updated accounts table and returns the new users' cold-start recommendations with movie names.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    accounts = source.read("accounts")
    calls = read_pending_calls(source, "applied_pref_calls")
    new_accounts = materialize(users.onboard_users(accounts, calls), "accounts")
    processed_calls = users.prepare_preferences(calls, new_accounts).accepted
    output.write_all(
        accounts=users.add_accounts(accounts, new_accounts),
        **_build_updated_ledger(source, "applied_pref_calls", processed_calls),
    )
    recs = cold_start_recs(new_accounts, read_genre_charts(source), seed=seed)
    recs = recs.select("username", "mid", "uid", "genre", "pos", "score")
    return hydrate_recs(recs, deduplicate_movies(source.read("movies"), "name"))


def delete_by_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply delete requests to movies, ratings, tags and accounts, and return the remaining rows.

    All rows matching a requested key are deleted. Deletes do not cascade, so a deleted movie's
    ratings are retained. In the result, `label` is a movie name, a tag or a username.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    remaining = changes.delete_by_keys(
        read_collections(source), read_pending_calls(source)
    )
    written_tables = write_preserving_layouts(source, output, **remaining)
    return _union_collections(written_tables).select(
        "table_name", "uid", "mid", "label"
    )


def service_writes_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all sign-ups, preferences, ratings, tags and deletes as if sequentially in call order.

    A new account can rate immediately, a deleted one must sign up again first, and rating a pair
    after its deletion inserts a new row. The four collections are written in their keyed layouts
    for lookups. Returns all their rows, where `label` is a movie name, a tag or a username, and an
    account's `ts` is its creation time.
    """
    source, output = open_stores(spark, data_dir, output_dir)
    calls = read_pending_calls(source, "applied_tag_calls", "applied_pref_calls")
    calls = calls.filter(col("route").isin(*WRITE_ROUTES))
    collections, rejected = apply_writes(read_collections(source), calls)
    audit_tables = {
        **_build_updated_ledger(source, "applied_write_calls", calls),
        "quarantine/write_calls": rejected,
    }
    writes = [
        partial(write_keyed, output, name, df) for name, df in collections.items()
    ]
    run_concurrently(spark, [*writes, partial(output.write_all, **audit_tables)])
    return _union_collections(read_collections(output))


def _union_collections(collections: Mapping[str, DataFrame]) -> DataFrame:
    column_mapping = {
        "name": "label",
        "tag": "label",
        "username": "label",
        "created_ms": "ts",
    }
    dfs = (
        df.withColumnsRenamed(column_mapping).withColumn("table_name", lit(name))
        for name, df in collections.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).select(
        "table_name", "uid", "mid", "label", "score", "ts", "is_first", "pref_genres"
    )


def _build_updated_ledger(
    source: Store, name: str, processed_calls: DataFrame
) -> dict[str, DataFrame]:
    """Return `{name: ledger}` with the sequence numbers of `processed_calls` appended."""
    new_entries = processed_calls.select("seq")
    return {
        name: source.read(name).union(new_entries) if source.has(name) else new_entries
    }


def _uncommitted_rating_calls(source: Store) -> DataFrame:
    """Return rating events and deletes (null score) that the stored ratings may not yet reflect."""
    pending = read_pending_calls(source)
    upserts = events.prepare_ratings(pending, source.read("accounts")).accepted
    deletes = filter_by_route(
        pending, "remove_rating", *CALL_ORDER, "uid", "mid"
    ).dropna()
    calls = upserts.unionByName(deletes, allowMissingColumns=True)
    layer = source.layer_of("counted_rating_calls", "ratings")
    if layer.has("counted_rating_calls"):
        return calls.unionByName(layer.read("counted_rating_calls")).distinct()
    return calls


def _with_queued_ratings(accepted: DataFrame, source: Store) -> DataFrame:
    """Union accepted ratings with those queued by an earlier run, skipping any with the same `seq`."""
    if not source.has("recent_ratings"):
        return accepted
    queued = source.read("recent_ratings").select("uid", inline("events"))
    return accepted.unionByName(queued.join(accepted, "seq", "anti"))


def _add_tags_to_index(source: Store, new_tags: DataFrame) -> dict[str, DataFrame]:
    """Return the search index tables updated with `new_tags`, or `{}` if no index is stored."""
    if not source.has("search_postings"):
        return {}
    postings = source.read("search_postings")
    tag_postings = postings.filter(col("field_name") == "tags")
    updated_postings = materialize(
        extend_tag_postings(tag_postings, source.read("movies"), new_tags),
        "tag-postings",
    )
    return index_tables(with_tag_field(postings, updated_postings))


def _write_rating_log(rating_events: DataFrame, output: Store) -> None:
    write_table(rating_events.select("line"), output.folder("rating_log").path, "text")
