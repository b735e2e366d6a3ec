"""User registration and genre preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    flatten,
    lit,
    struct,
)

from reelmatch.functions.lists import collect_in_order, or_empty
from reelmatch.functions.text import name_hash, split_fields
from reelmatch.operators.calls import (
    CALL_ORDER,
    CheckedCalls,
    check_calls,
    filter_by_route,
)
from reelmatch.operators.ranking import top_k
from reelmatch.operators.skew import balanced_join
from reelmatch.schemas import ACCOUNT_COLUMNS


def filter_signups(calls: DataFrame) -> DataFrame:
    """Return the `register` calls with a non-null username."""
    return filter_by_route(calls, "register", *CALL_ORDER, "username").dropna(
        subset="username"
    )


def register_users(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Create accounts from the output of `filter_signups`, each with the `seq` of its call.

    Only the earliest request for an unused username is accepted. The uid is a hash of the
    username, so uids can collide.
    """
    first_signups = top_k(signups, ["username"], CALL_ORDER, 1)
    return first_signups.join(accounts, "username", "anti").select(
        "username",
        name_hash(col("username")).alias("uid"),
        lit(True).alias("is_first"),
        col("called_ms").alias("created_ms"),
        array().cast("array<string>").alias("pref_genres"),
        "seq",
    )


def add_accounts(accounts: DataFrame, new_accounts: DataFrame) -> DataFrame:
    """Append `new_accounts` to the accounts table."""
    return accounts.unionByName(new_accounts.select(*ACCOUNT_COLUMNS))


def signup_outcomes(
    signups: DataFrame, new_accounts: DataFrame, all_accounts: DataFrame
) -> DataFrame:
    """Return each sign-up's `accepted` status and, if accepted, its `uid` and a collision flag."""
    uid_collisions = all_accounts.groupBy("uid").agg(
        (count("*") > 1).alias("uid_shared")
    )
    flagged_accounts = balanced_join(
        new_accounts.select("seq", "uid"), uid_collisions, ["uid"]
    )
    is_accepted = col("uid").isNotNull().alias("accepted")
    return signups.join(flagged_accounts, "seq", "left").select(
        "seq", "username", is_accepted, "uid", "uid_shared"
    )


def prepare_preferences(calls: DataFrame, accounts: DataFrame) -> CheckedCalls:
    """Validate the `pref` calls, whose `arg` holds comma-separated genres."""
    pref_calls = filter_by_route(calls, "pref", *CALL_ORDER, "username", "arg")
    return check_calls(pref_calls, accounts, missing_genres=col("arg").isNull())


def update_preferences(accounts: DataFrame, pref_calls: DataFrame) -> DataFrame:
    """Append the selected genres in call order, clear `is_first`, and count the calls."""
    genre_lists = collect_in_order(split_fields(col("arg"), ","), *CALL_ORDER)
    updates = pref_calls.groupBy("username").agg(
        flatten(genre_lists).alias("chosen"), count("*").alias("n_calls")
    )
    updated_genres = concat(or_empty(col("pref_genres")), "chosen")
    return (
        accounts.join(updates, "username", "left")
        .withColumn("pref_genres", coalesce(updated_genres, "pref_genres"))
        .withColumn("is_first", col("is_first") & col("chosen").isNull())
        .drop("chosen")
        .fillna({"n_calls": 0})
    )


def onboard_users(accounts: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the accounts created by `calls`, with the genre preferences set after sign-up."""
    new_accounts = register_users(accounts, filter_signups(calls))
    signed_up_at = struct(col("created_ms").alias("called_ms"), "seq").alias(
        "signed_up"
    )
    pref_calls = filter_by_route(calls, "pref", *CALL_ORDER, "username", "arg").dropna()
    pref_calls = balanced_join(
        pref_calls, new_accounts.select("username", signed_up_at), ["username"]
    )
    calls_after_signup = pref_calls.filter(struct(*CALL_ORDER) > col("signed_up"))
    return update_preferences(new_accounts, calls_after_signup).select(*ACCOUNT_COLUMNS)
