"""Apply all types of write requests in one batch, with the same result as applying them in order.

The only cross-table dependency is whether the caller has an account at the time of the call. Once
that is resolved for every call, each row depends only on the calls that reference its key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nvl, when

from reelmatch.functions.text import name_hash
from reelmatch.operators import accounts as users
from reelmatch.operators.calls import CALL_ORDER, filter_by_route
from reelmatch.operators.changes import (
    DELETE_ROUTES,
    filter_after_last_removal,
    append_tags,
    apply_rating_calls,
    delete_by_keys,
    prepare_tags,
)
from reelmatch.operators.events import prepare_ratings
from reelmatch.operators.ranking import with_previous_match
from reelmatch.operators.skew import balanced_join
from reelmatch.sources.scratch import materialize

_USERNAME_ROUTES = ("register", "remove_user", "pref", "rate", "newtag")
WRITE_ROUTES = (*_USERNAME_ROUTES, "remove_movie", "remove_rating", "remove_tag")


def apply_writes(
    tables: Mapping[str, DataFrame], calls: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the four collections with `calls` applied, and the rejected calls with a `reason`."""
    callers = materialize(_resolve_caller_uids(calls, tables["accounts"]), "callers")
    pref_calls = users.prepare_preferences(calls, callers)
    rating_calls = prepare_ratings(calls, callers)
    tag_calls = prepare_tags(calls, callers)

    def get_deletes(table: str) -> DataFrame:
        route, keys = DELETE_ROUTES[table]
        return filter_by_route(
            calls.withColumnRenamed("arg", "tag"), route, *CALL_ORDER, *keys
        )

    def drop_deleted(accepted: DataFrame, table: str) -> DataFrame:
        return filter_after_last_removal(
            accepted, get_deletes(table), DELETE_ROUTES[table][1]
        )

    remaining = delete_by_keys(
        {name: tables[name] for name in tables if name != "ratings"}, calls
    )
    new_accounts = users.register_users(
        remaining["accounts"], drop_deleted(users.filter_signups(calls), "accounts")
    )
    accounts = users.add_accounts(remaining["accounts"], new_accounts)
    accounts = users.update_preferences(
        accounts, drop_deleted(pref_calls.accepted, "accounts")
    )
    collections = {
        "movies": remaining["movies"],
        "ratings": apply_rating_calls(
            tables["ratings"], rating_calls.accepted, get_deletes("ratings")
        ),
        "movie_tags": append_tags(
            remaining["movie_tags"], drop_deleted(tag_calls.accepted, "movie_tags")
        ),
        "accounts": accounts.drop("n_calls"),
    }

    reason = when(isnull("username"), "missing_name").when(
        isnotnull("uid"), "name_taken"
    )
    signup_rejections = filter_by_route(
        callers, "register", "seq", reason.alias("reason")
    ).dropna()
    other_rejections = (
        validated.refused.select("seq", "reason")
        for validated in (pref_calls, rating_calls, tag_calls)
    )
    return collections, calls.join(
        reduce(DataFrame.union, other_rejections, signup_rejections), "seq"
    )


def _resolve_caller_uids(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each call's username to its `uid` as of that call, or null if it has no account."""
    route = col("route")
    user_calls = calls.filter(route.isin(*_USERNAME_ROUTES)).select(
        *CALL_ORDER, "route", "username"
    )
    with_stored_uid = balanced_join(
        user_calls, accounts.select("username", "uid"), ["username"], "left"
    )
    timeline = with_previous_match(
        with_stored_uid,
        "username",
        CALL_ORDER,
        signup=route == "register",
        removal=route == "remove_user",
    )
    has_signed_up = isnotnull("username") & (col("signup") > nvl("removal", lit(-1)))
    uid = coalesce(
        when(isnull("removal"), col("uid")),
        when(has_signed_up, name_hash(col("username"))),
    )
    return timeline.select("seq", "route", "username", uid.alias("uid"))
