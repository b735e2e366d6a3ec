"""Service call handling: route filtering, account lookup and validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from reelmatch.operators.skew import balanced_join, semi_join

# Sort key that determines the order in which calls are applied.
CALL_ORDER = ("called_ms", "seq")


@dataclass(frozen=True)
class CheckedCalls:
    """Validation result: the accepted calls, and the rejected calls with their `reason`."""

    accepted: DataFrame
    refused: DataFrame


def filter_by_route(calls: DataFrame, route: str, *columns: str | Column) -> DataFrame:
    """Filter calls by `route` and select `columns`."""
    return calls.filter(col("route") == route).select(*columns)


def get_calling_accounts(
    calls: DataFrame, route: str, accounts: DataFrame
) -> DataFrame:
    """Return the accounts that called `route` at least once. Usernames must match exactly."""
    return semi_join(accounts, filter_by_route(calls, route, "username"), ["username"])


def check_calls(
    calls: DataFrame,
    accounts: DataFrame,
    like: DataFrame | None = None,
    **rejection_rules: Column,
) -> CheckedCalls:
    """Look up each call's `uid`, and reject calls that have no account or match a rejection rule.

    `rejection_rules` maps each reason to its condition; the first matching reason is reported.
    If `accounts` has a `seq` column, it is already resolved per call and `seq` is the join key.
    For streaming input, `like` is a representative batch of calls used to detect hot keys.
    """
    join_key = "seq" if "seq" in accounts.columns else "username"
    resolved = balanced_join(
        calls, accounts.select(join_key, "uid"), [join_key], "left", like
    )
    rejection_rules = {"unknown_user": col("uid").isNull(), **rejection_rules}
    reason = coalesce(
        *(when(condition, name) for name, condition in rejection_rules.items())
    )
    return CheckedCalls(
        accepted=resolved.filter(reason.isNull()),
        refused=resolved.filter(reason.isNotNull()).select(
            *calls.columns, reason.alias("reason")
        ),
    )
