"""Numeric validation, rounding and strict parsing."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    lit,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

SCORE_SCALE = 1e6

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports Parquet filter pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def round_score(value: Column) -> Column:
    """Round to six decimal places, with halves rounded away from zero.

    Scores are rounded before comparison so that nondeterministic summation order doesn't affect
    ties or threshold checks. Magnitudes of 1e10 or more are left unchanged, because a double that
    large has fewer than six decimal places of precision.
    """
    return when(
        F.abs(value) < 1e10, F.round(value * SCORE_SCALE) / SCORE_SCALE
    ).otherwise(value)


def round_decimal_mean(value: Column) -> Column:
    """Round the mean of a few low-precision decimals to six places, like `round_score`.

    Such a mean often falls exactly on a rounding midpoint. Floating-point summation error is
    rounded off first so that it doesn't determine the rounding direction.
    """
    return F.round(F.round(value, 11), 6)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    quotient = call_function("div", value, lit(divisor))
    return quotient - (value % divisor < 0).cast("bigint")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer (optional sign, ASCII digits, no padding). Return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and padding. Return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def format_score(score: Column) -> Column:
    """Format a score with two decimal places, omitting the second if it is zero."""
    return regexp_replace(format_string("%.2f", score), r"0\z", "")
