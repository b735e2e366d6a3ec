"""Arithmetic on dense vectors stored as `array<double>`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    forall,
    greatest,
    lit,
    sqrt,
    transform,
    zip_with,
)

from reelmatch.functions.lists import bind
from reelmatch.functions.numeric import is_finite


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check that the vector has exactly `size` elements, all finite."""
    return (F.size(vector) == size) & forall(vector, is_finite)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of equal size."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def max_abs(vector: Column) -> Column:
    """Return the maximum absolute value, which is 0 only for the zero vector."""
    return greatest(array_max(vector), -array_min(vector))


def norm(vector: Column) -> Column:
    """Compute the L2 norm of a non-zero vector, scaling before squaring to avoid overflow."""

    def compute_norm(scale: Column) -> Column:
        sum_squares = aggregate(
            vector, lit(0.0), lambda acc, x: acc + (x / scale) * (x / scale)
        )
        return scale * sqrt(sum_squares)

    return bind(max_abs(vector), compute_norm)


def divide_by_norm(vector: Column) -> Column:
    """Normalize a non-zero vector to unit length."""
    return bind(norm(vector), lambda l2_norm: transform(vector, lambda x: x / l2_norm))


def multiply_by_norm(vector: Column) -> Column:
    """Multiply a non-zero vector by its L2 norm."""
    return bind(norm(vector), lambda l2_norm: transform(vector, lambda x: x * l2_norm))
