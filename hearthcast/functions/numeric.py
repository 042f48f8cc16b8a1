"""Arithmetic helpers that apply the model's rules for nulls, division by zero and infinities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < INFINITY


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and positive."""
    value = to_column(value)
    return (value > 0) & (value < INFINITY)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), to_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), to_column(value))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0.0))


def total(value: Column | str) -> Column:
    """Aggregate: sum values, skipping null and NaN but keeping infinities; 0 if there are none."""
    return zero_if_null(F.sum(F.nanvl(value, F.lit(0.0))))


def ieee_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide so that x/0 is infinity with the sign of x, and 0/0 is NaN.

    A zero efficiency should be visible in the results. Plain division would fail the whole job
    because of one study, and a null would be silently excluded from every sum.
    """
    zero_division_result = to_column(numerator) * INFINITY
    return F.when(to_column(divisor) == 0, zero_division_result).otherwise(
        F.try_divide(numerator, divisor)
    )


def is_outside_tolerance(
    value: Column | str, target: float, tolerance: float
) -> Column:
    """Return whether the value is NaN or differs from `target` by more than `tolerance`."""
    return F.abs(to_column(value) - target) > tolerance


def is_null_or_out_of_range(value: Column | str, low: float, high: float) -> Column:
    """Return whether the value is null or outside the inclusive bounds."""
    value = to_column(value)
    return value.isNull() | ~value.between(low, high)


def lookup_value(mapping: Mapping[str, float], key: Column | str) -> Column:
    """Look up `key` in a small mapping of assumptions, returning null if it is missing."""
    result = F.lit(None).cast("double")
    for label, value in mapping.items():
        result = F.when(to_column(key) == label, float(value)).otherwise(result)
    return result
