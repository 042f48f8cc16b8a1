"""Counts and finite sums over a Cartesian product of rows, computed without materialising it.

A *tally* `(n_finite, n_blank, total)` holds a group's count of finite values, count of null or
non-finite values, and sum of finite values. The tally of all pairwise products or sums of two
groups can be derived from their tallies. See `signed` for a variant that preserves infinities.

Counts are exact. Duplicate keys across many tables can overflow a long, and one such study must
not fail the job for all others. On overflow its counts become null, while its totals are computed
from `weight`, which is `n_finite` as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthcast.functions.numeric import to_column, finite_or_null, zero_if_null


def from_column(value: Column | str) -> Column:
    """Aggregate: compute the tally of a column."""
    finite_value = finite_or_null(value)
    n_finite = F.count(finite_value)
    return _build_tally(
        n_finite, F.count("*") - n_finite, zero_if_null(F.sum(finite_value)), n_finite
    )


def merge(tallies: Column | str) -> Column:
    """Aggregate: merge tallies across rows."""
    tallies = to_column(tallies)
    counts = sum_counts(tallies["n_finite"]), sum_counts(tallies["n_blank"])
    return _build_tally(*counts, F.sum(tallies["total"]), F.sum(tallies["weight"]))


def sum_counts(count: Column | str) -> Column:
    """Aggregate: sum a tally count, returning null if the sum or any input overflowed a long."""
    return F.when(F.count(count) == F.count("*"), F.try_sum(count))


def fill_unmatched(tally: Column | str) -> Column:
    """Replace a null tally from a left join with the tally of a single blank value."""
    return F.coalesce(tally, _build_tally(*map(F.lit, (0, 1, 0.0, 0.0))))


def cross_multiply(left: Column | str, right: Column | str) -> Column:
    """Return the tally of all pairwise products of left and right terms."""
    left, right = to_column(left), to_column(right)
    return _combine_pairwise(left, right, left["total"] * right["total"])


def cross_add(left: Column | str, right: Column | str) -> Column:
    """Return the tally of all pairwise sums of left and right terms."""
    left, right = to_column(left), to_column(right)
    return _combine_pairwise(
        left, right, left["total"] * right["weight"] + right["total"] * left["weight"]
    )


def _combine_pairwise(left: Column, right: Column, total: Column) -> Column:
    def count_pairs(left_field: str, right_field: str) -> Column:
        has_zero_count = (left[left_field] == 0) | (right[right_field] == 0)
        return F.when(has_zero_count, 0).otherwise(
            F.try_multiply(left[left_field], right[right_field])
        )

    n_mixed_pairs = F.try_add(
        count_pairs("n_blank", "n_finite"), count_pairs("n_finite", "n_blank")
    )
    n_blank = F.try_add(n_mixed_pairs, count_pairs("n_blank", "n_blank"))
    return _build_tally(
        count_pairs("n_finite", "n_finite"),
        n_blank,
        total,
        left["weight"] * right["weight"],
    )


def _build_tally(
    n_finite: Column, n_blank: Column, total: Column, weight: Column
) -> Column:
    return F.struct(
        n_finite.cast("long").alias("n_finite"),
        n_blank.cast("long").alias("n_blank"),
        total.alias("total"),
        weight.cast("double").alias("weight"),
    )
