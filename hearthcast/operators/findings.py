"""Shared validation helpers that report findings and derive a status from the first failed check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.errors import InputError
from hearthcast.operators.joins import null_safe_join

OK = "ok"
_MAX_ERROR_EXAMPLES = 5


def position_in_list(names: Sequence[str], name: Column | str) -> Column:
    """Return the 1-based position of `name` in `names`, or 0 if it is not listed."""
    return F.find_in_set(name, F.lit(",".join(names)))


def first_failed_check(checks: Sequence[str]) -> Column:
    """Aggregate to the first of `checks` present in the `check` column, or 'ok' if none is."""
    first_position = F.min(position_in_list(checks, "check"))
    return F.coalesce(
        F.get(F.split(F.lit(",".join(checks)), ","), first_position - 1), F.lit(OK)
    )


def filter_accepted(statuses: DataFrame) -> DataFrame:
    """Return the rows whose `status` is 'ok'."""
    return statuses.filter(F.col("status") == OK)


def filter_rejected(statuses: DataFrame) -> DataFrame:
    """Return the rows whose `status` names a failed check."""
    return statuses.filter(F.col("status") != OK)


def filter_by_accepted_keys(df: DataFrame, statuses: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` has the status 'ok'."""
    return null_safe_join(df, filter_accepted(statuses).select(key), [key], "left_semi")


def raise_on_findings(findings: DataFrame, key: str) -> None:
    """Raise an `InputError` listing the first few findings, if there are any."""
    examples = findings.orderBy(key, "check", "message").take(_MAX_ERROR_EXAMPLES)
    if examples:
        lines = [
            f"{key} {row[key]}, {row['check']}: {row['message']}" for row in examples
        ]
        raise InputError(
            "\n".join(["Input checks failed. The first findings are:", *lines])
        )
