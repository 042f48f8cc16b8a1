"""Workbook versioning: uploads with the same `file_path` are versions of one workbook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.operators.catalog import TABLE_KEY, Catalog, get_annual_rows, value_in
from hearthcast.operators.findings import OK, filter_accepted
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.running import with_running_aggregates
from hearthcast.operators.years import explode_by_year
from hearthcast.sources.sheet_specs import BASELINE_SHEETS

# Versions are ordered by modification time, not arrival time.
VERSION_ORDER = ["modified_at", "file_id"]


def _latest_version(*columns: str, among: Column | None = None) -> Column:
    version = F.struct(*VERSION_ORDER, *columns)
    return F.max(version if among is None else F.when(among, version))


def get_current_versions(files: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest accepted version of each `file_path`."""
    return (
        filter_accepted(files)
        .groupBy("file_path")
        .agg(_latest_version()["file_id"].alias("file_id"))
    )


def summarize_workbooks(files: DataFrame) -> DataFrame:
    """Return the file counts, latest status and latest accepted results for each `file_path`."""
    is_accepted = F.col("status") == OK
    return (
        files.groupBy("file_path")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(~is_accepted).alias("n_rejected"),
            _latest_version("status")["status"].alias("latest_status"),
            _latest_version("emissions", "scenario_mmbtu", among=is_accepted).alias(
                "current"
            ),
        )
        .select(
            "*",
            F.col("current.file_id").alias("current_file_id"),
            "current.emissions",
            "current.scenario_mmbtu",
        )
        .drop("current")
    )


def pair_successive_versions(files: DataFrame) -> DataFrame:
    """Pair each accepted `file_id` with the previous accepted version (`previous_file_id`), if any."""
    versions = with_running_aggregates(
        filter_accepted(files).select("file_path", *VERSION_ORDER),
        ["file_path"],
        VERSION_ORDER,
        previous=(F.max, F.struct(*VERSION_ORDER)),
    )
    return versions.select(
        "file_id", F.col("previous.file_id").alias("previous_file_id")
    ).dropna()


def get_baseline_inputs(
    catalog: Catalog, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return the rows of the four baseline tables as `labels` and an array of yearly `values`."""
    values_expr = f"array({', '.join(map(value_in, assumptions.years))}) as values"
    return get_annual_rows(catalog, *BASELINE_SHEETS).selectExpr(
        *TABLE_KEY, "labels", values_expr
    )


def compute_version_differences(
    inputs: DataFrame, version_pairs: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return the baseline inputs added, removed or changed between successive versions.

    Takes the outputs of `get_baseline_inputs` and `pair_successive_versions`. A file is the new
    version in at most one pair and the old version in at most one. Its rows are joined to both
    pairs, so a single aggregation aligns the old and new values of every row.
    """
    pair_key = ["file_id", "previous_file_id"]
    unpivoted_pairs = version_pairs.selectExpr(
        *pair_key,
        "stack(2, file_id, true, previous_file_id, false) as (workbook_id, is_new)",
    )
    is_new, values = F.col("is_new"), F.col("values")
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    differences = (
        null_safe_join(inputs, unpivoted_pairs, ["workbook_id"])
        .groupBy(*pair_key, "table_name", "labels")
        .agg(
            F.max(F.when(~is_new, values)).alias("old_value"),
            F.max(F.when(is_new, values)).alias("new_value"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change_type)
    )
    return (
        explode_by_year(differences, assumptions.years, "old_value", "new_value")
        .filter((F.col("change") != "changed") | ~old.eqNullSafe(new))
        .select(
            *pair_key,
            "table_name",
            "labels",
            "year",
            "change",
            "old_value",
            "new_value",
        )
    )
