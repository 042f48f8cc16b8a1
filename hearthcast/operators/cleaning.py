"""Clean the four baseline sheets of every study and record all changes in an audit log.

Four steps run in order: normalize zone labels to their most frequent spelling, drop exact
duplicates, impute missing stock years, and rescale fuel shares to sum to 1. Conflicting rows
are retained, because only the study's planner knows which one is correct.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import zero_if_null
from hearthcast.functions.series import year_column
from hearthcast.operators.baseline import service_inventory
from hearthcast.operators.findings import OK
from hearthcast.operators.joins import count_by, null_safe_join, union_all
from hearthcast.operators.keys import SERVICE_FUEL_KEY, ZONE_KEY
from hearthcast.operators.repairs import filled_cell, rescale_fuel_mix
from hearthcast.operators.study_checks import KEYED_TABLES, find_zone_spelling_variants
from hearthcast.operators.years import explode_by_year, get_sheet_years
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.tables import LABELS, Tables

FILL_METHODS = ["interpolated", "carried"]

_LOG_DETAIL_TYPES = {
    "n_rows": "long",
    "year": "int",
    "new_label": "string",
    "old_value": "double",
    "new_value": "double",
    "old_row": "array<double>",
}


@dataclass(frozen=True)
class CleanedSheets:
    """The four cleaned `tables` in their input layout, and the audit `log`.

    A log entry identifies its rows by `study_id`, `table_name` and the `labels` that they had
    before that step. Its `change` is one of:

    - `respelled`: the zone label of `n_rows` rows was changed to `new_label`.
    - `dropped`: `n_rows` duplicates of a row with the values `old_row` were removed.
    - `interpolated`, `carried`: the stock for a `year` changed from `old_value` to `new_value`.
    - `merged`: a fuel mix row with the values `old_row` was merged with others sharing its labels.
    - `rescaled`: the share for a `year` changed from `old_value` (summed if merged) to `new_value`.
    """

    tables: dict[str, DataFrame]
    log: DataFrame


def clean_sheets(
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> CleanedSheets:
    """Apply all four steps. `materialize` stores intermediates shared by a table and the log."""
    zone_corrections = find_zone_spelling_variants(tables).filter(
        F.col("climate_zone") != F.col("preferred_zone")
    )
    zone_corrections = materialize(zone_corrections.select(*ZONE_KEY, "preferred_zone"))
    cleaned, logs = {}, []
    for table_name in KEYED_TABLES:
        rows = tables[table_name]
        if "climate_zone" in LABELS[table_name]:
            rows, spelling_log = _normalize_zone_labels(
                table_name, rows, zone_corrections
            )
            logs.append(spelling_log)
        cleaned[table_name], dedup_log = _deduplicate_rows(
            table_name, materialize(count_by(rows, rows.columns))
        )
        logs.append(dedup_log)
    cleaned["stock"], imputation_log = _impute_stock(
        cleaned["stock"], assumptions.years
    )
    cleaned["fuel_mix"], rescale_log = _normalize_fuel_shares(
        cleaned["fuel_mix"], assumptions, materialize
    )
    return CleanedSheets(cleaned, union_all([*logs, imputation_log, rescale_log]))


def compute_study_outcomes(
    tables: Tables, statuses: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return each study's `status` and, if accepted, its finite `emissions` over the horizon."""
    rows = union_all([statuses, service_inventory(tables, assumptions)])
    status = F.max("status")
    emissions = F.when(status == OK, zero_if_null(F.sum("emissions")))
    return rows.groupBy("study_id").agg(
        status.alias("status"), emissions.alias("emissions")
    )


def repair_summary(before: DataFrame, after: DataFrame, log: DataFrame) -> DataFrame:
    """Compare `compute_study_outcomes` before and after cleaning, with change counts per study."""

    def add_suffix(outcomes: DataFrame, suffix: str) -> DataFrame:
        return outcomes.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("status", "emissions")}
        )

    def count_changes(*change_types: str) -> Column:
        return F.sum(
            F.when(F.col("change").isin(*change_types), F.col("n_rows")).otherwise(0)
        )

    return (
        union_all([add_suffix(before, "before"), add_suffix(after, "after"), log])
        .groupBy("study_id")
        .agg(
            F.max("status_before").alias("status_before"),
            F.max("status_after").alias("status_after"),
            count_changes("respelled").alias("n_respelled"),
            count_changes("dropped").alias("n_dropped"),
            count_changes(*FILL_METHODS).alias("n_filled"),
            F.max("emissions_before").alias("emissions_before"),
            F.max("emissions_after").alias("emissions_after"),
        )
    )


def _normalize_zone_labels(
    table_name: str, rows: DataFrame, zone_corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    joined = null_safe_join(rows, zone_corrections, ZONE_KEY, "left")
    normalized_zone = F.coalesce("preferred_zone", "climate_zone")
    changed = joined.filter(F.isnotnull("preferred_zone"))
    change_counts = count_by(
        changed, ["study_id", *LABELS[table_name], "preferred_zone"]
    )
    log = _build_log_entries(
        table_name,
        change_counts,
        F.lit("respelled"),
        n_rows="n_rows",
        new_label="preferred_zone",
    )
    return (
        joined.withColumn("climate_zone", normalized_zone).drop("preferred_zone"),
        log,
    )


def _deduplicate_rows(
    table_name: str, row_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    duplicates = row_counts.filter(F.col("n_rows") > 1).withColumns(
        {
            "n_rows": F.col("n_rows") - 1,
            "cells": series.cells(get_sheet_years(row_counts)),
        }
    )
    log = _build_log_entries(
        table_name, duplicates, F.lit("dropped"), n_rows="n_rows", old_row="cells"
    )
    return row_counts.drop("n_rows"), log


def _impute_stock(stock: DataFrame, years: range) -> tuple[DataFrame, DataFrame]:
    neighbours = series.nearest_finite_neighbours(years, get_sheet_years(stock))
    imputed = F.transform(
        neighbours, lambda nearest, index: filled_cell(nearest, index + years.start)
    )
    rows = stock.withColumns({"old": series.cells(years), "new": imputed})
    imputed_cells = explode_by_year(rows, years, "old", "new").filter(
        F.col("new.method").isin(FILL_METHODS)
    )
    detail_cols = {"year": "year", "old_value": "old", "new_value": "new.stock_value"}
    log = _build_log_entries("stock", imputed_cells, F.col("new.method"), **detail_cols)
    return (
        _with_year_columns(rows, years, "new.stock_value").select(*stock.columns),
        log,
    )


def _normalize_fuel_shares(
    fuel_mix: DataFrame,
    assumptions: Assumptions,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Merge rows by key and rescale their shares. Years outside the horizon are only summed."""
    years = assumptions.years
    sum_exprs = (
        F.sum(name).alias(name) for name in map(year_column, get_sheet_years(fuel_mix))
    )
    input_totals = fuel_mix.groupBy(*SERVICE_FUEL_KEY).agg(
        F.count("*").alias("n_rows"), *sum_exprs
    )
    shares = rescale_fuel_mix({"fuel_mix": fuel_mix}, assumptions).groupBy(
        *SERVICE_FUEL_KEY
    )
    rescaled = shares.agg(series.collect_by_year(years, "share").alias("new"))
    rows = materialize(null_safe_join(input_totals, rescaled, SERVICE_FUEL_KEY))

    duplicate_key_rows = null_safe_join(
        fuel_mix, rows.filter(F.col("n_rows") > 1), SERVICE_FUEL_KEY, "left_semi"
    )
    duplicate_key_rows = duplicate_key_rows.withColumn(
        "cells", series.cells(get_sheet_years(fuel_mix))
    )
    cells = explode_by_year(
        rows.withColumn("old", series.cells(years)), years, "old", "new"
    )
    changed = cells.filter(~F.col("old").eqNullSafe(F.col("new")))
    detail_cols = {"year": "year", "old_value": "old", "new_value": "new"}
    logs = [
        _build_log_entries(
            "fuel_mix", duplicate_key_rows, F.lit("merged"), old_row="cells"
        ),
        _build_log_entries("fuel_mix", changed, F.lit("rescaled"), **detail_cols),
    ]
    return _with_year_columns(rows, years, "new").select(*fuel_mix.columns), union_all(
        logs
    )


def _with_year_columns(rows: DataFrame, years: range, array_col: str) -> DataFrame:
    return rows.withColumns(
        {year_column(year): F.col(array_col)[index] for index, year in enumerate(years)}
    )


def _build_log_entries(
    table_name: str, rows: DataFrame, change_type: Column, **detail_cols: str
) -> DataFrame:
    """Convert rows to log entries. `detail_cols` maps `_LOG_DETAIL_TYPES` keys to source columns."""
    detail_exprs = {"n_rows": F.lit(1)} | {
        detail: F.col(source) for detail, source in detail_cols.items()
    }
    return rows.select(
        "study_id",
        F.lit(table_name).alias("table_name"),
        F.array(*LABELS[table_name]).alias("labels"),
        change_type.alias("change"),
        *(
            detail_exprs.get(key, F.lit(None)).cast(dtype).alias(key)
            for key, dtype in _LOG_DETAIL_TYPES.items()
        ),
    )
