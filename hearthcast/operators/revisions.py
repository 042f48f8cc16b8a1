"""Resolve and validate planners' edits to individual stock cells.

Conflicts are resolved by last-write-wins on `edited_at`, then `revision_id`. Taking the maximum is
order-independent and idempotent, so edits may arrive late, duplicated or in arbitrary batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, MAX_YEAR, MIN_YEAR, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import is_finite, is_null_or_out_of_range
from hearthcast.operators.joins import null_safe_join, shuffle_join
from hearthcast.operators.keys import CELL_KEY, STOCK_SERIES_KEY
from hearthcast.operators.years import get_sheet_years, year_array

EDIT_ORDER = ["edited_at", "revision_id"]

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def has_invalid_year() -> Column:
    """Return whether a revision's year is null or outside the allowed range."""
    return is_null_or_out_of_range("stock_year", MIN_YEAR, MAX_YEAR)


def affects_baseline(assumptions: Assumptions, year_col: str = "stock_year") -> Column:
    """Return whether a revision or cell has the modelled stock type and is within the horizon."""
    in_horizon = F.col(year_col).between(assumptions.first_year, assumptions.last_year)
    return (F.col("stock_name") == assumptions.stock_name) & in_horizon


def stock_on_file(stock: DataFrame) -> DataFrame:
    """Build one row per stock series, with `on_file` mapping years to their maximum finite value."""
    years = get_sheet_years(stock)
    values_by_year = F.map_from_arrays(year_array(years), series.max_finite(years))
    return stock.groupBy(*STOCK_SERIES_KEY).agg(values_by_year.alias("on_file"))


def build_initial_cells(stock: DataFrame) -> DataFrame:
    """Unpivot stock to one cell per series and year, keeping nulls, in `get_latest_edits` format."""
    return stock_on_file(stock).select(
        *STOCK_SERIES_KEY,
        F.explode("on_file").alias("year", "stock_value"),
        F.lit(None).cast("timestamp").alias("edited_at"),
        F.lit(None).cast("long").alias("revision_id"),
        F.lit(False).alias("is_delete"),
    )


def get_latest_edits(revisions: DataFrame) -> DataFrame:
    """Return each cell's latest edit and row count, `n_revisions`, for batch or streaming input."""
    value = F.when(~F.col("is_delete"), F.col("stock_value")).alias("stock_value")
    return (
        revisions.filter(~has_invalid_year())
        .groupBy(*STOCK_SERIES_KEY, F.col("stock_year").alias("year"))
        .agg(
            F.max(F.struct(*EDIT_ORDER, "is_delete", value)).alias("edit"),
            F.count("*").alias("n_revisions"),
        )
        .select(*CELL_KEY, "edit.*", "n_revisions")
    )


def get_effective_edits(revisions: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the batch's latest edit per cell, unless the stored edit is at least as recent.

    Deleted cells remain in `cells` as tombstones, so a late-arriving older edit cannot restore them.
    """
    version = F.struct(*EDIT_ORDER)
    stored_versions = cells.filter(F.col("revision_id").isNotNull()).select(
        *CELL_KEY, version.alias("stored")
    )
    edits = get_latest_edits(revisions).drop("n_revisions")
    return shuffle_join(
        edits, stored_versions, CELL_KEY, "left_anti", F.col("stored") >= version
    )


def filter_active_cells(cells: DataFrame) -> DataFrame:
    """Return the cells that are not deleted."""
    return cells.filter(~F.col("is_delete")).select(
        *CELL_KEY, "stock_value", "revision_id"
    )


def validate_revisions(
    revisions: DataFrame, stock_lookup: DataFrame, max_ratio: float = 2.0
) -> DataFrame:
    """Add `value_on_file` and `problem`, the first check a revision fails (null if all pass)."""
    value = F.col("stock_value")
    existing = F.col("value_on_file")
    is_upsert = ~F.col("is_delete")
    problem = (
        F.when(has_invalid_year(), "bad_year")
        .when(F.col("on_file").isNull(), "unknown_series")
        .when(is_upsert & ((value < 0) | ~is_finite(value)), "bad_value")
        .when(
            is_upsert
            & (existing > 0)
            & ~value.between(existing / max_ratio, existing * max_ratio),
            "jump",
        )
    )
    return (
        null_safe_join(revisions, stock_lookup, STOCK_SERIES_KEY, "left")
        .withColumn("value_on_file", F.try_element_at("on_file", "stock_year"))
        .withColumn("problem", problem)
        .drop("on_file")
    )


def daily_activity(
    revisions: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Count already deduplicated revisions per study and UTC edit day, in any session time zone."""
    edited_micros = F.unix_micros("edited_at")
    midnight_micros = edited_micros - F.pmod(
        edited_micros, F.lit(_MICROSECONDS_PER_DAY)
    )
    edit_day = F.date_from_unix_date(
        F.rint(midnight_micros / _MICROSECONDS_PER_DAY).cast("int")
    )
    is_late = F.unix_micros("received_at") - edited_micros > _MICROSECONDS_PER_DAY
    return revisions.groupBy("study_id", edit_day.alias("edit_day")).agg(
        F.count("*").alias("n_revisions"),
        F.count_if("is_delete").alias("n_deletes"),
        F.count_if(affects_baseline(assumptions)).alias("n_baseline"),
        F.count_if(is_late).alias("n_late"),
    )
