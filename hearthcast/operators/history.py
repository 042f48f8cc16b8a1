"""Version history (SCD Type 2) of stock cells, and point-in-time baselines.

Emissions are linear in the stock, so each version has its own contribution, and a baseline is the
sum of the contributions valid at its timestamp. An edit replaces one contribution with another, so
one running sum gives the effect of every edit without rerunning the model.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import finite_or_null, zero_if_null
from hearthcast.operators.baseline import fuel_use_per_unit
from hearthcast.operators.emissions import emission_factor
from hearthcast.operators.joins import null_safe_join, union_all
from hearthcast.operators.keys import CELL_KEY, STOCK_SERIES_KEY, ZONE_KEY
from hearthcast.operators.revisions import (
    EDIT_ORDER,
    has_invalid_year,
    affects_baseline,
    build_initial_cells,
)
from hearthcast.operators.running import with_running_aggregates
from hearthcast.operators.years import extract_at_year
from hearthcast.sources.tables import Tables

# Totals with a magnitude below this threshold are reported as zero.
NEGLIGIBLE_EMISSIONS = 0.001

_STUDY_YEAR_KEY = ["study_id", "year"]
# Contributions are summed as decimals, so reverting an edit restores the total exactly. Values that
# would overflow are summed separately and counted, so no rounding error remains once all are removed.
_EXACT, _TOO_LARGE = "decimal(27, 12)", 1e15
_PARTIAL_SUM_COLUMNS = ("exact", "outsized", "n_outsized")


def build_stock_versions(stock: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build one version row per initial cell and per distinct revision with a valid year.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), when the revision
    `replaced_by` takes effect. A null bound is open-ended. Edits are applied in order of `edited_at`
    and then `revision_id`, regardless of late arrival or the number of edits per cell. A deletion is
    a tombstone version, with `is_delete` set and a null value.
    """
    edits = revisions.filter(~has_invalid_year()).select(
        *STOCK_SERIES_KEY,
        F.col("stock_year").alias("year"),
        F.when(~F.col("is_delete"), F.col("stock_value")).alias("stock_value"),
        *EDIT_ORDER,
        "is_delete",
    )
    sort_key = F.struct(*EDIT_ORDER)
    edits_with_previous = with_running_aggregates(
        edits.distinct(), CELL_KEY, EDIT_ORDER, previous=(F.max, sort_key)
    )
    end_times = edits_with_previous.select(
        *CELL_KEY,
        "previous.revision_id",
        F.col("edited_at").alias("valid_to"),
        F.col("revision_id").alias("replaced_by"),
    )
    versions = build_initial_cells(stock).unionByName(edits.distinct())
    history = null_safe_join(versions, end_times, [*CELL_KEY, "revision_id"], "left")
    return history.withColumnRenamed("edited_at", "valid_from")


def with_version_emissions(
    versions: DataFrame, tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Add each version's finite `emissions`; null for other stock types and outside the horizon."""
    years = assumptions.years
    rates = (
        fuel_use_per_unit(tables, assumptions)
        .withColumn("factor", emission_factor(assumptions))
        .groupBy(*ZONE_KEY)
        .agg(series.apply_per_year(years, "sum({0} * factor)", "rate").alias("rate"))
    )
    emissions = zero_if_null(finite_or_null(F.col("stock_value") * F.col("rate")))
    return (
        extract_at_year(
            null_safe_join(versions, rates, ZONE_KEY, "left"), years, "rate"
        )
        .withColumn(
            "emissions", F.when(affects_baseline(assumptions, "year"), emissions)
        )
        .drop("rate")
    )


def get_cells_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the non-deleted cells valid at `as_of`. Naive datetimes are treated as UTC."""
    timestamp = F.lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    is_unexpired = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return history.filter(has_started & is_unexpired & ~F.col("is_delete"))


def compute_emissions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Compute baseline `emissions` for each study and year that has modelled cells at `as_of`."""
    cells = get_cells_as_of(history, as_of).filter(F.isnotnull("emissions"))
    return _aggregate_partial_sums(cells).select(
        *_STUDY_YEAR_KEY,
        _combine_partial_sums(*map(F.col, _PARTIAL_SUM_COLUMNS)).alias("emissions"),
    )


def revision_effects(history: DataFrame) -> DataFrame:
    """Compute the cell value and the study's emissions for that year before and after each revision.

    The running sum is computed in sorted blocks to handle skew when one study has most of the edits.
    """
    superseded = history.filter(F.isnotnull("replaced_by")).select(
        F.col("replaced_by").alias("revision_id"),
        F.col("stock_value").alias("old_value"),
        F.col("emissions").alias("old_emissions"),
    )
    sum_terms = zip(
        _PARTIAL_SUM_COLUMNS,
        _split_sum_terms("emissions"),
        _split_sum_terms("old_emissions"),
    )
    deltas = (
        history.filter(F.isnotnull("revision_id"))
        .join(superseded, "revision_id", "left")
        .withColumns({name: new - old for name, new, old in sum_terms})
    )
    # A study's initial total has a null timestamp, so it sorts before all of its edits.
    initial_totals = _aggregate_partial_sums(
        history.filter(F.isnull("revision_id") & (F.col("emissions") != 0))
    )
    revision_cols = [
        "revision_id",
        *CELL_KEY,
        "valid_from",
        "valid_to",
        "old_value",
        "stock_value",
    ]
    running_totals = with_running_aggregates(
        union_all(
            [deltas.select(*revision_cols, *_PARTIAL_SUM_COLUMNS), initial_totals]
        ),
        _STUDY_YEAR_KEY,
        ["valid_from", "revision_id"],
        **{f"{name}_before": (F.sum, F.col(name)) for name in _PARTIAL_SUM_COLUMNS},
    )
    sums_before = [
        F.coalesce(f"{name}_before", F.lit(0)) for name in _PARTIAL_SUM_COLUMNS
    ]
    sums_after = [
        previous_sum + F.col(name)
        for previous_sum, name in zip(sums_before, _PARTIAL_SUM_COLUMNS)
    ]
    return (
        running_totals.filter(F.isnotnull("revision_id"))
        .select(
            *revision_cols,
            _combine_partial_sums(*sums_before).alias("emissions_before"),
            _combine_partial_sums(*sums_after).alias("emissions_after"),
        )
        .withColumnRenamed("stock_value", "new_value")
    )


def _split_sum_terms(col_name: str) -> list[Column]:
    value = zero_if_null(col_name)
    would_overflow = F.abs(value) >= _TOO_LARGE
    decimal_value = F.when(would_overflow, 0.0).otherwise(value).cast(_EXACT)
    return [
        decimal_value,
        F.when(would_overflow, value).otherwise(0.0),
        would_overflow.cast("long"),
    ]


def _aggregate_partial_sums(cells: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(term).alias(name)
        for name, term in zip(_PARTIAL_SUM_COLUMNS, _split_sum_terms("emissions"))
    )
    return cells.groupBy(*_STUDY_YEAR_KEY).agg(*sum_exprs)


def _combine_partial_sums(
    decimal_sum: Column, overflow_sum: Column, overflow_count: Column
) -> Column:
    total = decimal_sum.cast("double") + F.when(
        overflow_count > 0, overflow_sum
    ).otherwise(0.0)
    return F.when(F.abs(total) < NEGLIGIBLE_EMISSIONS, 0.0).otherwise(total)
