"""Detect likely unit errors: scales that are far from their peer group's median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import is_positive
from hearthcast.operators.joins import count_by, null_safe_join, union_all
from hearthcast.operators.running import with_running_aggregates
from hearthcast.operators.years import explode_by_year
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.tables import Tables

PEER_GROUP_KEY = ["study_id", "stock_name", "demand"]
MAX_PEERS_IN_ONE_TASK = 100_000


def find_scale_outliers(
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
    factor: float = 8.0,
    min_cells: int = 5,
    max_peers_in_one_task: int = MAX_PEERS_IN_ONE_TASK,
) -> DataFrame:
    """Return cells more than `factor` times above or below the median for their demand and year.

    A peer group is the finite, positive cells of one study, stock type and demand. Spark's built-in
    median holds a whole group in memory, so it is used only for groups with a small row count.
    Larger groups use a distributed sort. Both methods are exact.
    """
    years = assumptions.years
    scales = tables["demand_scaling"].filter(F.col("demand").isNotNull())
    large_groups = checkpoint(
        count_by(scales, PEER_GROUP_KEY).filter(F.col("n_rows") > max_peers_in_one_task)
    )
    if large_groups.isEmpty():
        cells = _with_small_group_medians(scales, years)
    else:
        cells = union_all(
            [
                _with_small_group_medians(
                    null_safe_join(scales, large_groups, PEER_GROUP_KEY, "left_anti"),
                    years,
                ),
                _with_large_group_medians(
                    null_safe_join(scales, large_groups, PEER_GROUP_KEY, "left_semi"),
                    years,
                ),
            ]
        )
    ratio = F.try_divide("scale", "median_scale")
    # Rounding is slow, so evaluate it only for cells whose unrounded ratio is out of range.
    is_outlier = ~ratio.between(1 / factor, factor) & ~F.round(ratio, 6).between(
        1 / factor, factor
    )
    return cells.filter(
        (F.col("n_cells") >= min_cells) & is_positive("scale") & is_outlier
    ).select(
        *PEER_GROUP_KEY,
        "service_demand",
        "climate_zone",
        "year",
        "scale",
        "median_scale",
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's `median` and count, `n_values`, without loading it into one task."""
    counts = count_by(df, [*group_cols, value_col])
    ranked = with_running_aggregates(
        counts, group_cols, [value_col], n_below=(F.sum, F.col("n_rows"))
    )
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("n_values"))
    n_below = F.coalesce("n_below", F.lit(0))
    midpoint = F.col("n_values") / 2
    return (
        null_safe_join(ranked, group_sizes, group_cols)
        .filter(midpoint.between(n_below, n_below + F.col("n_rows")))
        .groupBy(*group_cols, "n_values")
        .agg(F.avg(value_col).alias("median"))
    )


def _select_scale_series(df: DataFrame, years: range) -> DataFrame:
    return df.select(
        *PEER_GROUP_KEY,
        "service_demand",
        "climate_zone",
        series.cells(years).alias("scale"),
    )


def _with_small_group_medians(df: DataFrame, years: range) -> DataFrame:
    medians = df.groupBy(*PEER_GROUP_KEY).agg(
        series.positive_medians(years).alias("median_scale"),
        series.positive_counts(years).alias("n_cells"),
    )
    joined = null_safe_join(_select_scale_series(df, years), medians, PEER_GROUP_KEY)
    return explode_by_year(joined, years, "scale", "median_scale", "n_cells")


def _with_large_group_medians(df: DataFrame, years: range) -> DataFrame:
    group_cols = [*PEER_GROUP_KEY, "year"]
    cells = explode_by_year(_select_scale_series(df, years), years, "scale").filter(
        is_positive("scale")
    )
    medians = compute_exact_medians(cells, group_cols, "scale").withColumnsRenamed(
        {"median": "median_scale", "n_values": "n_cells"}
    )
    return null_safe_join(cells, medians, group_cols)
