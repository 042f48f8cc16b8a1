"""Single-pass data profiling across all studies, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.operators.joins import union_with_source
from hearthcast.operators.years import explode_by_year
from hearthcast.sources.tables import LABELS, Tables

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14


def compute_scale_quantiles(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute `QUANTILES` of finite scales per demand and year, within 0.2 percent rank error."""
    years = assumptions.years
    demand_stats = (
        tables["demand_scaling"]
        .groupBy("stock_name", "demand")
        .agg(
            series.finite_counts(years).alias("n_values"),
            series.finite_quantiles(years, QUANTILES.values(), accuracy=500).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = (
        F.get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        explode_by_year(demand_stats, years, "n_values", "quantiles")
        .filter(F.col("n_values") > 0)
        .select("stock_name", "demand", "year", "n_values", *quantile_cols)
    )


def profile_labels(tables: Tables) -> DataFrame:
    """Count rows, nulls and approximate distinct values (overall and by study) per label column."""

    def approx_distinct_count(label_col: str, *scope_cols: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        hashed = F.when(
            F.col(label_col).isNotNull(), F.xxhash64(*scope_cols, label_col)
        )
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_PRECISION))

    def profile_column(label_col: str) -> Column:
        return F.struct(
            F.lit(label_col).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(label_col)).alias("n_null"),
            approx_distinct_count(label_col).alias("approx_labels"),
            approx_distinct_count(label_col, "study_id").alias("approx_study_labels"),
        )

    return union_with_source(
        {
            name: tables[name].agg(
                F.array(*map(profile_column, label_cols)).alias("columns")
            )
            for name, label_cols in LABELS.items()
        }
    ).select("table_name", F.inline("columns"))
