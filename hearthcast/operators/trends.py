"""Least-squares trends over all years of a sheet, fitted with Spark's mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions import series
from hearthcast.functions.numeric import is_finite, is_positive
from hearthcast.operators.keys import STOCK_SERIES_KEY
from hearthcast.operators.years import explode_by_year, get_sheet_years
from hearthcast.sources.tables import Tables

_MIN_FORECAST = 1e-6


def extend_stock_trends(
    tables: Tables, last_year: int = 2040, min_years: int = 3
) -> DataFrame:
    """Linearly extrapolate each stock series from the year after the sheet ends to `last_year`.

    Series with finite values in fewer than `min_years` distinct years are excluded. Negative and
    near-zero forecasts are clamped to 0.
    """
    stock = tables["stock"]
    years = get_sheet_years(stock)
    observations = explode_by_year(
        stock.select(*STOCK_SERIES_KEY, series.cells(years).alias("value")),
        years,
        "value",
    )
    trends = (
        observations.filter(is_finite("value"))
        .groupBy(*STOCK_SERIES_KEY)
        .agg(
            F.count("*").alias("n_points"),
            series.count_distinct_years(years).alias("n_years"),
            F.avg("year").alias("mean_year"),
            F.avg("value").alias("mean_value"),
            F.regr_slope("value", "year").alias("slope"),
        )
        .filter(F.col("n_years") >= min_years)
    )
    raw_forecast = F.expr("mean_value + slope * (year - mean_year)")
    forecast = F.when(raw_forecast < _MIN_FORECAST, 0.0).otherwise(raw_forecast)
    return explode_by_year(trends, range(years.stop, last_year + 1)).select(
        *STOCK_SERIES_KEY, "year", "n_points", forecast.alias("forecast")
    )


def fit_cost_declines(tables: Tables) -> DataFrame:
    """Estimate the `annual_factor` by which each technology's unit cost changes, across studies.

    Log cost is regressed on year with an intercept per study to control for price levels. The
    pooled slope is the sum of the per-study `regr_sxy` divided by the sum of their `regr_sxx`.
    """
    costs = tables["tech_unit_cost"]
    group_cols = ["technology", "cost_unit"]
    years = get_sheet_years(costs)
    cost_series = costs.select(
        *group_cols, "study_id", series.cells(years).alias("cost")
    )
    study_stats = (
        explode_by_year(cost_series, years, "cost")
        .filter(F.col("technology").isNotNull() & is_positive("cost"))
        .withColumn("log_cost", F.log("cost"))
        .groupBy(*group_cols, "study_id")
        .agg(
            F.count("*").alias("n_points"),
            F.regr_sxy("log_cost", "year").alias("covariation"),
            F.regr_sxx("log_cost", "year").alias("variation"),
            (F.min("year") < F.max("year")).alias("spans_years"),
        )
        .filter("spans_years")
    )
    return study_stats.groupBy(*group_cols).agg(
        F.count("*").alias("n_studies"),
        F.sum("n_points").alias("n_points"),
        F.exp(F.sum("covariation") / F.sum("variation")).alias("annual_factor"),
    )
