"""Estimate total baseline emissions from a sample of zones."""

from __future__ import annotations

from collections import ChainMap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import zero_if_null
from hearthcast.operators.baseline import fuel_use, filter_modelled_stock
from hearthcast.operators.joins import null_safe_join, union_all
from hearthcast.operators.keys import ZONE_KEY
from hearthcast.operators.reports import zone_emissions
from hearthcast.operators.years import explode_by_year
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.tables import Tables

# Minimum inclusion probability relative to the average, so zones without households can be sampled.
_MIN_RELATIVE_PROBABILITY = 0.1
_MIN_SAMPLE_SIZE = 5


def estimate_total_emissions(
    sampling_frame: DataFrame,
    tables: Tables,
    assumptions: Assumptions = DEFAULTS,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return each year's `estimate` of total emissions across zones, with its `std_error`.

    `sampling_frame` holds the `stock` rows of the zones to cover, such as those of accepted studies.

    Emissions correlate closely with household count, so zones are sampled with probability
    proportional to it, and the sample's emissions per household are applied to all households
    (Poisson sampling with a ratio estimator). Each zone's random draw is a hash of its key, so it is
    deterministic across runs and after executor loss.
    """
    years = assumptions.years
    stock = filter_modelled_stock(sampling_frame, assumptions)
    household_counts = F.transform(
        series.finite_sums(years), lambda count: F.abs(zero_if_null(count))
    )
    zones = checkpoint(
        stock.groupBy(*ZONE_KEY).agg(household_counts.alias("households"))
    )
    draw = F.xxhash64(*ZONE_KEY, F.lit(seed)) / 2.0**64 + 0.5
    sample = zones.withColumn("chance", _inclusion_probability(zones, fraction)).filter(
        draw < F.col("chance")
    )

    sampled_tables = {
        name: null_safe_join(
            tables[name], sample.select(*ZONE_KEY), ZONE_KEY, "left_semi"
        )
        for name in ("stock", "demand_scaling")
    }
    emissions = zone_emissions(
        fuel_use(ChainMap(sampled_tables, tables), assumptions), assumptions
    )
    sample_years = explode_by_year(sample, years, "households")
    observed = null_safe_join(sample_years, emissions, [*ZONE_KEY, "year"], "left")
    population = zones.agg(
        F.count("*").alias("n_zones"),
        series.apply_per_year(years, "sum({0})", "households").alias("all_households"),
    )
    return _compute_ratio_estimate(
        union_all([observed, explode_by_year(population, years, "all_households")])
    )


def _inclusion_probability(zones: DataFrame, fraction: float) -> Column:
    """Return inclusion probabilities, capped at 1 and scaled to sample `fraction` on average.

    The scale is found by bisection on a histogram with one bin per power of two, which is at most
    about 2,100 bins for doubles.
    """
    size = F.array_max("households")
    min_probability = fraction * _MIN_RELATIVE_PROBABILITY
    histogram = (
        zones.groupBy(F.floor(F.log2(size))).agg(F.count("*"), F.avg(size)).collect()
    )
    counts, means = (
        np.array(sorted(row[1:] for row in histogram), dtype=float).reshape(-1, 2).T
    )
    target_count = max(fraction * counts.sum(), _MIN_SAMPLE_SIZE)
    if counts[means > 0].sum() <= target_count:
        empty_zone_probability = (target_count - counts[means > 0].sum()) / max(
            counts[means == 0].sum(), 1
        )
        return F.when(size > 0, 1.0).otherwise(min(float(empty_zone_probability), 1.0))
    low, high = -1000.0, 1000.0
    while high - low > 1e-3:
        mid = (low + high) / 2
        probabilities = np.maximum(
            np.minimum(means, 2.0**mid) / 2.0**mid, min_probability
        )
        low, high = (mid, high) if counts @ probabilities > target_count else (low, mid)
    return F.greatest(F.least(size / 2.0**high, F.lit(1.0)), F.lit(min_probability))


def _compute_ratio_estimate(df: DataFrame) -> DataFrame:
    y = zero_if_null("emissions")
    x = F.col("households")
    probability = F.col("chance")
    variance_weight = (1 - probability) / probability**2
    calibration = F.try_divide(F.max("all_households"), F.sum(x / probability))
    sums = df.groupBy("year").agg(
        F.max("n_zones").alias("n_zones"),
        F.count(probability).alias("n_sampled"),
        F.coalesce(calibration, F.lit(1.0)).alias("calibration"),
        zero_if_null(F.sum(y / probability)).alias("expanded"),
        zero_if_null(
            F.try_divide(F.sum(y / probability), F.sum(x / probability))
        ).alias("ratio"),
        F.sum(variance_weight * y * y).alias("yy"),
        F.sum(variance_weight * x * y).alias("xy"),
        F.sum(variance_weight * x * x).alias("xx"),
    )
    return sums.selectExpr(
        "year",
        "n_zones",
        "n_sampled",
        "calibration * expanded as estimate",
        "calibration * sqrt(greatest(yy - 2 * ratio * xy + ratio * ratio * xx, 0d)) as std_error",
    )
