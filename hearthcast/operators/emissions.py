"""Convert fuel use to emissions using the factors in the assumptions or named factor sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import signed
from hearthcast.functions.numeric import is_finite, lookup_value, zero_if_null, total
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.years import explode_by_year


def emission_factor(assumptions: Assumptions) -> Column:
    """Look up the emission factor for a row's `fuel_type`; null if the fuel has none."""
    return lookup_value(assumptions.emission_factors, "fuel_type")


def with_emissions(
    consumption: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Add `emissions` to fuel use rows, defaulting to 0 for a fuel without a factor."""
    emissions = F.col("consumption_mmbtu") * emission_factor(assumptions)
    return consumption.withColumn("emissions", zero_if_null(emissions))


def build_inventory(
    consumption: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Filter to finite fuel use rows, which reports can safely sum, and add their emissions."""
    return with_emissions(
        consumption.filter(is_finite("consumption_mmbtu")), assumptions
    )


def yearly_emissions(
    consumption: DataFrame, assumptions: Assumptions = DEFAULTS, by: str = "study_id"
) -> DataFrame:
    """Sum emissions per study and year. Infinite fuel use propagates as infinite emissions."""
    emissions_df = with_emissions(consumption, assumptions)
    return emissions_df.groupBy(by, "year").agg(total("emissions").alias("emissions"))


def compute_emissions_by_factor_set(
    wide_df: DataFrame, factors: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute yearly emissions and fuel use with no factor, per factor set, from `baseline.fuel_use`.

    Zones and services are aggregated first, so only one row per study and fuel fans out. The factor
    sets are a fixed list that does not grow with the studies, so their names fit in one array.
    """
    years = assumptions.years
    signed_cols = {
        "plus": signed.as_series(years, "fuel", "{plus}"),
        "minus": signed.as_series(years, "fuel", "{minus}"),
    }
    fuel_totals = wide_df.groupBy("study_id", "fuel_type").agg(
        *signed.sums(years, "fuel")
    )
    set_names = [name for (name,) in factors.select("factor_set").distinct().collect()]
    factor_sets = F.lit(set_names).cast("array<string>")
    by_factor_set = fuel_totals.withColumns(signed_cols).withColumn(
        "factor_set", F.explode(factor_sets)
    )
    joined = null_safe_join(by_factor_set, factors, ["factor_set", "fuel_type"], "left")
    plus = F.col("plus")
    minus = F.col("minus")
    factor = F.col("emissions_factor")
    return (
        explode_by_year(joined, years, *signed_cols)
        .groupBy("study_id", "factor_set", "year")
        .agg(
            (total(plus * factor) + total(minus * factor)).alias("emissions"),
            zero_if_null(F.sum(F.when(factor.isNull(), plus + minus))).alias(
                "unfactored_mmbtu"
            ),
        )
    )
