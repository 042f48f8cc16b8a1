"""Measures: the fuel use, emissions and cost if one technology met an entire household service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.operators.baseline import service_inventory, study_households
from hearthcast.operators.emissions import emission_factor
from hearthcast.operators.joins import null_safe_join, shuffle_join
from hearthcast.operators.keys import MEASURE_KEY, SERVICE_KEY, TECHNOLOGY_KEY
from hearthcast.operators.repairs import get_max_efficiencies
from hearthcast.operators.years import extract_at_year
from hearthcast.sources.tables import Tables

PER_HOUSEHOLD = "each"
# Savings below this fraction of the service's emissions are treated as rounding noise.
_MIN_RELATIVE_SAVING = 1e-6


def get_unit_prices(tables: Tables, years: range) -> DataFrame:
    """Return each technology's `price` series: its maximum finite, positive cost per household."""
    return (
        tables["tech_unit_cost"]
        .filter((F.col("cost_unit") == PER_HOUSEHOLD) & F.col("technology").isNotNull())
        .groupBy(*TECHNOLOGY_KEY)
        .agg(series.max_positive(years).alias("price"))
    )


def get_distinct_measures(tables: Tables, years: range) -> DataFrame:
    """Return distinct non-null (technology, service, fuel) keys with their `efficiency` series."""
    measure_keys = (
        tables["tech_characteristics"].select(*MEASURE_KEY).dropna().distinct()
    )
    return shuffle_join(
        measure_keys, get_max_efficiencies(tables, years), TECHNOLOGY_KEY
    )


def compute_service_baselines(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute `service_emissions` and `need` for each service and year that has inventory rows."""
    return (
        service_inventory(tables, assumptions)
        .groupBy(*SERVICE_KEY, "year")
        .agg(F.sum("emissions").alias("service_emissions"), F.max("need").alias("need"))
    )


def compute_measure_impacts(
    baselines: DataFrame, tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute each measure's fuel use and emissions per year of `compute_service_baselines`."""
    years = assumptions.years
    joined = null_safe_join(
        baselines, get_distinct_measures(tables, years), SERVICE_KEY
    )
    fuel_input = F.col("need") / F.col("efficiency")
    return (
        extract_at_year(joined, years, "efficiency")
        .filter(F.col("efficiency").isNotNull())
        .select(
            *MEASURE_KEY,
            "year",
            "service_emissions",
            fuel_input.alias("input_mmbtu"),
            (fuel_input * emission_factor(assumptions)).alias("tech_emissions"),
        )
    )


def build_measure_table(
    baselines: DataFrame, tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return measure impacts with `full_cost`, the cost of equipping every household in a study."""
    years = assumptions.years
    costs = null_safe_join(
        get_unit_prices(tables, years),
        study_households(tables, assumptions),
        ["study_id"],
    )
    impacts = compute_measure_impacts(baselines, tables, assumptions)
    return (
        extract_at_year(
            null_safe_join(impacts, costs, TECHNOLOGY_KEY, "left"),
            years,
            "price",
            "households",
        )
        .withColumn("full_cost", F.col("price") * F.col("households"))
        .drop("price", "households")
    )


def emissions_saving() -> Column:
    """Return the emissions a measure avoids, or null if its fuel has no emission factor."""
    return F.col("service_emissions") - F.col("tech_emissions")


def saves_emissions() -> Column:
    """Return whether a measure is known to reduce the emissions of its service."""
    baseline = F.col("service_emissions")
    return (baseline > 0) & (emissions_saving() > baseline * _MIN_RELATIVE_SAVING)


def filter_priced_savings(measures: DataFrame) -> DataFrame:
    """Keep the measures that reduce emissions and have a known, positive cost."""
    return measures.filter(saves_emissions() & (F.col("full_cost") > 0))


def build_abatement_cost_curve(measures: DataFrame) -> DataFrame:
    """Rank each service's best measure by cost per avoided emission, with cumulative savings.

    Measures for the same service compete for the same households, so only the most cost-effective
    one is kept, and the window processes one row per service.
    """
    abatement_cost = F.try_divide("full_cost", emissions_saving())
    candidate = F.struct(
        F.round(abatement_cost, 6).alias("rounded_cost"),
        "technology",
        "service_demand",
        "fuel_type",
        emissions_saving().alias("avoided_emissions"),
        abatement_cost.alias("cost_per_avoided"),
    )
    best_measures = (
        filter_priced_savings(measures)
        .groupBy(*SERVICE_KEY, "year")
        .agg(F.min(candidate).alias("best"))
    )
    rank_window = Window.partitionBy("study_id", "year").orderBy("best")
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return best_measures.select(
        "study_id",
        "year",
        "service_demand",
        "best.technology",
        "best.fuel_type",
        F.row_number().over(rank_window).alias("curve_position"),
        "best.avoided_emissions",
        "best.cost_per_avoided",
        F.sum("best.avoided_emissions")
        .over(cumulative_window)
        .alias("cumulative_avoided"),
    )
