"""Fill, normalise and derive study inputs that are missing or slightly incorrect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import is_positive
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.keys import SERVICE_KEY, SERVICE_FUEL_KEY, TECHNOLOGY_KEY
from hearthcast.operators.years import extract_at_year, explode_by_year, get_sheet_years
from hearthcast.sources.tables import Tables


def fill_stock_gaps(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Fill missing stock values for each horizon year, recording the `method` for each value.

    A missing value would otherwise count as zero buildings. It is interpolated between the nearest
    known years, which may be outside the horizon, or forward- or back-filled if only one side is
    known. Each row is filled independently, so no shuffle is needed.
    """
    stock = tables["stock"]
    key_cols = ["study_id", "stock_name", "climate_zone"]
    neighbours = series.nearest_finite_neighbours(
        assumptions.years, get_sheet_years(stock)
    ).alias("known")
    exploded = explode_by_year(
        stock.select(*key_cols, neighbours), assumptions.years, "known"
    )
    filled = exploded.withColumn("filled", filled_cell(F.col("known"), F.col("year")))
    return filled.select(*key_cols, "year", "filled.*")


def filled_cell(neighbours: Column, year: Column) -> Column:
    """Derive `stock_value` and `method` from a year's `series.nearest_finite_neighbours` entry."""
    before = neighbours["before"]
    after = neighbours["after"]
    is_given = before["year"] == year
    can_interpolate = before["year"] < after["year"]
    weight = F.try_divide(year - before["year"], after["year"] - before["year"])
    interpolated = before["value"] + (after["value"] - before["value"]) * weight
    nearest = F.coalesce(before["value"], after["value"])
    method = (
        F.when(is_given, "given")
        .when(can_interpolate, "interpolated")
        .when(nearest.isNotNull(), "carried")
        .otherwise("missing")
    )
    value = F.when(can_interpolate, interpolated).otherwise(nearest)
    return F.struct(value.alias("stock_value"), method.alias("method"))


def rescale_fuel_mix(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Normalise fuel shares to sum to 1, correcting for rounding, percentages and split rows."""
    years = assumptions.years
    raw_share = series.positive_sums(years).alias("raw_share")
    shares = explode_by_year(
        tables["fuel_mix"].groupBy(*SERVICE_FUEL_KEY).agg(raw_share), years, "raw_share"
    )
    total_share = F.sum("raw_share").over(Window.partitionBy(*SERVICE_KEY, "year"))
    return shares.select(
        *SERVICE_FUEL_KEY,
        "year",
        "raw_share",
        F.try_divide("raw_share", total_share).alias("share"),
    )


def get_max_efficiencies(tables: Tables, years: range) -> DataFrame:
    """Return each technology's `efficiency` series: its maximum finite, positive value per year."""
    max_efficiency = series.max_positive(years).alias("efficiency")
    return tables["tech_efficiency"].groupBy(*TECHNOLOGY_KEY).agg(max_efficiency)


def derive_baseline_efficiency(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Derive efficiency per service and fuel from its technologies, alongside the stated value.

    Fleet efficiency is service output divided by fuel input, which equals the harmonic mean of the
    technologies' efficiencies, weighted by starting saturation.
    """
    years = assumptions.years
    saturation = F.col("starting_saturation")
    installed_techs = tables["tech_characteristics"].filter(is_positive(saturation))
    fleet = explode_by_year(
        null_safe_join(
            installed_techs, get_max_efficiencies(tables, years), TECHNOLOGY_KEY
        ),
        years,
        "efficiency",
    ).filter(F.col("efficiency").isNotNull())
    fuel_input = F.sum(saturation / F.col("efficiency"))
    derived = fleet.groupBy(*SERVICE_FUEL_KEY, "year").agg(
        F.count("*").alias("n_technologies"),
        F.try_divide(F.sum(saturation), fuel_input).alias("derived_efficiency"),
    )
    max_stated = series.max_finite(years).alias("stated_efficiency")
    stated = tables["baseline_efficiency"].groupBy(*SERVICE_FUEL_KEY).agg(max_stated)
    joined = null_safe_join(derived, stated, SERVICE_FUEL_KEY, "left")
    return extract_at_year(joined, years, "stated_efficiency")
