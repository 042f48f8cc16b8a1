"""Diagnostic views for manually reviewing the input sheets and how they join.

Each view isolates one intermediate step of the jobs, so that a planner can trace an unexpected
result back to its source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS
from hearthcast.functions import numeric, series, text
from hearthcast.operators import baseline, catalog, revisions, study_checks
from hearthcast.operators.adoption import build_uniform_plans
from hearthcast.operators.joins import (
    null_safe_join,
    salted_join,
    salted_left_join,
    union_with_source,
)
from hearthcast.operators.keys import (
    CELL_KEY,
    SCENARIO_KEY,
    SERVICE_KEY,
    SERVICE_FUEL_KEY,
    STOCK_SERIES_KEY,
    TECHNOLOGY_KEY,
    ZONE_KEY,
)
from hearthcast.operators.repairs import get_max_efficiencies
from hearthcast.operators.sheets import SHEET_KEY, build_sheet_outlines
from hearthcast.operators.years import explode_by_year, unpivot_years
from hearthcast.sources.sheet_specs import STOCK
from hearthcast.sources.tables import ANNUAL_TABLES, LABELS, TableFolder, read_table

_YEARS = DEFAULTS.years
_FIRST = series.year_column(_YEARS[0])
_LAST = series.year_column(_YEARS[-1])


def _read_long_table(
    spark: SparkSession, folder: str, name: str, value_name: str = "value"
) -> DataFrame:
    wide_df = read_table(spark, folder, name)
    return unpivot_years(wide_df, len(LABELS[name]) + 2, value_name, only=_YEARS)


def annual_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Union the horizon years of all annual sheets in long format; missing labels are null."""
    return union_with_source(
        {name: _read_long_table(spark, folder, name) for name in ANNUAL_TABLES}
    )


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each typed sheet."""
    row_count = F.count("*").alias("n_rows")
    return union_with_source(
        {name: read_table(spark, folder, name).agg(row_count) for name in LABELS}
    )


def value_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min and max horizon value per study and sheet, to help detect unit errors."""
    value = F.when(~F.isnan("value"), F.col("value"))
    by_sheet = annual_inputs(spark, folder).groupBy("table_name", "study_id")
    return by_sheet.agg(
        F.min(value).alias("min_value"), F.max(value).alias("max_value")
    )


def sheet_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag null and negative horizon values per study and sheet."""
    value = F.col("value")
    by_sheet = annual_inputs(spark, folder).groupBy("table_name", "study_id")
    return by_sheet.agg(
        F.bool_or(value.isNull()).alias("has_blank"),
        F.bool_or(numeric.zero_if_null(value) < 0).alias("has_negative"),
    )


def horizon_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock for the horizon years in long format."""
    return _read_long_table(spark, folder, "stock", "stock_value")


def household_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock rows included in the baseline model."""
    return baseline.filter_modelled_stock(horizon_stock(spark, folder), DEFAULTS)


def stock_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum stock by study, type and year. An all-null year sums to 0, as in the model."""
    by_year = horizon_stock(spark, folder).groupBy("study_id", "stock_name", "year")
    return by_year.agg(numeric.total("stock_value").alias("stock_value"))


def stock_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stock row's absolute growth and growth ratio over the horizon."""
    return read_table(spark, folder, "stock").select(
        *STOCK_SERIES_KEY,
        (F.col(_LAST) - F.col(_FIRST)).alias("growth"),
        F.try_divide(_LAST, _FIRST).alias("growth_ratio"),
    )


def study_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct zones that have scaling factors in each study."""
    return read_table(spark, folder, "demand_scaling").select(*ZONE_KEY).distinct()


def baseline_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline scaling factors, dropping rows whose demand is excluded or null."""
    return _read_long_table(spark, folder, "demand_scaling", "scale").filter(
        baseline.is_baseline_demand(DEFAULTS)
    )


def households_with_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Join each zone's households to its scaling factors. Their product is the service need."""
    joined_df = baseline.join_stock_with_scales(TableFolder(spark, folder), DEFAULTS)
    return explode_by_year(joined_df.drop("pair_lot"), _YEARS, "stock", "scale")


def demand_fuels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fuels that supply each demand in each zone."""
    tables = TableFolder(spark, folder)
    demands_df = (
        tables["demand_scaling"]
        .select(*ZONE_KEY, "demand", "service_demand")
        .distinct()
    )
    fuels_df = tables["fuel_mix"].select(*SERVICE_FUEL_KEY).distinct()
    return salted_join(demands_df, fuels_df, SERVICE_KEY, spread_by=["climate_zone"])


def service_fuels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's distinct non-null fuels as a sorted, comma-separated string."""
    fuels = text.format_array(F.sort_array(F.collect_set("fuel_type")))
    return (
        read_table(spark, folder, "fuel_mix")
        .groupBy(*SERVICE_KEY)
        .agg(fuels.alias("fuels"))
    )


def share_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fuel share sums of every service, whether or not they pass validation."""
    return study_checks.compute_share_sums(TableFolder(spark, folder))


def unfactored_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return shares that emit nothing because the fuel is null or has no default emission factor."""
    fuel_mix_df = _read_long_table(spark, folder, "fuel_mix", "share")
    return fuel_mix_df.filter(
        text.null_safe_not_in("fuel_type", DEFAULTS.emission_factors)
    )


def factor_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each fuel mix row to its min and max emission factor across all factor sets."""
    tables = TableFolder(spark, folder)
    bounds = F.min("emissions_factor").alias("least"), F.max("emissions_factor").alias(
        "greatest"
    )
    factors_df = tables["emission_factors"].groupBy("fuel_type").agg(*bounds)
    return null_safe_join(
        tables["fuel_mix"].select(*SERVICE_FUEL_KEY), factors_df, ["fuel_type"], "left"
    )


def shares_with_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join each fuel share to its maximum finite efficiency per year."""
    tables = TableFolder(spark, folder)
    fuel_mix_df = tables["fuel_mix"].select(
        *SERVICE_FUEL_KEY, series.cells(_YEARS).alias("share")
    )
    max_efficiency = series.max_finite(_YEARS).alias("efficiency")
    efficiencies_df = (
        tables["baseline_efficiency"].groupBy(*SERVICE_FUEL_KEY).agg(max_efficiency)
    )
    return explode_by_year(
        null_safe_join(fuel_mix_df, efficiencies_df, SERVICE_FUEL_KEY),
        _YEARS,
        "share",
        "efficiency",
    )


def fuel_per_need(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fuel use per unit of service need; infinite where the efficiency is zero."""
    fuel_use = numeric.ieee_divide("share", "efficiency").alias("fuel_per_need")
    return shares_with_efficiency(spark, folder).select(
        *SERVICE_FUEL_KEY, "year", fuel_use
    )


def technology_fuels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service and fuel of each listed technology."""
    technologies_df = read_table(spark, folder, "tech_characteristics")
    return technologies_df.select(*TECHNOLOGY_KEY, "service_demand", "fuel_type")


def technology_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct technology and study pairs, sorted by name in byte order with nulls last."""
    technologies_df = (
        technology_fuels(spark, folder).select("technology", "study_id").distinct()
    )
    return technologies_df.orderBy(F.asc_nulls_last("technology"), "study_id")


def technology_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Join each technology to the zones that need its service. Unmatched ones get a null zone."""
    zones_df = (
        read_table(spark, folder, "demand_scaling")
        .select(*SERVICE_KEY, "climate_zone")
        .distinct()
    )
    technologies_df = technology_fuels(spark, folder).distinct()
    joined_df = salted_left_join(
        technologies_df, zones_df, SERVICE_KEY, spread_by=["climate_zone"]
    )
    return joined_df.select(*technologies_df.columns, "climate_zone")


def unplanned_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's technologies that have no adoption plan in any of its scenarios."""
    planned_df = read_table(spark, folder, "adoption_plans").select(*TECHNOLOGY_KEY)
    return technology_fuels(spark, folder).select(*TECHNOLOGY_KEY).subtract(planned_df)


def cost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each unit cost's change and midpoint between the first and last horizon years."""
    first_cost = F.col(_FIRST)
    last_cost = F.col(_LAST)
    return read_table(spark, folder, "tech_unit_cost").select(
        *TECHNOLOGY_KEY,
        "cost_unit",
        (last_cost - first_cost).alias("cost_change"),
        ((first_cost + last_cost) * 0.5).alias("midpoint_cost"),
    )


def default_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Build a plan from the default adoption rates for every study with stock."""
    return build_uniform_plans(
        read_table(spark, folder, "stock").select("study_id").distinct()
    )


def scenario_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return every scenario and horizon year pair, as expected in a complete annual result."""
    return explode_by_year(
        read_table(spark, folder, "adoption_plans").select(*SCENARIO_KEY).distinct(),
        _YEARS,
    )


def plans_with_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each plan to its technology's maximum positive efficiency per year."""
    tables = TableFolder(spark, folder)
    efficiencies_df = get_max_efficiencies(tables, _YEARS)
    plans_df = null_safe_join(
        tables["adoption_plans"], efficiencies_df, TECHNOLOGY_KEY, "left"
    )
    return explode_by_year(plans_df, _YEARS, "efficiency")


def revisions_with_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each revision to the stored stock value of the cell it targets."""
    tables = TableFolder(spark, folder)
    join_keys = {key: key for key in STOCK_SERIES_KEY} | {"stock_year": "year"}
    stored_value = F.col("stock_value").alias("value_on_file")
    cells_df = revisions.build_initial_cells(tables["stock"]).select(
        *CELL_KEY, stored_value
    )
    revisions_df = tables["stock_revisions"].select(
        "revision_id", *join_keys, "stock_value"
    )
    return null_safe_join(revisions_df, cells_df, join_keys, "left")


def revision_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return each revision's year, flagging those that are null or out of range."""
    return read_table(spark, folder, "stock_revisions").select(
        "revision_id", "stock_year", revisions.has_invalid_year().alias("has_bad_year")
    )


def repeated_key_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation message for each duplicate key."""
    validation_df = study_checks.validate_studies(TableFolder(spark, folder))
    return validation_df.filter(F.col("check") == "duplicate_key").select(
        "study_id", "message"
    )


def sheet_table_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported sheet with the table name it is assigned if a manifest lists it."""
    sheets_df = read_table(spark, folder, "sheet_rows").select(*SHEET_KEY).distinct()
    return sheets_df.withColumn("table_name", text.normalize_name("sheet_name"))


def header_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported sheet's header cells with their parsed integer value, or null."""
    outlines_df = build_sheet_outlines(read_table(spark, folder, "sheet_rows"))
    headers_df = outlines_df.select(
        *SHEET_KEY, F.posexplode("header").alias("index", "header")
    )
    parsed_integer = text.to_integer("header").alias("whole_number")
    return headers_df.select(
        *SHEET_KEY, (F.col("index") + 1).alias("col_no"), "header", parsed_integer
    )


def exported_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stock sheet of every exported workbook, mapping headers to schema column names."""
    workbook_catalog = catalog.load_catalog(read_table(spark, folder, "sheet_rows"))
    return catalog.read_annual_table(workbook_catalog, STOCK)
