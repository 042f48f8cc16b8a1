"""Data quality checks for studies loaded as typed sheets. Each returns its failing rows, if any.

Duplicate keys do not depend on the year, so keys are counted in wide format and only the
duplicates are exploded by year.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions import series
from hearthcast.functions.numeric import is_finite, is_outside_tolerance
from hearthcast.functions.text import normalize_label, format_array
from hearthcast.operators.findings import (
    first_failed_check,
    filter_by_accepted_keys,
    position_in_list,
)
from hearthcast.operators.joins import (
    find_ambiguous_matches,
    count_by,
    find_duplicate_keys,
    union_with_source,
    union_all,
)
from hearthcast.operators.keys import (
    SCENARIO_KEY,
    SERVICE_KEY,
    TECHNOLOGY_KEY,
    ZONE_KEY,
)
from hearthcast.operators.years import explode_by_year
from hearthcast.sources.tables import ANNUAL_TABLES, LABELS, Tables

# The validation checks and the tables whose labels must be unique, both in reporting order.
STUDY_CHECKS = ["required_tables", "share_sum", "duplicate_key"]
KEYED_TABLES = ["stock", "demand_scaling", "baseline_efficiency", "fuel_mix"]

# Problem name -> (referencing table, referenced table, key columns).
_REFERENTIAL_CHECKS = {
    "stock_without_scaling": (
        "stock",
        "demand_scaling",
        ["stock_name", "climate_zone"],
    ),
    "scaling_without_stock": (
        "demand_scaling",
        "stock",
        ["stock_name", "climate_zone"],
    ),
    "scaling_without_mix": ("demand_scaling", "fuel_mix", ["service_demand"]),
    "mix_without_efficiency": (
        "fuel_mix",
        "baseline_efficiency",
        ["service_demand", "fuel_type"],
    ),
    "tech_without_mix": (
        "tech_characteristics",
        "fuel_mix",
        ["service_demand", "fuel_type"],
    ),
    "plan_without_tech": ("adoption_plans", "tech_characteristics", ["technology"]),
    "plan_without_efficiency": ("adoption_plans", "tech_efficiency", ["technology"]),
}


def compute_share_sums(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Sum fuel shares per service and year; `misses_one` flags sums not within tolerance of 1."""
    years = assumptions.years
    sums = (
        tables["fuel_mix"]
        .groupBy(*SERVICE_KEY)
        .agg(series.totals(years).alias("share_sum"))
    )
    is_invalid = is_outside_tolerance(
        "share_sum", 1.0, assumptions.share_tolerance
    ).alias("misses_one")
    return explode_by_year(sums, years, "share_sum").select(
        *SERVICE_KEY, "year", "share_sum", is_invalid
    )


def find_invalid_share_sums(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Find services and years whose fuel shares do not sum to 1. All-blank shares sum to 0."""
    return (
        compute_share_sums(tables, assumptions).filter("misses_one").drop("misses_one")
    )


def find_duplicate_baseline_keys(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Find duplicate keys in the four baseline tables, reported once per horizon year."""
    duplicates = union_with_source(
        {name: _find_duplicate_labels(tables, name) for name in KEYED_TABLES}
    )
    label_cols = ["stock_name", "climate_zone", "demand", "service_demand", "fuel_type"]
    return explode_by_year(duplicates, assumptions.years).select(
        "table_name", "study_id", *label_cols, "year", "n_rows"
    )


def find_ambiguous_plans(tables: Tables) -> DataFrame:
    """Find planned technologies that match multiple efficiency rows, with the match count."""
    plans = tables["adoption_plans"].select(*SCENARIO_KEY, "technology")
    return find_ambiguous_matches(plans, tables["tech_efficiency"], TECHNOLOGY_KEY)


def find_invalid_values(
    tables: Tables, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Find blank or invalid values in the horizon years that would produce zeros or infinities."""
    cells = series.cells(assumptions.years).alias("value")
    rows = union_with_source(
        {
            name: tables[name].select(
                "study_id", F.array(*LABELS[name]).alias("labels"), cells
            )
            for name in ANNUAL_TABLES
        }
    )
    value = F.col("value")
    table_name = F.col("table_name")
    problem = (
        F.when(value.isNull(), "blank")
        .when(~is_finite(value), "not_finite")
        .when(value < 0, "negative")
        .when((value == 0) & table_name.endswith("_efficiency"), "zero_efficiency")
        .when((value > 1) & (table_name == "fuel_mix"), "share_above_one")
    )
    return (
        explode_by_year(rows, assumptions.years, "value")
        .select(
            "table_name",
            "study_id",
            "labels",
            "year",
            "value",
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Find keys missing from a referenced table, with the number of rows dropped as a result.

    Each row emits the keys it references or provides, so one scan per table and one shuffle replace
    seven anti-joins.
    """
    key_structs_by_table: dict[str, list] = {}
    for problem, (child_table, parent_table, key_cols) in _REFERENTIAL_CHECKS.items():
        first_key, second_key = [*key_cols, "cast(null as string)"][:2]
        for name, is_child in ((child_table, True), (parent_table, False)):
            key_structs_by_table.setdefault(name, []).append(
                f"struct('{problem}' as problem, {first_key} as key_1, {second_key} as key_2,"
                f" {is_child} as uses)"
            )
    keys = union_all(
        tables[name].selectExpr("study_id", f"inline(array({', '.join(structs)}))")
        for name, structs in key_structs_by_table.items()
    )
    return (
        keys.groupBy("study_id", "problem", "key_1", "key_2")
        .agg(F.count("*").alias("n_rows"), F.every("uses").alias("is_orphan"))
        .filter("is_orphan")
        .drop("is_orphan")
    )


def find_zone_spelling_variants(tables: Tables) -> DataFrame:
    """Find zone labels that differ only in case or whitespace, with their most common spelling."""
    zones = union_all(
        tables[name].select(*ZONE_KEY) for name in ("stock", "demand_scaling")
    )
    spellings = count_by(zones.dropna(), ZONE_KEY).withColumn(
        "folded_zone", normalize_label("climate_zone")
    )
    zone_window = (
        Window.partitionBy("study_id", "folded_zone")
        .orderBy(F.desc("n_rows"), "climate_zone")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spellings.withColumn(
            "preferred_zone", F.first("climate_zone").over(zone_window)
        )
        .withColumn("n_spellings", F.count("*").over(zone_window))
        .filter(F.col("n_spellings") > 1)
        .select(*ZONE_KEY, "folded_zone", "n_rows", "preferred_zone")
    )


def validate_studies(tables: Tables, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Return all validation failures, plus a null-`check` row per study with no missing tables.

    `get_study_statuses` and `study_findings` both use this result, so the inputs are read once.
    """
    share_sum_findings = find_invalid_share_sums(tables, assumptions).select(
        "study_id",
        F.lit("share_sum").alias("check"),
        F.lit("fuel_mix").alias("detail"),
        share_sum_message().alias("message"),
    )
    duplicate_findings = (
        _find_duplicate_labels(tables, name).select(
            "study_id",
            F.lit("duplicate_key").alias("check"),
            F.lit(name).alias("detail"),
            F.format_string(
                f"{name} has %d rows for (%s)",
                "n_rows",
                format_array(F.array(*LABELS[name])),
            ).alias("message"),
        )
        for name in KEYED_TABLES
    )
    return union_all(
        [_check_required_tables(tables), share_sum_findings, *duplicate_findings]
    )


def share_sum_message() -> Column:
    """Format the error message for a row returned by `find_invalid_share_sums`."""
    service = format_array(F.array("service_demand"))
    return F.format_string(
        "Fuel shares of %s total %s in %d", service, "share_sum", "year"
    )


def get_study_statuses(validation_results: DataFrame) -> DataFrame:
    """Return each study's `status` (its first failed check or 'ok') and the affected tables."""
    sort_key = F.struct(
        position_in_list(STUDY_CHECKS, "check"),
        position_in_list(KEYED_TABLES, "detail"),
    )
    return validation_results.groupBy("study_id").agg(
        first_failed_check(STUDY_CHECKS).alias("status"),
        F.min_by("detail", F.when(F.col("check").isNotNull(), sort_key)).alias(
            "detail"
        ),
    )


def study_findings(validation_results: DataFrame) -> DataFrame:
    """Return all validation failures for rejected studies so they can be fixed together."""
    return validation_results.filter(F.col("check").isNotNull())


def filter_accepted_studies(tables: Tables, statuses: DataFrame) -> Tables:
    """Filter rejected studies out of the zone tables, from which every baseline row derives."""
    zone_tables = {
        name: filter_by_accepted_keys(tables[name], statuses, "study_id")
        for name in ("stock", "demand_scaling")
    }
    return ChainMap(zone_tables, tables)


def _find_duplicate_labels(tables: Tables, table_name: str) -> DataFrame:
    return find_duplicate_keys(tables[table_name], ["study_id", *LABELS[table_name]])


def _check_required_tables(tables: Tables) -> DataFrame:
    table_names = sorted(LABELS)
    table_flags = union_all(
        tables[name].select("study_id", F.lit(1 << bit).alias("tables"))
        for bit, name in enumerate(table_names)
    )
    study_bitmasks = table_flags.groupBy("study_id").agg(
        F.bit_or("tables").alias("tables")
    )
    missing_tables = F.filter(
        F.lit(table_names), lambda _, bit: F.bit_get("tables", bit) == 0
    )
    is_incomplete = F.bit_count("tables") < len(table_names)
    detail = F.when(is_incomplete, format_array(missing_tables))
    return study_bitmasks.select(
        "study_id",
        F.when(is_incomplete, "required_tables").alias("check"),
        detail.alias("detail"),
        F.concat(F.lit("The study has no rows in "), detail).alias("message"),
    )
