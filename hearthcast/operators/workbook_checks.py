"""Validation checks for workbook catalogs. Each returns the invalid rows; an empty result passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, MAX_YEAR, MIN_YEAR, Assumptions
from hearthcast.functions.numeric import is_outside_tolerance, total
from hearthcast.functions.text import format_array
from hearthcast.operators.catalog import (
    TABLE_KEY,
    Catalog,
    is_no_number,
    is_no_year,
    lookup_by_table_name,
    get_annual_rows,
    read_annual_table,
)
from hearthcast.operators.findings import first_failed_check, position_in_list
from hearthcast.operators.joins import count_by, null_safe_join, union_all
from hearthcast.operators.sheets import find_missing_headers
from hearthcast.operators.study_checks import share_sum_message
from hearthcast.operators.years import year_array
from hearthcast.sources import sheet_specs as specs

# Validation checks in priority order: the first failure determines a workbook's status.
WORKBOOK_CHECKS = [
    "unreadable",
    "manifest",
    "year_header",
    "numeric_cells",
    "required_tables",
    "missing_years",
    "required_columns",
    "share_sum",
    "duplicate_key",
    "cardinality",
]


def find_invalid_manifests(catalog: Catalog) -> DataFrame:
    """Return workbooks whose manifest sheet is missing or lacks a required header."""
    is_valid = (F.col("sheet_name") == specs.MANIFEST_SHEET) & (
        F.size(find_missing_headers(specs.MANIFEST_HEADERS)) == 0
    )
    workbooks = catalog.outlines.groupBy("workbook_id").agg(
        F.bool_or(is_valid).alias("is_usable")
    )
    return workbooks.filter(~F.col("is_usable")).select("workbook_id")


def find_invalid_year_headers(catalog: Catalog) -> DataFrame:
    """Return manifest entries that cannot be loaded, along with any invalid headers."""
    problem = F.col("problem")
    header = F.col("header")
    headers = F.posexplode_outer(
        F.when(problem.isin("not_numeric", "out_of_range"), header)
    )
    is_invalid = F.when(problem == "not_numeric", is_no_number(header)).otherwise(
        is_no_year(header)
    )
    return (
        catalog.layouts.filter(problem.isNotNull())
        .select(*TABLE_KEY, problem, "yr_start_col", headers.alias("index", "header"))
        .withColumn("col_no", F.col("index") + 1)
        .filter(
            F.col("col_no").isNull()
            | ((F.col("col_no") >= F.col("yr_start_col")) & is_invalid)
        )
        .select(*TABLE_KEY, "problem", "col_no", "header")
    )


def find_non_numeric_cells(catalog: Catalog) -> DataFrame:
    """Return cells in year columns that are neither blank nor numeric."""
    # With a non-outer explode, Spark would add an empty-array filter that re-parses every cell.
    return (
        catalog.rows.select(
            "*", F.posexplode_outer("bad_cells").alias("index", "cell_text")
        )
        .filter(F.col("cell_text").isNotNull())
        .selectExpr(
            *TABLE_KEY,
            "row_no",
            "yr_start_col + index as col_no",
            "years[index] as year",
            "cell_text",
        )
    )


def find_missing_tables(catalog: Catalog) -> DataFrame:
    """Return the required tables missing from each workbook's catalog."""
    present = catalog.tables.filter(
        F.col("table_name").isin(specs.REQUIRED_TABLES)
    ).select(*TABLE_KEY)
    missing = F.array_except(F.lit(specs.REQUIRED_TABLES), F.collect_set("table_name"))
    return (
        union_all([present, catalog.outlines.select("workbook_id")])
        .groupBy("workbook_id")
        .agg(missing.alias("missing"))
        .select("workbook_id", F.explode("missing").alias("table_name"))
    )


def missing_years(catalog: Catalog, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Return horizon years missing from the model's annual tables. Blank years count as present."""
    horizon = year_array(assumptions.years)
    missing = F.when(
        F.col("n_data_rows") > 0, F.array_except(horizon, "years")
    ).otherwise(horizon)
    return (
        catalog.tables.filter(
            F.col("table_name").isin([s.name for s in specs.ANNUAL_SHEETS])
        )
        .filter(F.size(missing) > 0)
        .select(*TABLE_KEY, format_array(missing).alias("missing_years"))
        .withColumn(
            "message", F.format_string("%s: [%s]", "table_name", "missing_years")
        )
    )


def find_missing_columns(catalog: Catalog) -> DataFrame:
    """Return required headers and value names missing from each table. Costs are not required."""
    sheets = [*specs.BASELINE_SHEETS, specs.TECH_EFFICIENCY]
    tech_headers = F.lit(list(specs.TECH_HEADERS.values()))
    headers = lookup_by_table_name(
        {sheet.name: F.lit(sheet.headers) for sheet in sheets}
        | {specs.TECH_SHEET: F.when(~F.col("is_annual"), tech_headers)}
    )
    value_name = lookup_by_table_name(
        {sheet.name: F.lit(sheet.value_name) for sheet in sheets}
    )
    missing_value_name = F.when(~value_name.eqNullSafe(F.col("value_name")), value_name)
    missing = F.array_compact(
        F.array_append(F.array_except(headers, "id_names"), missing_value_name)
    )
    return catalog.tables.select(*TABLE_KEY, F.explode(missing).alias("column_name"))


def find_invalid_share_sums(
    catalog: Catalog, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return the services and horizon years whose fuel shares do not sum to 1."""
    return (
        read_annual_table(catalog, specs.FUEL_MIX)
        .filter(F.col("year").between(assumptions.first_year, assumptions.last_year))
        .groupBy("workbook_id", "service_demand", "year")
        .agg(total("share").alias("share_sum"))
        .filter(is_outside_tolerance("share_sum", 1.0, assumptions.share_tolerance))
    )


def find_duplicate_labels(
    catalog: Catalog, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Return labels with multiple values for a horizon year due to duplicate rows or year columns.

    Technology efficiencies are checked only for planned technologies, as no others are looked up.
    """
    is_planned = F.col("labels")[0].isin(list(assumptions.adoption_rates))
    annual_rows = get_annual_rows(
        catalog, *specs.BASELINE_SHEETS, specs.TECH_EFFICIENCY
    ).filter((F.col("table_name") != specs.TECH_EFFICIENCY.name) | is_planned)

    def is_duplicated(year: Column) -> Column:
        return (
            F.col("n_rows") * (F.size("years") - F.size(F.array_remove("years", year)))
            > 1
        )

    return (
        count_by(annual_rows, [*TABLE_KEY, "labels", "years"])
        .filter(
            (F.col("n_rows") > 1)
            | (F.size(F.array_distinct("years")) < F.size("years"))
        )
        .withColumn("years", F.filter(year_array(assumptions.years), is_duplicated))
        .filter(F.size("years") > 0)
    )


def workbook_findings(
    catalog: Catalog, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Run all checks and return findings as `workbook_id`, `check`, `table_name` and `message`."""
    invalid_manifests = find_invalid_manifests(catalog).withColumn(
        "table_name", F.lit(specs.MANIFEST_SHEET)
    )
    invalid_share_sums = find_invalid_share_sums(catalog, assumptions)
    is_lookup = F.col("table_name") == specs.TECH_EFFICIENCY.name
    manifest_headers = ", ".join(specs.MANIFEST_HEADERS)
    non_numeric_template = "'%s' in row %d, column %d is no number"
    checks = [
        (
            invalid_manifests,
            "manifest",
            f"The sheet is missing or lacks one of {manifest_headers}",
        ),
        (find_invalid_year_headers(catalog), "year_header", _year_header_message()),
        (
            find_non_numeric_cells(catalog),
            "numeric_cells",
            F.format_string(non_numeric_template, "cell_text", "row_no", "col_no"),
        ),
        (find_missing_tables(catalog), "required_tables", "The table is missing"),
        (
            missing_years(catalog, assumptions),
            "missing_years",
            F.format_string("The years [%s] are missing", "missing_years"),
        ),
        (
            find_missing_columns(catalog),
            "required_columns",
            F.format_string("The column '%s' is missing", "column_name"),
        ),
        (
            invalid_share_sums.withColumn("table_name", F.lit(specs.FUEL_MIX.name)),
            "share_sum",
            share_sum_message(),
        ),
        (
            find_duplicate_labels(catalog, assumptions),
            F.when(is_lookup, "cardinality").otherwise("duplicate_key"),
            F.format_string(
                "(%s) has several values in %s",
                format_array("labels"),
                format_array("years"),
            ),
        ),
    ]
    findings = union_all(
        df.select(*TABLE_KEY, F.lit(check).alias("check"), F.lit(text).alias("text"))
        for df, check, text in checks
    )
    message = F.concat_ws(": ", "table_name", "text").alias("message")
    return findings.select("workbook_id", "check", "table_name", message)


def _year_header_message() -> Column:
    problem = F.col("problem")
    expected = F.when(problem == "not_numeric", "a number").otherwise(
        f"within {MIN_YEAR}-{MAX_YEAR}"
    )
    header = F.coalesce("header", F.lit(""))
    return (
        F.when(problem == "no_sheet", "The manifest lists a sheet that does not exist")
        .when(problem == "start_column", "YrStartCol is not a column of the sheet")
        .otherwise(
            F.format_string(
                "Year '%s' in column %d is not %s", header, "col_no", expected
            )
        )
    )


def get_workbook_statuses(workbooks: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each `workbook_id` with its `status` (first failed check or 'ok') and one `message`."""
    ranked_finding = F.struct(position_in_list(WORKBOOK_CHECKS, "check"), "message")
    first_finding = F.min(F.when(F.col("check").isNotNull(), ranked_finding))
    return (
        union_all([findings, workbooks.select("workbook_id")])
        .groupBy("workbook_id")
        .agg(
            first_failed_check(WORKBOOK_CHECKS).alias("status"),
            first_finding["message"].alias("message"),
        )
    )


def get_first_failure_findings(findings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return findings for each workbook's first failed check; later failures may cascade from it."""
    join_keys = {"workbook_id": "workbook_id", "check": "status"}
    return null_safe_join(
        findings, statuses.select(*join_keys.values()), join_keys, "left_semi"
    )
