"""Queries that load, validate and summarize workbooks from the `sheet_rows` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators import catalog, workbook_checks
from hearthcast.operators.sheets import build_sheet_outlines
from hearthcast.plans import exported_sheets
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.tables import read_table, ensure_min_partitions


def _read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, folder, "sheet_rows"), "workbook_id", "row_no"
    )


def _load_catalog(spark: SparkSession, folder: str) -> catalog.Catalog:
    return catalog.load_catalog(read_table(spark, folder, "sheet_rows"))


def manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annual sheets listed in each workbook's manifest, with normalized table names."""
    sheet_rows = read_table(spark, folder, "sheet_rows")
    return catalog.parse_manifest_entries(sheet_rows, build_sheet_outlines(sheet_rows))


def manifest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each annual sheet using the start column and value name in its manifest entry."""
    return catalog.unpivot_annual_rows(
        catalog.load_catalog(_read_sheet_rows(spark, folder)).rows
    )


def tech_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each workbook's technology sheet with typed columns."""
    sheet_rows = read_table(spark, folder, "sheet_rows")
    return exported_sheets.load_technologies(
        sheet_rows, create_temp_store(spark, "technologies")
    )


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and column counts for each catalog table, sorted by workbook and table name."""
    return catalog.table_summary(_load_catalog(spark, folder)).orderBy(
        *catalog.TABLE_KEY
    )


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last year of each annual table."""
    return catalog.year_coverage(_load_catalog(spark, folder))


def year_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find annual sheets whose year headers are missing, non-numeric or out of range."""
    return workbook_checks.find_invalid_year_headers(_load_catalog(spark, folder))


def numeric_cells_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-numeric values in year columns."""
    return workbook_checks.find_non_numeric_cells(_load_catalog(spark, folder))


def required_tables_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find required tables missing from each workbook."""
    return workbook_checks.find_missing_tables(_load_catalog(spark, folder))


def missing_years_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find forecast horizon years missing from each of the model's annual tables."""
    return workbook_checks.missing_years(_load_catalog(spark, folder))


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find required headers and value names missing from each table."""
    return workbook_checks.find_missing_columns(_load_catalog(spark, folder))


def workbook_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workbook's first failed check, or 'ok' if all checks pass."""
    sheet_rows = _read_sheet_rows(spark, folder)
    return exported_sheets.run_workbook_validation(
        sheet_rows, create_temp_store(spark, "workbook-gate")
    )


def workbook_adoption_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast adoption of each workbook's technologies, assuming they are promoted."""
    sheet_rows = _read_sheet_rows(spark, folder)
    return exported_sheets.forecast_uptake(
        sheet_rows, create_temp_store(spark, "uptake")
    )
