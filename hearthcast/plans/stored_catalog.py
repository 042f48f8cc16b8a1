"""Storage layout for the tables of accepted workbooks, and readers for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import zero_if_null
from hearthcast.functions.text import to_number
from hearthcast.operators.adoption import build_uniform_plans
from hearthcast.operators.catalog import Catalog, unpivot_annual_rows, read_annual_table
from hearthcast.operators.joins import union_with_source, union_all
from hearthcast.operators.sheets import cell_at
from hearthcast.operators.years import pivot_years
from hearthcast.plans.screening import with_file_id
from hearthcast.sources.sheet_specs import ANNUAL_SHEETS, TECH_HEADERS, TECH_SHEET
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import Tables


def build_storage_tables(catalog: Catalog) -> dict[str, DataFrame]:
    """Convert a catalog to its storage tables, keyed by table name.

    The model's six annual sheets are typed long tables. `other_sheets` holds additional manifest
    sheets in long format, and `static_sheets` the static ones; both keep their original headers.
    """
    tables = {sheet.table: read_annual_table(catalog, sheet) for sheet in ANNUAL_SHEETS}
    is_typed = F.col("table_name").isin([sheet.name for sheet in ANNUAL_SHEETS])
    tables["other_sheets"] = unpivot_annual_rows(
        catalog.rows.filter(F.col("in_catalog") & ~is_typed)
    )
    tables["static_sheets"] = catalog.rows.filter(~F.col("is_annual")).select(
        "workbook_id",
        "table_name",
        "row_no",
        F.col("id_names").alias("headers"),
        F.col("id_values").alias("cells"),
    )
    return {name: with_file_id(df) for name, df in tables.items()}


def stored_summary(store: TableStore) -> DataFrame:
    """Return control totals per stored file and table: row and value counts, sum and year range."""
    typed_tables = {
        sheet.name: store.read(sheet.table).select(
            "file_id", "year", F.col(sheet.value_column).alias("value")
        )
        for sheet in ANNUAL_SHEETS
    }
    all_rows = union_all(
        [
            union_with_source(typed_tables),
            store.read("other_sheets").select("file_id", "table_name", "year", "value"),
            store.read("static_sheets").select("file_id", "table_name"),
        ]
    )
    is_annual = F.min("year").isNotNull()
    return all_rows.groupBy("file_id", "table_name").agg(
        F.count("*").alias("n_rows"),
        F.when(is_annual, F.count("value")).alias("n_values"),
        F.when(is_annual, zero_if_null(F.sum("value"))).alias("value_sum"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def load_stored_studies(
    store: TableStore, assumptions: Assumptions = DEFAULTS
) -> Tables:
    """Load the stored workbooks as typed sheets for the forecast horizon, usable by any operator.

    Each file becomes a study with its `file_id` as the `study_id`, and a single scenario that uses
    the adoption rates from `assumptions`.
    """
    study_id = F.col("file_id").alias("study_id")
    tables = {}
    for sheet in ANNUAL_SHEETS:
        keys = [study_id, "row_no", *sheet.labels]
        wide_df = pivot_years(
            store.read(sheet.table), keys, sheet.value_column, assumptions.years
        )
        tables[sheet.table] = wide_df.drop("row_no")
    tech_columns = (
        cell_at(F.array_position("headers", header)).alias(column)
        for column, header in TECH_HEADERS.items()
    )
    tables["tech_characteristics"] = (
        store.read("static_sheets")
        .filter(F.col("table_name") == TECH_SHEET)
        .select(study_id, *tech_columns)
        .withColumn("starting_saturation", to_number("starting_saturation"))
    )
    studies = store.read("fuel_mix").select(study_id).distinct()
    return tables | {"adoption_plans": build_uniform_plans(studies, assumptions)}
