"""Load each workbook's catalog: the annual tables listed in its manifest and two static tables.

Workbooks differ in sheet names, column order, year range and start column. Parsing is driven by
metadata: one `layouts` row per table describes how to read it, so one plan reads every workbook.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.assumptions import MAX_YEAR, MIN_YEAR
from hearthcast.functions.numeric import is_null_or_out_of_range
from hearthcast.functions.series import year_column
from hearthcast.functions.text import (
    normalize_name,
    null_safe_not_in,
    to_integer,
    to_number,
    trim_cell,
)
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.sheets import (
    SHEET_KEY,
    cell_at,
    get_data_rows,
    find_missing_headers,
    filter_by_sheet_name,
    build_outlines_from_partials,
    raw_cell_at,
    read_columns,
    build_sheet_outlines,
    preaggregate_sheets,
)
from hearthcast.sources import sheet_specs as specs
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.sheet_specs import AnnualSheet
from hearthcast.sources.tables import LABELS, Tables

TABLE_KEY = ["workbook_id", "table_name"]


@dataclass(frozen=True)
class Catalog:
    """Table metadata and data rows for a set of workbooks.

    Attributes:
        outlines: One row per sheet; see `build_sheet_outlines`.
        layouts: One row per manifest entry and per static sheet; see `resolve_table_layouts`.
        rows: The data rows of every valid layout; see `parse_table_rows`.
    """

    outlines: DataFrame
    layouts: DataFrame
    rows: DataFrame

    @property
    def tables(self) -> DataFrame:
        """The layouts included in their workbook's catalog."""
        return self.layouts.filter("in_catalog")

    def with_rows_of(self, workbooks: DataFrame) -> Catalog:
        """Return a copy with the data rows filtered to the given `workbook_id`s."""
        rows = null_safe_join(self.rows, workbooks, ["workbook_id"], "left_semi")
        return replace(self, rows=rows)


def load_catalog(
    sheet_rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Catalog:
    """Load the catalogs of all workbooks. Jobs that read them repeatedly pass `Scratch.keep`.

    The input is scanned twice: eagerly for outlines and manifests, and again for the table data.
    """
    partials = checkpoint(preaggregate_sheets(sheet_rows, specs.MANIFEST_SHEET))
    outlines = build_outlines_from_partials(partials)
    manifests = partials.select(*SHEET_KEY, "row_no", "cells")
    layouts = materialize(
        resolve_table_layouts(parse_manifest_entries(manifests, outlines), outlines)
    )
    return Catalog(
        outlines, layouts, materialize(parse_table_rows(sheet_rows, layouts))
    )


def parse_manifest_entries(sheet_rows: DataFrame, outlines: DataFrame) -> DataFrame:
    """Parse the annual sheets listed in each manifest, keeping the first row per table name."""
    columns = dict(
        zip(["sheet_name", "yr_start_col", "value_name"], specs.MANIFEST_HEADERS)
    )
    return (
        read_columns(sheet_rows, outlines, specs.MANIFEST_SHEET, columns)
        .filter(null_safe_not_in("sheet_name", specs.STATIC_SHEETS))
        .groupBy("workbook_id", normalize_name("sheet_name").alias("table_name"))
        .agg(F.min(F.struct("row_no", *columns)).alias("entry"))
        .select(*TABLE_KEY, "entry.*")
        .withColumn("yr_start_col", to_integer("yr_start_col"))
    )


def is_no_number(header: Column) -> Column:
    """Return whether a year header is blank or non-numeric."""
    return to_number(header).isNull()


def is_no_year(header: Column) -> Column:
    """Return whether a year header, truncated to an integer, is null or out of range."""
    return is_null_or_out_of_range(to_integer(header), MIN_YEAR, MAX_YEAR)


def resolve_table_layouts(entries: DataFrame, outlines: DataFrame) -> DataFrame:
    """Resolve the layout of each manifest entry and static sheet, setting `problem` if invalid.

    `id_names` are the headers before the year columns, or all headers of a static sheet, and
    `years` are parsed from the remaining headers. A static sheet takes precedence over an annual
    table of the same name, which is still loaded but is not `in_catalog`.
    """
    start_col = F.col("yr_start_col")
    width = F.col("width")
    is_annual = F.col("is_annual")
    year_headers = F.slice("header", start_col, width)
    layout_error = (
        F.when(width.isNull(), "no_sheet")
        .when(start_col.isNull() | ~start_col.between(1, width), "start_column")
        .when(F.exists(year_headers, is_no_number), "not_numeric")
        .when(F.exists(year_headers, is_no_year), "out_of_range")
    )
    is_valid = F.col("problem").isNull()
    is_unique = F.count("*").over(Window.partitionBy(*TABLE_KEY)) == 1
    id_names = F.when(~is_annual, F.col("header")).when(
        is_valid, F.slice("header", 1, start_col - 1)
    )
    return (
        entries.join(outlines, SHEET_KEY, "full")
        .withColumn("is_annual", F.col("row_no").isNotNull())
        .filter(is_annual | F.col("sheet_name").isin(specs.STATIC_SHEETS))
        .withColumns(
            {
                "table_name": F.coalesce("table_name", "sheet_name"),
                "problem": F.when(is_annual, layout_error),
            }
        )
        .withColumns(
            {
                "id_names": id_names,
                "years": F.when(
                    is_annual & is_valid, F.transform(year_headers, to_integer)
                ),
                "in_catalog": is_valid & (is_unique | ~is_annual),
            }
        )
        .drop("row_no")
    )


def parse_table_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each data row of the valid layouts once, keeping all of its years in one row.

    `id_values` are the cells under `id_names`. `labels` are those known to the model, in model
    order regardless of the workbook's column order. `values` has a number for each of `years`, and
    `bad_cells` has the text of non-numeric cells at the same positions.
    """
    known_headers = lookup_by_table_name(
        {name: F.lit(headers) for name, headers in specs.KNOWN_HEADERS.items()}
    )
    positions = F.transform(
        known_headers, lambda header: F.array_position("id_names", header)
    )
    layout_cols = [
        "is_annual",
        "in_catalog",
        "id_names",
        "yr_start_col",
        "years",
        "value_name",
    ]
    valid_layouts = layouts.filter(F.col("problem").isNull()).select(
        *SHEET_KEY,
        "header_row",
        "last_row",
        "table_name",
        *layout_cols,
        positions.alias("positions"),
    )
    start_col = F.col("yr_start_col")
    texts = F.transform(
        "years", lambda _, index: trim_cell(raw_cell_at(start_col + index))
    )
    bad_cells = F.zip_with(
        "texts",
        "values",
        lambda text, value: F.when(value.isNull() & (text != ""), text),
    )
    return (
        get_data_rows(sheet_rows, valid_layouts)
        .withColumn("texts", texts)
        .withColumn("values", F.transform("texts", to_number))
        .select(
            *TABLE_KEY,
            "row_no",
            *layout_cols,
            F.transform("id_names", lambda _, index: cell_at(index + 1)).alias(
                "id_values"
            ),
            F.transform("positions", cell_at).alias("labels"),
            "values",
            bad_cells.alias("bad_cells"),
        )
    )


def lookup_by_table_name(values: Mapping[str, Column]) -> Column:
    """Look up a row's `table_name` in `values`, returning null if it is absent."""
    map_args = (arg for name, value in values.items() for arg in (F.lit(name), value))
    return F.try_element_at(F.create_map(*map_args), "table_name")


def get_annual_rows(catalog: Catalog, *sheets: AnnualSheet) -> DataFrame:
    """Return the data rows of the given annual tables."""
    return catalog.rows.filter(
        F.col("table_name").isin([sheet.name for sheet in sheets])
    )


def value_in(year: int) -> str:
    """Build SQL for a row's value in the leftmost column for `year`; null if there is none."""
    return f"get(values, int(array_position(years, {year})) - 1)"


def unpivot_annual_rows(df: DataFrame) -> DataFrame:
    """Unpivot the annual data rows to long format, keeping source headers and blank values."""
    return df.select("*", F.posexplode("years").alias("index", "year")).selectExpr(
        *TABLE_KEY,
        "row_no",
        "yr_start_col + index as col_no",
        "id_names",
        "id_values",
        "year",
        "value_name",
        "values[index] as value",
    )


def read_annual_table(catalog: Catalog, sheet: AnnualSheet) -> DataFrame:
    """Read one of the model's annual tables in long format, with its schema column names."""
    unpivot_expr = f"inline(arrays_zip(years, values)) as (year, {sheet.value_column})"
    return get_annual_rows(catalog, sheet).selectExpr(
        "workbook_id", "row_no", *_alias_labels(sheet.labels), unpivot_expr
    )


def read_static_table(catalog: Catalog, table_name: str) -> DataFrame:
    """Read a static table as strings with its schema column names; missing headers yield nulls."""
    rows = catalog.rows.filter(
        ~F.col("is_annual") & (F.col("table_name") == table_name)
    )
    return rows.selectExpr(
        "workbook_id", "row_no", *_alias_labels(specs.STATIC_COLUMNS[table_name])
    )


def _alias_labels(labels: Sequence[str]) -> list[str]:
    return [f"labels[{index}] as {label}" for index, label in enumerate(labels)]


def read_technology_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Read the typed technology table of every workbook whose sheet has all five headers."""
    outlines = build_sheet_outlines(sheet_rows)
    rows = read_columns(sheet_rows, outlines, specs.TECH_SHEET, specs.TECH_HEADERS)
    return rows.withColumn("starting_saturation", to_number("starting_saturation"))


def find_incomplete_technology_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the workbooks that `read_technology_sheets` skips, with their `missing_headers`."""
    sheets = filter_by_sheet_name(build_sheet_outlines(sheet_rows), specs.TECH_SHEET)
    missing = find_missing_headers(specs.TECH_HEADERS.values()).alias("missing_headers")
    return sheets.select("workbook_id", missing).filter(F.size("missing_headers") > 0)


def build_model_tables(catalog: Catalog, years: range) -> Tables:
    """Convert accepted workbooks to typed tables for the horizon, with one study per workbook."""
    year_exprs = [f"{value_in(year)} as {year_column(year)}" for year in years]
    tables = {
        sheet.table: get_annual_rows(catalog, sheet).selectExpr(
            "workbook_id as study_id", *_alias_labels(sheet.labels), *year_exprs
        )
        for sheet in specs.ANNUAL_SHEETS
    }
    tables["tech_characteristics"] = read_static_table(
        catalog, specs.TECH_SHEET
    ).select(
        F.col("workbook_id").alias("study_id"),
        *LABELS["tech_characteristics"],
        to_number("starting_saturation").alias("starting_saturation"),
    )
    return tables


def table_summary(catalog: Catalog) -> DataFrame:
    """Return each table's row and column counts, with annual tables counted in long format."""
    is_annual = F.col("is_annual")
    n_data_rows = F.col("n_data_rows")
    return catalog.tables.select(
        *TABLE_KEY,
        F.when(is_annual, n_data_rows * F.size("years"))
        .otherwise(n_data_rows)
        .alias("n_rows"),
        F.when(is_annual, F.col("yr_start_col") + 1)
        .otherwise(F.col("width"))
        .alias("n_cols"),
    )


def year_coverage(catalog: Catalog) -> DataFrame:
    """Return the first and last year of every annual table; null if it has no data rows."""
    years = F.when(F.col("n_data_rows") > 0, F.col("years"))
    return catalog.tables.filter("is_annual").select(
        *TABLE_KEY,
        F.array_min(years).alias("min_year"),
        F.array_max(years).alias("max_year"),
    )
