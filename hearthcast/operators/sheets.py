"""Parse raw sheet rows made up of `workbook_id`, `sheet_name`, `row_no` and a `cells` array.

Cells are trimmed of spaces and tabs, and are blank if the result is empty. Blank rows are
skipped. The first remaining row of a sheet is its header, and the rest are its data rows.

A sheet is never collected into a single partition. Its header is found with an aggregation that
combines map-side, and is then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.text import clean_cell, has_text, to_number
from hearthcast.operators.joins import MAX_SALT_BUCKETS, null_safe_join

SHEET_KEY = ["workbook_id", "sheet_name"]
_ROWS_PER_BLOCK = 5000


def build_sheet_outlines(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet with `header_row`, `last_row`, `header`, `width` and `n_data_rows`.

    `width` is the last non-blank position in any row. The header is padded to that width.
    """
    return build_outlines_from_partials(_to_partials(sheet_rows))


def preaggregate_sheets(sheet_rows: DataFrame, preserved_sheet: str) -> DataFrame:
    """Aggregate each sheet to one row in a single pass, but keep all rows of `preserved_sheet`."""
    is_preserved = F.col("sheet_name") == preserved_sheet
    partials = _to_partials(sheet_rows).withColumn(
        "row_no", F.when(is_preserved, F.col("row_no"))
    )
    return _merge_partials(partials, "row_no")


def build_outlines_from_partials(partials: DataFrame) -> DataFrame:
    """Build sheet outlines from partial aggregates, such as those from `preaggregate_sheets`."""
    padded_header = F.transform(
        F.array_repeat(F.lit(0), "width"),
        lambda _, index: clean_cell(F.get("cells", index)),
    )
    n_data_rows = F.greatest(F.col("n_filled") - 1, F.lit(0)).alias("n_data_rows")
    return _merge_partials(partials).select(
        *SHEET_KEY,
        "header_row",
        "last_row",
        padded_header.alias("header"),
        "width",
        n_data_rows,
    )


def _to_partials(sheet_rows: DataFrame) -> DataFrame:
    positions = F.transform(
        "cells", lambda cell, index: F.when(has_text(cell), index + 1)
    )
    is_non_blank = F.col("width").isNotNull()
    non_blank_row_no = F.when(is_non_blank, F.col("row_no"))
    return sheet_rows.withColumn("width", F.array_max(positions)).withColumns(
        {
            "header_row": non_blank_row_no,
            "last_row": non_blank_row_no,
            "n_filled": is_non_blank.cast("long"),
        }
    )


def _merge_partials(partials: DataFrame, *extra_keys: str) -> DataFrame:
    return partials.groupBy(*SHEET_KEY, *extra_keys).agg(
        F.min("header_row").alias("header_row"),
        F.max("last_row").alias("last_row"),
        F.min_by("cells", "header_row").alias("cells"),
        F.coalesce(F.max("width"), F.lit(0)).alias("width"),
        F.sum("n_filled").alias("n_filled"),
    )


def get_data_rows(sheet_rows: DataFrame, outlines: DataFrame) -> DataFrame:
    """The data rows of the outlined sheets, each with the other columns of its outline.

    Rows are joined by blocks of row numbers, so that a very long sheet is shared among tasks.
    """
    row_block, first_block, last_block = (
        F.floor(F.col(col_name) / _ROWS_PER_BLOCK)
        for col_name in ("row_no", "header_row", "last_row")
    )
    blocks = F.explode(
        F.sequence(first_block, F.least(last_block, first_block + MAX_SALT_BUCKETS - 1))
    )
    salt = F.pmod("_block", F.lit(MAX_SALT_BUCKETS))
    non_blank_rows = sheet_rows.filter(F.exists("cells", has_text))
    return null_safe_join(
        non_blank_rows.withColumn("_block", row_block).withColumn("_block", salt),
        outlines.withColumn("_block", blocks).withColumn("_block", salt),
        [*SHEET_KEY, "_block"],
        condition=F.col("row_no") > F.col("header_row"),
    ).drop("_block", "header_row", "last_row")


def raw_cell_at(position: Column) -> Column:
    """Return the raw cell at a 1-based position, or null if it is missing."""
    return F.get("cells", position.cast("int") - 1)


def cell_at(position: Column) -> Column:
    """Return the trimmed cell at a 1-based position, or null if it is blank or missing."""
    return clean_cell(raw_cell_at(position))


def find_missing_headers(required_headers: Iterable[str]) -> Column:
    """Return the required headers that are missing from a sheet."""
    return F.array_except(F.lit(list(required_headers)), "header")


def filter_by_sheet_name(sheet_rows: DataFrame, sheet_name: str) -> DataFrame:
    """Filter rows by exact sheet name across all workbooks."""
    return sheet_rows.filter(F.col("sheet_name") == sheet_name)


def read_columns(
    sheet_rows: DataFrame,
    outlines: DataFrame,
    sheet_name: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Read a sheet's data rows as strings, skipping workbooks where it lacks a required header.

    `columns` maps each output column to its header. If a header is duplicated, the leftmost is used.
    """
    valid_outlines = filter_by_sheet_name(outlines, sheet_name).filter(
        F.size(find_missing_headers(columns.values())) == 0
    )
    cells = (
        cell_at(F.array_position("header", header)).alias(column)
        for column, header in columns.items()
    )
    data_rows = get_data_rows(
        filter_by_sheet_name(sheet_rows, sheet_name), valid_outlines
    )
    return data_rows.select("workbook_id", "row_no", *cells)


def explode_cells_with_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-blank data cell, with its header, text and numeric value."""
    data_rows = get_data_rows(sheet_rows, build_sheet_outlines(sheet_rows))
    return (
        data_rows.select(
            *SHEET_KEY, "row_no", "header", F.posexplode("cells").alias("index", "cell")
        )
        .filter(has_text(F.col("cell")))
        .select(
            *SHEET_KEY,
            "row_no",
            (F.col("index") + 1).alias("col_no"),
            F.get("header", "index").alias("header"),
            clean_cell(F.col("cell")).alias("cell_text"),
        )
        .withColumn("cell_number", to_number("cell_text"))
    )
