"""Read and write annual sheets as folders of UTF-8 CSV files (RFC 4180).

Label columns come first, then one column per year. Labels are preserved exactly, including
surrounding whitespace and line breaks. An empty field is null; a quoted one is an empty string.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearthcast.errors import InputError
from hearthcast.functions.series import year_column
from hearthcast.functions.text import has_text, is_number, to_integer, trim_cell
from hearthcast.operators.catalog import is_no_year
from hearthcast.operators.years import parse_header_years, get_sheet_years
from hearthcast.sources.scratch import checkpoint, prepare_lookup_table
from hearthcast.sources.sheet_specs import HEADERS
from hearthcast.sources.task_files import TaskFileSystems

_CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8"}
# Spark's string representations of non-finite doubles.
_NOT_FINITE = ["NaN", "Infinity", "-Infinity"]


def write_csv_sheet(wide: DataFrame, path: str) -> None:
    """Write a typed sheet to a new folder, renaming columns to sheet headers and unprefixed years."""
    headers = HEADERS | {year_column(year): str(year) for year in get_sheet_years(wide)}
    wide.withColumnsRenamed(headers).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def read_csv_columns(
    spark: SparkSession, paths: list[str], schema: StructType, mode: str = "FAILFAST"
) -> DataFrame:
    """Read CSV files, applying `schema` by column position. Fail on malformed rows by default."""
    # Spark reads strings equal to `nullValue` as null, so the default would null out empty labels.
    null_sentinel = uuid.uuid4().hex
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": mode,
        "nullValue": null_sentinel,
    }
    return (
        spark.read.schema(schema)
        .options(**options, columnNameOfCorruptRecord="raw")
        .csv(paths)
    )


def read_csv_sheet(
    spark: SparkSession, folder: str, label_schema: StructType, value_name: str
) -> DataFrame:
    """Read a CSV folder and unpivot it to long format.

    `label_schema` declares the columns before the years, using schema column names. All headers
    are validated first, and an invalid one raises `InputError`. Files may cover different years:
    they are read by position in a single scan, then joined to the years from their own header.
    The job fails on a non-numeric value or a row whose field count differs from its header's.
    """
    file_years_df = prepare_lookup_table(_read_file_years(spark, folder, label_schema))
    max_year_count = file_years_df.agg(F.max(F.size("years"))).first()[0]
    if max_year_count is None:
        raise InputError(f"{folder} holds no CSV file with a header")
    cell_columns = [f"cell_{index}" for index in range(max_year_count)]
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*label_schema.names, *cell_columns, "raw"]
        ]
    )
    raw_df = (
        read_csv_columns(spark, [folder], raw_schema, mode="PERMISSIVE")
        .withColumn("uri", F.col("_metadata.file_path"))
        .join(file_years_df, "uri")
    )
    # Spark sets the corrupt record column exactly when a row's width differs from the widest header.
    delimiter_count = F.regexp_count(F.regexp_replace("raw", '"[^"]*"', ""), F.lit(","))
    has_valid_width = F.coalesce(
        delimiter_count + 1 - len(label_schema), F.lit(max_year_count)
    ) == F.size("years")
    width_error = _raise_error_expr("A row of %s is not as long as its header", "uri")
    years = F.when(has_valid_width, F.col("years")).otherwise(width_error)
    long_df = raw_df.select(
        *map(_cast_label, label_schema),
        F.array(*cell_columns).alias("cells"),
        F.posexplode_outer(years).alias("index", "year"),
    )
    text = trim_cell(F.get("cells", "index"))
    parsed_value = F.when(
        is_number(text) | text.isin(_NOT_FINITE), text.try_cast("double")
    ).when(
        has_text(text), _raise_error_expr("'%s' in year %d is no number", text, "year")
    )
    return long_df.select(*label_schema.names, "year", parsed_value.alias(value_name))


def _raise_error_expr(message: str, *values: Column | str) -> Column:
    return F.raise_error(F.format_string(message, *values))


def _cast_label(field: StructField) -> Column:
    text = F.col(field.name)
    cast_error = F.when(
        text.isNotNull(), _raise_error_expr(f"'%s' is no {field.name}", text)
    )
    return F.coalesce(text.try_cast(field.dataType), cast_error).alias(field.name)


def _read_file_years(
    spark: SparkSession, folder: str, label_schema: StructType
) -> DataFrame:
    """Validate the headers and return the `uri` and `years` of each non-empty file."""
    expected_headers = [HEADERS.get(name, name) for name in label_schema.names]
    headers_df = checkpoint(_read_headers(spark, folder))
    year_headers = F.slice("header", len(expected_headers) + 1, F.size("header"))
    is_invalid = (
        (
            F.transform(F.slice("header", 1, len(expected_headers)), trim_cell)
            != F.lit(expected_headers)
        )
        | (F.size(year_headers) == 0)
        | F.exists(year_headers, lambda header: is_no_year(trim_cell(header)))
    )
    invalid_count, first_invalid = (
        headers_df.filter(is_invalid).agg(F.count("*"), F.min(F.struct("*"))).first()
    )
    if invalid_count:
        reason = f"The header does not begin with {expected_headers}"
        try:
            parse_header_years(first_invalid.header, len(expected_headers) + 1)
        except InputError as error:
            reason = str(error)
        raise InputError(
            f"{invalid_count} file(s) such as {unquote(first_invalid.uri)}: {reason}"
        )
    years = F.transform(year_headers, lambda header: to_integer(trim_cell(header)))
    return headers_df.select("uri", years.alias("years"))


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `uri` and `header` of each file with a header, without reading its data rows."""

    def read_partition_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_systems = TaskFileSystems()
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            scheme, host, path, *_ = urlsplit(uri)
            file = file_systems.open(f"{scheme}://{host}{unquote(path)}")
            with io.TextIOWrapper(file, "utf-8-sig", "replace", newline="") as stream:
                if header := next(filter(None, csv.reader(stream)), None):
                    yield pa.record_batch({"uri": [uri], "header": [header]})

    uris_df = spark.read.format("binaryFile").load(folder).select("_metadata.file_path")
    return uris_df.mapInArrow(
        read_partition_headers, "uri string, header array<string>"
    )
