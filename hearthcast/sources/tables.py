"""Declared schemas and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hearthcast.errors import InputError
from hearthcast.functions.series import year_column
from hearthcast.sources.files import HadoopFileSystem

Tables = Mapping[str, DataFrame]
"""Input tables by name. Operators read only the ones that they need."""

SHEET_YEARS = range(2021, 2033)

# The label columns of each typed sheet, in schema order.
LABELS = {
    "stock": ["stock_name", "climate_zone"],
    "demand_scaling": ["demand", "service_demand", "climate_zone", "stock_name"],
    "fuel_mix": ["service_demand", "fuel_type"],
    "baseline_efficiency": ["service_demand", "fuel_type"],
    "tech_characteristics": ["technology", "sector", "service_demand", "fuel_type"],
    "tech_efficiency": ["technology"],
    "tech_unit_cost": ["technology", "sector", "cost_unit"],
}
ANNUAL_TABLES = [name for name in LABELS if name != "tech_characteristics"]

_ID = LongType()
_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampType()
_OTHER_TABLES = {
    "adoption_plans": {
        "scenario_id": _ID,
        "study_id": _ID,
        "technology": _TEXT,
        "annual_increase": _NUMBER,
    },
    "emission_factors": {
        "factor_set": _TEXT,
        "fuel_type": _TEXT,
        "emissions_factor": _NUMBER,
    },
    "stock_revisions": {
        "revision_id": _ID,
        "study_id": _ID,
        "stock_name": _TEXT,
        "climate_zone": _TEXT,
        "stock_year": IntegerType(),
        "stock_value": _NUMBER,
        "is_delete": BooleanType(),
        "edited_at": _TIME,
        "received_at": _TIME,
        "edit_note": _TEXT,
    },
    "tech_turnover": {
        "study_id": _ID,
        "technology": _TEXT,
        "lifetime_years": _NUMBER,
        "available_year": IntegerType(),
        "sales_share": _NUMBER,
        "min_increase": _NUMBER,
        "max_increase": _NUMBER,
    },
    "sheet_rows": {
        "workbook_id": _ID,
        "sheet_name": _TEXT,
        "row_no": IntegerType(),
        "cells": ArrayType(_TEXT),
    },
    "workbook_files": {
        "file_id": _ID,
        "file_path": _TEXT,
        "modified_at": _TIME,
        "received_at": _TIME,
        "file_bytes": BinaryType(),
    },
}
TABLE_NAMES = [*LABELS, *_OTHER_TABLES]


def get_declared_schema(name: str, years: range = SHEET_YEARS) -> StructType:
    """Return a table's required schema. Annual tables have one column per year in `years`."""
    column_types = _OTHER_TABLES.get(name)
    if column_types is None:
        value_cols = (
            map(year_column, years)
            if name in ANNUAL_TABLES
            else ["starting_saturation"]
        )
        label_types = dict.fromkeys(LABELS[name], _TEXT)
        column_types = {
            "study_id": _ID,
            **label_types,
            **dict.fromkeys(value_cols, _NUMBER),
        }
    return StructType([StructField(*column) for column in column_types.items()])


def read_table(
    spark: SparkSession, folder: str, name: str, years: range = SHEET_YEARS
) -> DataFrame:
    """Read `<folder>/<name>.parquet`; see `read_table_at`."""
    return read_table_at(spark, f"{folder}/{name}.parquet", name, years)


def read_table_at(
    spark: SparkSession, path: str, name: str, years: range = SHEET_YEARS
) -> DataFrame:
    """Read Parquet files with the declared schema of the named table.

    Spark fills missing columns with nulls, which the model would treat as zeros. To prevent this,
    the file schema is validated first and any missing column raises `InputError`.
    """
    schema = get_declared_schema(name, years)
    df = spark.read.schema(schema).parquet(path)
    actual_cols = HadoopFileSystem(spark, path).parquet_columns(path)
    if actual_cols is not None and not set(schema.names) <= set(actual_cols):
        # Partition columns are only visible through Spark's schema inference.
        actual_cols = spark.read.parquet(path).columns
        if missing_cols := [
            field for field in schema.names if field not in actual_cols
        ]:
            raise InputError(
                f"Table {name} lacks the columns {', '.join(missing_cols)}"
            )
        return df.select(*schema.names)
    return df


def ensure_min_partitions(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


class TableFolder(Tables):
    """A mapping of the input tables in a directory, each loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, folder: str, years: range = SHEET_YEARS
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._years = years
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(
                self._spark, self._folder, name, self._years
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)
