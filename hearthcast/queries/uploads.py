"""Queries that track workbook versions in the `workbook_files` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS
from hearthcast.operators.baseline import fuel_consumption
from hearthcast.operators.emissions import yearly_emissions
from hearthcast.operators.joins import null_safe_join
from hearthcast.plans.screening import with_file_id
from hearthcast.plans.stored_catalog import load_stored_studies
from hearthcast.plans.workbook_catalog import diff_versions, update_catalog
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.workbooks import read_uploads


def workbook_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all uploads into the stored catalog and return stock within the forecast horizon."""
    store = create_temp_store(spark, "current-catalog")
    update_catalog(read_uploads(spark, folder), store)
    return (
        store.read("stock")
        .filter(F.col("year").between(DEFAULTS.first_year, DEFAULTS.last_year))
        .select(
            "file_path", "file_id", "stock_name", "climate_zone", "year", "stock_value"
        )
    )


def workbook_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff baseline assumptions between consecutive uploads of each workbook."""
    return diff_versions(
        read_uploads(spark, folder), create_temp_store(spark, "version-diff")
    )


def current_workbook_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly baseline emissions for each workbook's current version in the stored catalog."""
    store = create_temp_store(spark, "current-catalog")
    update_catalog(read_uploads(spark, folder), store, n_batches=1)
    emissions = with_file_id(
        yearly_emissions(fuel_consumption(load_stored_studies(store)))
    )
    file_paths = store.read("files").select("file_path", "file_id")
    return null_safe_join(file_paths, emissions, ["file_id"])
