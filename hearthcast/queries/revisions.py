"""Queries that apply the revision log to the stock table and its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.plans.stock_history import record_history
from hearthcast.plans.stock_updates import merge_revisions, refresh_baseline
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.tables import TableFolder


def stock_revision_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all revisions into the stored long-format stock table and return it."""
    return merge_revisions(
        TableFolder(spark, folder), create_temp_store(spark, "revised-stock")
    )


def baseline_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh stored fuel consumption and emissions by study, year and fuel."""
    return refresh_baseline(
        TableFolder(spark, folder), create_temp_store(spark, "revised-baseline")
    )


def baseline_history_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each revision's validity interval with before/after values and study emissions."""
    return record_history(
        TableFolder(spark, folder), create_temp_store(spark, "stock-history")
    )
