"""Queries for technology adoption driven by equipment turnover, and its impacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators import turnover
from hearthcast.operators.joins import union_all
from hearthcast.plans.forecasts import run_uptake
from hearthcast.queries.sheets import workbook_adoption_paths
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.tables import TableFolder


def turnover_limited_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each technology's adoption from equipment replacement and customer growth.

    Paths from typed sheets have a `study_id` and use that study's turnover assumptions. Paths from
    exported workbooks have a `workbook_id` instead. The two sources share no IDs.
    """
    study_paths = turnover.compute_study_adoption_paths(TableFolder(spark, folder))
    return union_all([study_paths, workbook_adoption_paths(spark, folder)])


def uptake_impact_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each service's fuel use, emissions and cost under turnover against the baseline."""
    return run_uptake(
        TableFolder(spark, folder), create_temp_store(spark, "uptake-impacts")
    )
