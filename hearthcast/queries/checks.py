"""Data quality checks for studies supplied as typed sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.assumptions import DEFAULTS
from hearthcast.operators import outliers, study_checks
from hearthcast.operators.keys import SCENARIO_KEY
from hearthcast.operators.years import explode_by_year
from hearthcast.plans.forecasts import run_study_validation
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.tables import TableFolder


def study_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's first failed check and the affected tables, or 'ok'."""
    return run_study_validation(
        TableFolder(spark, folder), create_temp_store(spark, "study-gate")
    )


def share_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find services whose fuel shares do not sum to 1 in a horizon year."""
    return study_checks.find_invalid_share_sums(TableFolder(spark, folder))


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the four baseline inputs."""
    return study_checks.find_duplicate_baseline_keys(TableFolder(spark, folder))


def join_cardinality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find planned technologies that would join to more than one efficiency row, for each year."""
    plans = explode_by_year(
        study_checks.find_ambiguous_plans(TableFolder(spark, folder)), DEFAULTS.years
    )
    return plans.select(*SCENARIO_KEY, "technology", "year", "n_rows")


def value_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find null, non-finite and out-of-range input values in the forecast horizon."""
    return study_checks.find_invalid_values(TableFolder(spark, folder))


def orphan_keys_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find join keys in one sheet that have no match in the related sheet."""
    return study_checks.find_orphan_keys(TableFolder(spark, folder))


def zone_spelling_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find zone labels that differ only in case or whitespace, and suggest a canonical spelling."""
    return study_checks.find_zone_spelling_variants(TableFolder(spark, folder))


def scale_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely unit errors: scales far from the median across the study's zones."""
    return outliers.find_scale_outliers(TableFolder(spark, folder))
