"""Queries that reshape, repair, profile and fit models to the typed sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators import (
    imputation,
    profiles,
    repairs,
    sampling,
    study_checks,
    trends,
)
from hearthcast.plans.publishing import cluster_zones, publish_long_table
from hearthcast.plans.study_repair import repair_studies
from hearthcast.sources.sheet_specs import SCALING
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.tables import TableFolder, read_table, ensure_min_partitions


def unpivot_years(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the scales into a stored long-format table, preserving nulls."""
    wide_df = ensure_min_partitions(
        read_table(spark, folder, SCALING.table), "study_id", "climate_zone"
    )
    store = create_temp_store(spark, "long-scales")
    return publish_long_table(
        wide_df, store, SCALING.table, start_column=6, value_name="scale"
    )


def stock_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values in each stock series over the forecast horizon."""
    return repairs.fill_stock_gaps(TableFolder(spark, folder))


def fuel_mix_rescale(spark: SparkSession, folder: str) -> DataFrame:
    """Rescale fuel shares to sum to 1."""
    return repairs.rescale_fuel_mix(TableFolder(spark, folder))


def study_repair_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's status and emissions before and after cleaning its baseline sheets."""
    return repair_studies(
        TableFolder(spark, folder), create_temp_store(spark, "repaired-studies")
    )


def derived_baseline_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline efficiency derived from the technologies alongside the stated value."""
    return repairs.derive_baseline_efficiency(TableFolder(spark, folder))


def scale_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of each demand's scale across all studies."""
    return profiles.compute_scale_quantiles(TableFolder(spark, folder))


def label_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every label column."""
    return profiles.profile_labels(TableFolder(spark, folder))


def emissions_sample_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate total yearly emissions across accepted studies from a 10% sample of their zones."""
    tables = TableFolder(spark, folder)
    statuses = study_checks.get_study_statuses(study_checks.validate_studies(tables))
    sampling_frame = study_checks.filter_accepted_studies(tables, statuses)["stock"]
    return sampling.estimate_total_emissions(sampling_frame, tables)


def stock_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Extrapolate the trend of every stock series to 2040."""
    return trends.extend_stock_trends(TableFolder(spark, folder))


def cost_decline_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the annual rate of change in unit cost that studies assume for each technology."""
    return trends.fit_cost_declines(TableFolder(spark, folder))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all zones into six archetypes by their mix of heating, cooling and hot water."""
    return cluster_zones(
        TableFolder(spark, folder), create_temp_store(spark, "clusters")
    )


def scale_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return base-year scales per zone, with predictions from its other demands and other zones."""
    return imputation.predict_scales(TableFolder(spark, folder))
