"""Queries for each step of the adoption forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators import adoption
from hearthcast.plans.forecasts import run_scenarios
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.tables import TableFolder


def adoption_scenario_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fuel use of every valid scenario by zone, year, service and fuel."""
    return run_scenarios(
        TableFolder(spark, folder), create_temp_store(spark, "scenarios")
    )


def starting_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each technology's share of its total service demand in the base year."""
    return adoption.starting_market_share(TableFolder(spark, folder))


def adoption_ramp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative market share increase for each plan and year."""
    return adoption.adoption_ramp(TableFolder(spark, folder))


def saturation_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market share of every planned technology by scenario and year."""
    return adoption.saturation_forecast(TableFolder(spark, folder))


def tech_energy_input(spark: SparkSession, folder: str) -> DataFrame:
    """Return each planned technology's delivered service and fuel input by zone and year."""
    return adoption.tech_energy_input(TableFolder(spark, folder))


def scenario_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fuel use of every scenario by zone, year, service and fuel, without validation."""
    return adoption.scenario_consumption(TableFolder(spark, folder))


def scenario_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly fuel use and emissions of each scenario's planned technologies."""
    return adoption.scenario_emissions(TableFolder(spark, folder))


def adoption_rate_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return fuel use and emissions per technology at yearly adoption rates of 0 to 10 percent."""
    return adoption.adoption_rate_sweep(TableFolder(spark, folder))


def saturation_overflow_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find scenarios whose uncapped market shares are negative or sum to more than 1."""
    return adoption.find_saturation_violations(TableFolder(spark, folder))
