"""Queries for abatement measures, scenarios and emissions targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthcast.assumptions import DEFAULTS
from hearthcast.operators import measures, scenarios, targets
from hearthcast.plans.forecasts import plan_least_cost
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.store import create_temp_store
from hearthcast.sources.tables import TableFolder


def measure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fuel use, emissions and cost if one technology met all household demand for a service."""
    tables = TableFolder(spark, folder)
    return measures.build_measure_table(
        measures.compute_service_baselines(tables), tables
    )


def abatement_cost_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each service's cheapest measure by unit abatement cost, with cumulative avoided emissions."""
    return measures.build_abatement_cost_curve(measure_table(spark, folder))


def scenario_net_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scenario's net emissions after new adoption displaces baseline equipment."""
    tables = TableFolder(spark, folder)
    return scenarios.compute_net_emissions(
        checkpoint(measures.compute_service_baselines(tables)), tables
    )


def scenario_fuel_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scenario and baseline consumption by climate zone and fuel."""
    return scenarios.compute_fuel_switch(TableFolder(spark, folder))


def scenario_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute installed equipment units and their cost per scenario and year."""
    return scenarios.compute_scenario_cost(TableFolder(spark, folder))


def scenario_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each study's scenarios by emissions and flag the cost-emissions Pareto frontier."""
    emissions = scenario_net_emissions(spark, folder)
    costs = scenario_cost(spark, folder)
    return scenarios.compute_pareto_frontier(
        scenarios.compute_scenario_totals(emissions, costs)
    )


def adoption_goal_seek(spark: SparkSession, folder: str) -> DataFrame:
    """Solve for the adoption rate multiplier each scenario needs to cut final-year emissions by 10%."""
    tables = TableFolder(spark, folder)
    service_baselines = checkpoint(
        measures.compute_service_baselines(tables, DEFAULTS.last_year_only())
    )
    return targets.solve_adoption_multipliers(service_baselines, tables)


def least_cost_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each study's minimum cost to cut final-year emissions by 10% to 50%."""
    return plan_least_cost(
        TableFolder(spark, folder), create_temp_store(spark, "least-cost")
    )
