"""Validation, forecasting and planning jobs for studies provided as typed sheets."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.text import format_array
from hearthcast.operators import study_checks, targets, turnover
from hearthcast.operators.adoption import saturation_forecast, scenario_consumption
from hearthcast.operators.baseline import fuel_consumption
from hearthcast.operators.emissions import yearly_emissions
from hearthcast.operators.findings import OK, filter_by_accepted_keys, raise_on_findings
from hearthcast.operators.joins import null_safe_join, union_all
from hearthcast.operators.keys import SCENARIO_KEY
from hearthcast.operators.measures import build_measure_table, compute_service_baselines
from hearthcast.operators.uptake import Uptake
from hearthcast.sources.scratch import ScratchSpace, checkpoint
from hearthcast.sources.store import Commit, TableStore
from hearthcast.sources.tables import Tables


def run_study_validation(
    tables: Tables,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish `study_status` and `study_findings`, and return the statuses.

    In `strict` mode, any finding raises an `InputError` after publishing to stop downstream jobs.
    """
    with store.commit() as commit:
        write_validation_results(commit, tables, assumptions)
    if strict:
        raise_on_findings(store.read("study_findings"), "study_id")
    return store.read("study_status")


def run_baseline(
    tables: Tables, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Publish the accepted studies' `baseline_consumption` and return their `yearly_emissions`.

    The result and validation tables from any previous run are overwritten atomically.
    """
    with store.commit() as commit:
        accepted = study_checks.filter_accepted_studies(
            tables, write_validation_results(commit, tables, assumptions)
        )
        commit.replace("baseline_consumption", fuel_consumption(accepted, assumptions))
        consumption = commit.written("baseline_consumption")
        commit.replace("yearly_emissions", yearly_emissions(consumption, assumptions))
    return store.read("yearly_emissions")


def run_scenarios(
    tables: Tables, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Run the scenarios in `adoption_plans`, and return all stored `scenario_consumption`.

    Results are upserted by scenario into `saturation_forecast`, `scenario_consumption` and
    `rejected_scenarios`, replacing each scenario's previous rows. Other scenarios are unchanged.
    """
    plans = tables["adoption_plans"]
    scenarios = plans.select(*SCENARIO_KEY).distinct()
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        statuses = write_validation_results(commit, tables, assumptions)
        rejections = scratch.keep(_validate_scenarios(scenarios, statuses, tables))
        commit.upsert(
            "rejected_scenarios", rejections, SCENARIO_KEY, replacing=scenarios
        )

        rejected_keys = rejections.select(*SCENARIO_KEY).distinct()
        valid_plans = scratch.keep(
            null_safe_join(plans, rejected_keys, SCENARIO_KEY, "left_anti")
        )
        inputs = ChainMap({"adoption_plans": valid_plans}, tables)
        forecast = saturation_forecast(inputs, assumptions)
        commit.upsert(
            "saturation_forecast", forecast, SCENARIO_KEY, replacing=scenarios
        )
        consumption = scenario_consumption(inputs, assumptions, scratch.keep)
        commit.upsert(
            "scenario_consumption", consumption, SCENARIO_KEY, replacing=scenarios
        )
    return store.read("scenario_consumption")


def run_uptake(
    tables: Tables,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    default_lifetime: float = Uptake.default_lifetime,
) -> DataFrame:
    """Publish the accepted studies' turnover-based `adoption_paths`, and return `uptake_impacts`.

    The result and validation tables from any previous run are overwritten atomically.
    """
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        statuses = write_validation_results(commit, tables, assumptions)
        paths = turnover.compute_study_adoption_paths(
            tables, assumptions, default_lifetime
        )
        commit.replace(
            "adoption_paths", filter_by_accepted_keys(paths, statuses, "study_id")
        )

        accepted = study_checks.filter_accepted_studies(tables, statuses)
        service_totals = scratch.keep(
            turnover.compute_service_totals(accepted, assumptions)
        )
        paths = commit.written("adoption_paths")
        impacts = turnover.uptake_impacts(service_totals, paths, tables, assumptions)
        commit.replace("uptake_impacts", impacts)
    return store.read("uptake_impacts")


def plan_least_cost(
    tables: Tables,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    reduction_percents: Sequence[int] = targets.CUT_PERCENTS,
) -> DataFrame:
    """Find each study's least-cost plan for each final-year emissions reduction target.

    Publishes the `chosen_shares` of measures, and returns their summary, `least_cost_plans`.
    """
    final_year_assumptions = assumptions.last_year_only()
    service_baselines = checkpoint(
        compute_service_baselines(tables, final_year_assumptions)
    )
    saving_targets = targets.compute_saving_targets(
        service_baselines, reduction_percents
    )
    with store.commit() as commit:
        measures = build_measure_table(
            service_baselines, tables, final_year_assumptions
        )
        commit.replace(
            "chosen_shares", targets.solve_least_cost_shares(measures, saving_targets)
        )
        summary = targets.summarize_least_cost(
            commit.written("chosen_shares"), saving_targets
        )
        commit.replace("least_cost_plans", summary)
    return store.read("least_cost_plans")


def write_validation_results(
    commit: Commit, tables: Tables, assumptions: Assumptions
) -> DataFrame:
    """Write `study_status` and the rejected studies' `study_findings`, and return the statuses."""
    validation_results = checkpoint(study_checks.validate_studies(tables, assumptions))
    commit.replace("study_status", study_checks.get_study_statuses(validation_results))
    commit.replace("study_findings", study_checks.study_findings(validation_results))
    return commit.written("study_status")


def _validate_scenarios(
    scenarios: DataFrame, statuses: DataFrame, tables: Tables
) -> DataFrame:
    """Return the rejected scenarios. A study missing from every sheet fails `required_tables`."""
    check = F.coalesce("status", F.lit("required_tables"))
    rejected_study_scenarios = (
        null_safe_join(scenarios, statuses, ["study_id"], "left")
        .filter(check != OK)
        .select(
            *SCENARIO_KEY,
            check.alias("check"),
            F.lit("The study is rejected").alias("message"),
        )
    )
    message = F.format_string(
        "%s has %d efficiency rows", format_array(F.array("technology")), "n_rows"
    )
    ambiguous_scenarios = study_checks.find_ambiguous_plans(tables).select(
        *SCENARIO_KEY, F.lit("cardinality").alias("check"), message.alias("message")
    )
    return union_all([rejected_study_scenarios, ambiguous_scenarios])
