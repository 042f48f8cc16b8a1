"""Pipeline that validates raw workbooks and computes baseline emissions and scenario fuel use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import zero_if_null, total
from hearthcast.operators.adoption import scenario_consumption, build_uniform_plans
from hearthcast.operators.baseline import fuel_consumption
from hearthcast.operators.catalog import (
    build_model_tables,
    table_summary,
    year_coverage,
)
from hearthcast.operators.emissions import with_emissions, yearly_emissions
from hearthcast.operators.findings import OK, filter_accepted, filter_rejected
from hearthcast.operators.joins import union_all
from hearthcast.operators.years import explode_by_year
from hearthcast.plans.screening import (
    ValidationResult,
    with_file_id,
    validate_files,
    find_new_files,
)
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import TableStore


def run_workbooks(
    files: DataFrame, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Process the files not yet in the store, and return the `results` of all processed files.

    Appends to `files`, `quarantine`, `table_summary`, `year_coverage`, `baseline_consumption`,
    `yearly_emissions`, `scenario_consumption` and `results` in one atomic commit, so a restart
    neither loses nor duplicates a file.
    """
    store.pin(assumptions)
    with ScratchSpace(store.spark) as scratch:
        new_files = find_new_files(files, store, scratch)
        if new_files is not None:
            _publish_results(
                validate_files(new_files, scratch, assumptions), store, assumptions
            )
    return store.read("results")


def _publish_results(
    validation: ValidationResult, store: TableStore, assumptions: Assumptions
) -> None:
    statuses = with_file_id(validation.statuses)
    with store.commit() as commit:
        commit.append("files", statuses)
        commit.append("quarantine", with_file_id(validation.findings))
        commit.append("table_summary", with_file_id(table_summary(validation.catalog)))
        commit.append("year_coverage", with_file_id(year_coverage(validation.catalog)))

        baseline, scenario = compute_workbook_consumption(validation, assumptions)
        commit.append("baseline_consumption", baseline)
        commit.append("scenario_consumption", scenario)

        baseline = commit.written("baseline_consumption")
        commit.append(
            "yearly_emissions", yearly_emissions(baseline, assumptions, by="file_id")
        )
        scenario = commit.written("scenario_consumption")
        commit.append(
            "results", compute_yearly_results(statuses, baseline, scenario, assumptions)
        )


def compute_workbook_consumption(
    validation: ValidationResult, assumptions: Assumptions
) -> tuple[DataFrame, DataFrame]:
    """Return the baseline and adoption scenario fuel use for every accepted file."""
    studies = filter_accepted(validation.statuses).select(
        F.col("workbook_id").alias("study_id")
    )
    tables = {
        **build_model_tables(validation.accepted_catalog(), assumptions.years),
        "adoption_plans": build_uniform_plans(studies, assumptions),
    }
    scenario = scenario_consumption(tables, assumptions)
    return with_file_id(fuel_consumption(tables, assumptions)), with_file_id(scenario)


def compute_yearly_results(
    statuses: DataFrame,
    baseline: DataFrame,
    scenario: DataFrame,
    assumptions: Assumptions,
) -> DataFrame:
    """Sum `emissions` and `scenario_mmbtu` by file and year; a rejected file gets one null row."""
    files = statuses.select("file_id", "status")
    union_inputs = [
        explode_by_year(filter_accepted(files), assumptions.years),
        with_emissions(baseline, assumptions).select("file_id", "year", "emissions"),
        scenario.select(
            "file_id", "year", F.col("consumption_mmbtu").alias("scenario_mmbtu")
        ),
    ]
    # A scenario row is NaN only if it summed +inf and -inf, so the NaN must propagate.
    scenario_fuel = zero_if_null(F.sum("scenario_mmbtu"))
    results = (
        union_all(union_inputs)
        .groupBy("file_id", F.lit(OK).alias("status"), "year")
        .agg(
            total("emissions").alias("emissions"), scenario_fuel.alias("scenario_mmbtu")
        )
    )
    return union_all([results, filter_rejected(files)])
