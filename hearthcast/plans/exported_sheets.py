"""Jobs that process workbooks provided as exported sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.operators.catalog import (
    find_incomplete_technology_sheets,
    build_model_tables,
    read_technology_sheets,
)
from hearthcast.operators.findings import raise_on_findings
from hearthcast.operators.uptake import Uptake, adoption_paths, read_lifetimes
from hearthcast.plans.screening import validate_sheets
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import TableStore


def run_workbook_validation(
    sheet_rows: DataFrame,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish `workbook_status` and `workbook_findings`, and return the statuses.

    In `strict` mode, any finding raises an `InputError` after publishing to stop downstream jobs.
    """
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        validation = validate_sheets(sheet_rows, scratch, assumptions)
        commit.replace("workbook_status", validation.statuses.drop("message"))
        commit.replace("workbook_findings", validation.findings)
    if strict:
        raise_on_findings(store.read("workbook_findings"), "workbook_id")
    return store.read("workbook_status")


def load_technologies(sheet_rows: DataFrame, store: TableStore) -> DataFrame:
    """Publish and return the typed `technologies`; `incomplete_sheets` lists the skipped sheets."""
    with store.commit() as commit:
        commit.replace("technologies", read_technology_sheets(sheet_rows))
        commit.replace(
            "incomplete_sheets", find_incomplete_technology_sheets(sheet_rows)
        )
    return store.read("technologies")


def forecast_uptake(
    sheet_rows: DataFrame,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    uptake: Uptake = Uptake(),
) -> DataFrame:
    """Publish and return the turnover-limited `adoption_paths` of all accepted workbooks."""
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        validation = validate_sheets(sheet_rows, scratch, assumptions)
        commit.replace("workbook_findings", validation.findings)
        catalog = validation.accepted_catalog()
        tables = build_model_tables(catalog, assumptions.years)
        paths = adoption_paths(tables, read_lifetimes(catalog), assumptions, uptake)
        commit.replace(
            "adoption_paths", paths.withColumnRenamed("study_id", "workbook_id")
        )
    return store.read("adoption_paths")
