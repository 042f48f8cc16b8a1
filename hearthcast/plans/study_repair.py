"""Job that cleans every study's baseline sheets, validating them before and after."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.operators.cleaning import (
    clean_sheets,
    repair_summary,
    compute_study_outcomes,
)
from hearthcast.operators.study_checks import (
    KEYED_TABLES,
    get_study_statuses,
    validate_studies,
)
from hearthcast.plans.forecasts import write_validation_results
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import Tables


def repair_studies(
    tables: Tables, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Publish the four cleaned sheets and their `repair_log`, and return the `repair_summary`.

    Studies that are still rejected are written to `study_findings` with the failed check. The
    inputs are not modified, and all results atomically replace those of any previous run.
    """
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        statuses = get_study_statuses(validate_studies(tables, assumptions))
        commit.replace(
            "unrepaired_outcomes", compute_study_outcomes(tables, statuses, assumptions)
        )

        cleaned = clean_sheets(tables, assumptions, scratch.keep)
        for name, df in cleaned.tables.items():
            commit.replace(name, df)
        commit.replace("repair_log", cleaned.log)

        repaired = ChainMap(
            {name: commit.written(name) for name in cleaned.tables}, tables
        )
        after = compute_study_outcomes(
            repaired,
            write_validation_results(commit, repaired, assumptions),
            assumptions,
        )
        before = commit.written("unrepaired_outcomes")
        repair_log = commit.written("repair_log")
        commit.replace("repair_summary", repair_summary(before, after, repair_log))
    return store.read("repair_summary")


def with_repairs(tables: Tables, store: TableStore) -> Tables:
    """Overlay the sheets cleaned by `repair_studies` on `tables`, as input for any other job."""
    return ChainMap({name: store.read(name) for name in KEYED_TABLES}, tables)
