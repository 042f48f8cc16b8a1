"""Jobs that merge planners' edits into the stored stock and incrementally refresh its baseline.

Each batch is one commit. It upserts the changed cells and results and records the applied revision
ids, so a restart processes exactly the pending revisions. The stored tables are bucketed by study,
and a batch reads and writes only the buckets that its edits affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.errors import InputError
from hearthcast.operators import revisions as edits
from hearthcast.operators.baseline import fuel_use_per_unit, inventory_of_cells
from hearthcast.operators.joins import shuffle_join, split_by_bloom_filter
from hearthcast.operators.keys import CELL_KEY, ZONE_KEY
from hearthcast.operators.reports import summed_measures
from hearthcast.plans.batches import DEFAULT_BATCHES, iter_arrival_batches
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import Commit, TableStore
from hearthcast.sources.tables import Tables

_STUDY_YEAR_KEY = ["study_id", "year"]


def merge_revisions(
    tables: Tables, store: TableStore, n_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Merge new `stock_revisions` into `stock_cells`, and return the cells that are not deleted.

    The first run initializes it from `stock`. Revisions with an invalid year go to `quarantine`.
    """
    if "baseline_totals" in store:
        raise InputError(
            "This store holds baseline results, which need refresh_baseline"
        )
    if "stock_cells" not in store:
        with store.commit() as commit:
            _initialize_cells(commit, tables["stock"])
    with ScratchSpace(store.spark) as scratch:
        for batch in iter_arrival_batches(
            _stage_new_revisions(tables, store, scratch), n_batches
        ):
            with store.commit() as commit:
                _merge_batch(commit, batch, scratch)
    return edits.filter_active_cells(store.read("stock_cells"))


def refresh_baseline(
    tables: Tables,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge revisions like `merge_revisions`, and return `baseline_totals` by study, year and fuel.

    The first run stores the results for the current stock, and the `fuel_rates` table that later
    runs reuse; if inputs other than stock change, start a new store. Each batch recomputes
    `zone_results` only for its changed cells. Totals for the affected studies and years are then
    re-aggregated rather than adjusted by deltas, to avoid accumulating rounding error.
    """
    store.pin(assumptions)
    if "baseline_totals" not in store:
        with store.commit() as commit:
            if "stock_cells" not in store:
                _initialize_cells(commit, tables["stock"])
            _initialize_results(commit, tables, assumptions)
    with ScratchSpace(store.spark) as scratch:
        for batch in iter_arrival_batches(
            _stage_new_revisions(tables, store, scratch), n_batches
        ):
            with store.commit() as commit:
                _refresh_results(
                    commit, _merge_batch(commit, batch, scratch), assumptions
                )
    return store.read("baseline_totals")


def _stage_new_revisions(
    tables: Tables, store: TableStore, scratch: ScratchSpace
) -> DataFrame:
    """Return the pending revisions as a materialized table, so each batch is a simple filter."""
    if "applied_revisions" not in store:
        return tables["stock_revisions"]
    pending = store.not_yet_in(
        "applied_revisions", tables["stock_revisions"], "revision_id"
    )
    return scratch.keep(pending)


def _initialize_cells(commit: Commit, stock: DataFrame) -> None:
    commit.replace(
        "stock_cells", edits.build_initial_cells(stock), bucketed_by="study_id"
    )


def _initialize_results(
    commit: Commit, tables: Tables, assumptions: Assumptions
) -> None:
    commit.replace(
        "fuel_rates", fuel_use_per_unit(tables, assumptions), bucketed_by="study_id"
    )
    cells = commit.read("stock_cells").filter(
        edits.affects_baseline(assumptions, "year")
    )
    results = inventory_of_cells(
        edits.filter_active_cells(cells), commit.read("fuel_rates"), assumptions
    )
    commit.replace("zone_results", results, bucketed_by="study_id")
    commit.replace(
        "baseline_totals",
        _aggregate_totals(commit.read("zone_results")),
        bucketed_by="study_id",
    )


def _merge_batch(commit: Commit, batch: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Upsert a batch into `stock_cells`, and return the changed cells."""
    commit.append("quarantine", batch.filter(edits.has_invalid_year()).distinct())
    commit.append("applied_revisions", batch.select("revision_id").distinct())
    changes = scratch.keep(
        edits.get_effective_edits(batch, commit.read("stock_cells", near=batch))
    )
    commit.upsert("stock_cells", changes, CELL_KEY)
    return changes


def _refresh_results(
    commit: Commit, changes: DataFrame, assumptions: Assumptions
) -> None:
    cells = changes.filter(edits.affects_baseline(assumptions, "year"))
    rates, _ = split_by_bloom_filter(
        commit.read("fuel_rates", near=cells), cells, ZONE_KEY
    )
    results = inventory_of_cells(edits.filter_active_cells(cells), rates, assumptions)
    commit.upsert("zone_results", results, [*ZONE_KEY, "year"], replacing=cells)

    affected_keys = cells.select(*_STUDY_YEAR_KEY).distinct()
    zone_results, _ = split_by_bloom_filter(
        commit.written("zone_results"), cells, _STUDY_YEAR_KEY
    )
    # Aggregate before the exact key join, so only totals are shuffled rather than zone rows.
    totals = shuffle_join(
        _aggregate_totals(zone_results), affected_keys, _STUDY_YEAR_KEY
    )
    commit.upsert("baseline_totals", totals, _STUDY_YEAR_KEY, replacing=affected_keys)


def _aggregate_totals(zone_results: DataFrame) -> DataFrame:
    return zone_results.groupBy(*_STUDY_YEAR_KEY, "fuel_type").agg(*summed_measures())
