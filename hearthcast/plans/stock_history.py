"""Jobs that store the full stock history and reproduce point-in-time baselines from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.operators import history
from hearthcast.operators.revisions import has_invalid_year
from hearthcast.sources.store import TableStore
from hearthcast.sources.tables import Tables


def record_history(
    tables: Tables, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Publish the `stock_history`, and return the `revision_effects`.

    Revisions with an invalid year go to `quarantine`. A late-arriving revision changes the totals
    of all subsequent revisions in its study, so each run overwrites the previous results.
    """
    revisions = tables["stock_revisions"]
    with store.commit() as commit:
        commit.replace("quarantine", revisions.filter(has_invalid_year()).distinct())
        versions = history.build_stock_versions(tables["stock"], revisions)
        versions = history.with_version_emissions(versions, tables, assumptions)
        commit.replace("stock_history", versions)
        effects = history.revision_effects(commit.written("stock_history"))
        commit.replace("revision_effects", effects)
    return store.read("revision_effects")


def reproduce_baseline(
    history_store: TableStore, store: TableStore, as_of: datetime
) -> DataFrame:
    """Publish and return `past_emissions` at `as_of`, from a store written by `record_history`."""
    emissions = history.compute_emissions_as_of(
        history_store.read("stock_history"), as_of
    )
    with store.commit() as commit:
        commit.replace("past_emissions", emissions)
    return store.read("past_emissions")
