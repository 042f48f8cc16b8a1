"""Streaming jobs for stock edits. Each returns a writer to start or pass to `run_available_now`.

Late edits are never dropped. State is one small row per cell or day, plus one ID per revision where
deduplication is needed; `session.SETTINGS` keeps it on disk. IDs are retained indefinitely unless
`forget_after` (e.g. '30 days') sets the maximum delay between a first delivery and a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import total
from hearthcast.operators import revisions as edits
from hearthcast.operators.baseline import fuel_use_per_unit, inventory_of_cells
from hearthcast.operators.joins import union_all
from hearthcast.operators.keys import CELL_KEY, ZONE_KEY
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import Commit, TableStore
from hearthcast.sources.tables import Tables
from hearthcast.streaming.delivery import commit_each_batch


def track_latest_stock(
    revisions: DataFrame, store: TableStore, *, forget_after: str | None = None
) -> DataStreamWriter:
    """Maintain `latest_stock` with the latest edit and revision count for each edited cell."""

    def write_batch(batch_df: DataFrame, commit: Commit, scratch: ScratchSpace) -> None:
        commit.upsert(
            "latest_stock", scratch.keep(batch_df.drop("edited_at")), CELL_KEY
        )

    deduped_df = _deduplicate_revisions(revisions.drop("edit_note"), forget_after)
    return commit_each_batch(edits.get_latest_edits(deduped_df), store, write_batch)


def track_daily_activity(
    revisions: DataFrame,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    *,
    forget_after: str | None = None,
) -> DataStreamWriter:
    """Maintain `daily_activity` with edits per study and day. Late edits update their event date."""
    store.pin(assumptions)

    def write_batch(batch_df: DataFrame, commit: Commit, scratch: ScratchSpace) -> None:
        commit.upsert(
            "daily_activity", scratch.keep(batch_df), ["study_id", "edit_day"]
        )

    deduped_df = _deduplicate_revisions(revisions.drop("edit_note"), forget_after)
    activity_df = edits.daily_activity(deduped_df, assumptions)
    return commit_each_batch(activity_df, store, write_batch)


def track_zone_emissions(
    revisions: DataFrame,
    tables: Tables,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
) -> DataStreamWriter:
    """Maintain `zone_emissions` for each zone and year whose household count has been edited.

    `fuel_rates` is precomputed from the static tables once at startup. Each micro-batch reads only
    the buckets containing its studies.
    """
    store.pin(assumptions)
    with store.commit() as commit:
        commit.replace(
            "fuel_rates", fuel_use_per_unit(tables, assumptions), bucketed_by="study_id"
        )
    key_cols = [*ZONE_KEY, "year"]

    def write_batch(batch_df: DataFrame, commit: Commit, scratch: ScratchSpace) -> None:
        updates_df = scratch.keep(batch_df)
        active_df = edits.filter_active_cells(updates_df)
        rates_df = store.read("fuel_rates", near=updates_df)
        emissions_df = (
            union_all([active_df, inventory_of_cells(active_df, rates_df, assumptions)])
            .groupBy(*key_cols)
            .agg(
                F.max("revision_id").alias("revision_id"),
                F.max("stock_value").alias("households"),
                total("emissions").alias("emissions"),
            )
        )
        commit.upsert("zone_emissions", emissions_df, key_cols, replacing=updates_df)

    latest_edits_df = edits.get_latest_edits(
        revisions.filter(edits.affects_baseline(assumptions))
    )
    return commit_each_batch(latest_edits_df.drop("n_revisions"), store, write_batch)


def validate_revision_stream(
    revisions: DataFrame,
    stock: DataFrame,
    store: TableStore,
    *,
    forget_after: str | None = None,
) -> DataStreamWriter:
    """Append deduplicated revisions to `alerts` if they fail validation, else `passed_revisions`.

    Each micro-batch reads only the `stock_on_file` buckets containing its studies.
    """
    with store.commit() as commit:
        commit.replace(
            "stock_on_file", edits.stock_on_file(stock), bucketed_by="study_id"
        )

    def write_batch(batch_df: DataFrame, commit: Commit, scratch: ScratchSpace) -> None:
        # Materialize the batch first, since joins in a stateful stream get no skew handling.
        revisions_df = scratch.keep(batch_df)
        validated_df = edits.validate_revisions(
            revisions_df, store.read("stock_on_file", near=revisions_df)
        )
        has_problem = F.col("problem").isNotNull()
        commit.route(
            validated_df, has_problem, into="alerts", otherwise="passed_revisions"
        )

    return commit_each_batch(
        _deduplicate_revisions(revisions, forget_after), store, write_batch
    )


def _deduplicate_revisions(revisions: DataFrame, forget_after: str | None) -> DataFrame:
    if forget_after is None:
        return revisions.dropDuplicates(["revision_id"])
    # Watermark on processing time so that no revision is dropped as late data.
    return (
        revisions.withColumn("seen_at", F.current_timestamp())
        .withWatermark("seen_at", forget_after)
        .dropDuplicatesWithinWatermark(["revision_id"])
        .drop("seen_at")
    )
