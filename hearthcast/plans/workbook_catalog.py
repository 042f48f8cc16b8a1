"""Jobs that ingest workbook files into stored tables and update them as new versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.operators import versions
from hearthcast.operators.findings import OK
from hearthcast.operators.joins import null_safe_join, union_all
from hearthcast.operators.sheets import explode_cells_with_headers
from hearthcast.plans.batches import DEFAULT_BATCHES, iter_arrival_batches
from hearthcast.plans.screening import (
    ValidationResult,
    with_file_id,
    validate_files,
    find_new_files,
)
from hearthcast.plans.stored_catalog import stored_summary, build_storage_tables
from hearthcast.sources.scratch import ScratchSpace
from hearthcast.sources.store import TableStore
from hearthcast.sources.workbooks import DecodedFiles, decode_workbooks


def scan_workbooks(files: DataFrame, store: TableStore) -> DataFrame:
    """Return the cells of all sheets with their headers, and publish the `unreadable` files."""
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        decoded = DecodedFiles(scratch.keep(decode_workbooks(files)))
        commit.replace("sheet_rows", decoded.sheet_rows)
        commit.replace("unreadable", decoded.files.filter(F.col("error").isNotNull()))
    return with_file_id(explode_cells_with_headers(store.read("sheet_rows")))


def ingest_workbooks(
    files: DataFrame, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Append every new, accepted file to the storage tables, and return the `stored_summary`.

    All new files are recorded in `files`, and the findings of rejected ones in `quarantine`, in
    the same commit, so reruns are idempotent.
    """
    store.pin(assumptions)
    with ScratchSpace(store.spark) as scratch:
        new_files = find_new_files(files, store, scratch)
        if new_files is not None:
            _append_catalog(validate_files(new_files, scratch, assumptions), store)
    return stored_summary(store)


def _append_catalog(validation: ValidationResult, store: TableStore) -> None:
    with store.commit() as commit:
        commit.append("files", with_file_id(validation.statuses))
        commit.append("quarantine", with_file_id(validation.findings))
        for name, df in build_storage_tables(validation.accepted_catalog()).items():
            commit.append(name, df)


def update_catalog(
    uploads: DataFrame,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    n_batches: int = DEFAULT_BATCHES,
) -> None:
    """Upsert the latest accepted version of each `file_path` into the storage tables.

    New uploads are validated together and then merged in arrival order. Each batch is one commit
    that atomically replaces all tables of its workbooks. `files` records every upload with its
    `state`: current, superseded or rejected. Reruns skip files that are already recorded.
    """
    store.pin(assumptions)
    with ScratchSpace(store.spark) as scratch:
        new_uploads = find_new_files(uploads, store, scratch)
        if new_uploads is None:
            return
        validation = validate_files(new_uploads, scratch, assumptions)
        statuses = with_file_id(validation.statuses)
        for batch in iter_arrival_batches(statuses, n_batches):
            _merge_uploads(batch, validation, store, scratch)
        if "files" not in store:
            # Create empty tables so that reads succeed even when there are no uploads.
            _merge_uploads(statuses, validation, store, scratch)


def _merge_uploads(
    batch: DataFrame,
    validation: ValidationResult,
    store: TableStore,
    scratch: ScratchSpace,
) -> None:
    candidates = batch
    if "files" in store:
        existing = (
            store.read("files", near=batch)
            .filter(F.col("state") == "current")
            .drop("state")
        )
        paths = batch.select("file_path").distinct()
        candidates = union_all(
            [batch, null_safe_join(existing, paths, ["file_path"], "left_semi")]
        )
    latest = versions.get_current_versions(candidates).withColumnRenamed(
        "file_id", "winner"
    )
    state = (
        F.when(F.col("status") != OK, "rejected")
        .when(F.col("file_id") == F.col("winner"), "current")
        .otherwise("superseded")
    )
    file_states = null_safe_join(candidates, latest, ["file_path"], "left").withColumn(
        "state", state
    )
    file_states = scratch.keep(file_states.drop("winner"))
    batch_file_ids = batch.select("file_id")
    with store.commit() as commit:
        commit.upsert("files", file_states, ["file_path", "file_id"])
        findings = with_file_id(validation.findings)
        commit.append(
            "quarantine",
            null_safe_join(findings, batch_file_ids, ["file_id"], "left_semi"),
        )
        current = file_states.filter(F.col("state") == "current")
        newly_current = null_safe_join(
            current, batch_file_ids, ["file_id"], "left_semi"
        )
        promoted = scratch.keep(newly_current.select("file_id", "file_path"))
        for name, df in build_storage_tables(validation.catalog).items():
            updates = null_safe_join(df, promoted, ["file_id"])
            commit.upsert(name, updates, ["file_path"], replacing=promoted)


def diff_versions(
    uploads: DataFrame, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Publish and return the `version_differences` between successive accepted uploads."""
    with ScratchSpace(store.spark) as scratch, store.commit() as commit:
        validation = validate_files(uploads, scratch, assumptions)
        differences = versions.compute_version_differences(
            versions.get_baseline_inputs(validation.catalog, assumptions),
            versions.pair_successive_versions(with_file_id(validation.statuses)),
            assumptions,
        )
        commit.replace("version_differences", differences)
    return store.read("version_differences")
