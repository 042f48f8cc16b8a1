"""Streaming ingestion that validates workbooks and computes their results on arrival."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.functions.numeric import total
from hearthcast.operators.findings import filter_accepted
from hearthcast.operators.joins import null_safe_join
from hearthcast.operators.versions import summarize_workbooks
from hearthcast.plans.screening import with_file_id, validate_files
from hearthcast.plans.workbook_run import (
    compute_workbook_consumption,
    compute_yearly_results,
)
from hearthcast.sources.scratch import ScratchSpace, make_temp_path
from hearthcast.sources.store import Commit, TableStore
from hearthcast.sources.tables import ensure_min_partitions
from hearthcast.sources.workbooks import read_workbook_folder
from hearthcast.streaming.delivery import commit_each_batch

_FILE_KEYS = ["file_path", "file_id"]


def ingest_workbooks(
    uploads: DataFrame, store: TableStore, assumptions: Assumptions = DEFAULTS
) -> DataStreamWriter:
    """Upsert the horizon totals of each `file_path`'s latest accepted version into `workbooks`.

    Every upload is recorded in `files`, and rejected uploads are also written to `quarantine`. Each
    path's row is recomputed from all of its recorded files, so a late-arriving older version changes
    only the counts. `files` and `workbooks` are partitioned by a hash of the path, so a batch reads
    only the buckets containing its workbooks. The streaming query itself is stateless.
    """
    store.pin(assumptions)

    def write_batch(batch: DataFrame, commit: Commit, scratch: ScratchSpace) -> None:
        deduped = ensure_min_partitions(batch, "file_id").dropDuplicates(["file_id"])
        _ingest_batch(
            store.not_yet_in("files", deduped, *_FILE_KEYS),
            commit,
            scratch,
            assumptions,
        )

    return commit_each_batch(uploads, store, write_batch)


def watch_workbook_folder(
    folder: str,
    store: TableStore,
    assumptions: Assumptions = DEFAULTS,
    *,
    files_per_batch: int = 1000,
    id_pattern: str | None = None,
    by_name: bool = False,
    interval: str = "30 seconds",
) -> DataStreamWriter:
    """Poll a folder recursively and ingest new or overwritten files as `ingest_workbooks` does.

    Each path identifies one workbook. With `by_name`, files with the same name in different
    subfolders are treated as versions of one workbook instead.

    Spark's file stream source skips empty, hidden and overwritten files, so each trigger lists
    the folder on the executors and opens only the files that the store has not recorded.
    """
    store.pin(assumptions)

    def poll_folder(_tick: DataFrame, _batch_id: int) -> None:
        files = read_workbook_folder(store.spark, folder, id_pattern)
        if by_name:
            files = files.withColumn(
                "file_path", F.substring_index("file_path", "/", -1)
            )
        with ScratchSpace(store.spark) as listing_scratch:
            unseen = store.not_yet_in("files", files, "file_id")
            new_files = listing_scratch.keep(
                unseen.withColumn("received_at", F.current_timestamp())
            )
            n_batches = math.ceil(new_files.count() / files_per_batch)
            for batch_index in range(n_batches):
                batch = new_files.filter(
                    F.pmod(F.xxhash64("file_id"), F.lit(n_batches)) == batch_index
                )
                with ScratchSpace(store.spark) as scratch, store.commit() as commit:
                    _ingest_batch(batch, commit, scratch, assumptions)

    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return (
        ticks.writeStream.option(
            "checkpointLocation", make_temp_path(store.spark, "folder-ticks")
        )
        .trigger(processingTime=interval)
        .foreachBatch(poll_folder)
    )


def _ingest_batch(
    new_files: DataFrame,
    commit: Commit,
    scratch: ScratchSpace,
    assumptions: Assumptions,
) -> None:
    validated = validate_files(new_files, scratch, assumptions)
    commit.append("quarantine", with_file_id(validated.findings))

    files = with_file_id(validated.statuses)
    yearly = compute_yearly_results(
        files, *compute_workbook_consumption(validated, assumptions), assumptions
    )
    sum_exprs = (total(name).alias(name) for name in ("emissions", "scenario_mmbtu"))
    totals = filter_accepted(yearly).groupBy("file_id").agg(*sum_exprs)
    files_with_totals = null_safe_join(files, totals, ["file_id"], "left")
    commit.upsert("files", files_with_totals, _FILE_KEYS, replacing=files)

    paths = files.select("file_path").distinct()
    versions = null_safe_join(
        commit.written("files"), paths, ["file_path"], "left_semi"
    )
    commit.upsert(
        "workbooks", summarize_workbooks(versions), ["file_path"], replacing=paths
    )
