"""Recursive file listing, distributed across executors and returned as a DataFrame.

Spark's built-in file sources hold every path on the driver, and skip files that are empty or
whose name starts with an underscore or a dot. Ingestion must report those files too.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hearthcast.operators.joins import union_all
from hearthcast.sources.files import HadoopFileSystem
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.task_files import TaskFileSystems

_ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Traverse `folder` breadth-first and return each file's `path`, `modified_at` and `size`."""

    def list_folder_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_systems = TaskFileSystems()
        for batch in batches:
            entries = itertools.chain.from_iterable(
                map(file_systems.entries, batch["path"].to_pylist())
            )
            for chunk in itertools.batched(entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))

    root = F.lit(HadoopFileSystem(spark, folder).existing_folder(folder))
    folders_df = spark.range(1, numPartitions=1).select(root.alias("path"))
    level_dfs = []
    while True:
        level_dfs.append(
            checkpoint(
                folders_df.mapInArrow(list_folder_entries, from_arrow_type(_ENTRY_TYPE))
            )
        )
        folders_df = level_dfs[-1].where("is_folder").select("path")
        if folders_df.isEmpty():
            return union_all(level_dfs).where("NOT is_folder").drop("is_folder")
        folders_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
