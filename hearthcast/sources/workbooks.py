"""List workbook files as DataFrames and decode them on the executors.

A files DataFrame must have a unique `file_id` and either `file_bytes` or a `location` that tasks
can open. Any other columns are upload metadata.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthcast.errors import InputError
from hearthcast.sources import xlsx
from hearthcast.sources.listing import list_files
from hearthcast.sources.tables import read_table, ensure_min_partitions
from hearthcast.sources.task_files import StorageFailure, TaskFileSystems

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

BATCH_BYTES = 4 << 20
_FILE_BYTES_PER_TASK = 16 << 20
_ENTRY_TYPE = pa.struct(
    {
        "number": pa.int64(),
        "text": pa.string(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "shared": pa.list_(pa.struct({"index": pa.int32(), "string_no": pa.int64()})),
    }
)


def read_workbook_folder(
    spark: SparkSession, folder: str, id_pattern: str | None = None
) -> DataFrame:
    """List `*.xlsx` files recursively as `file_id`, `file_path`, `modified_at` and `location`.

    No files are opened. `file_id` is the number extracted from the path by the first capture group
    of the `id_pattern` regex. It falls back to a hash of the path and modification time, in which
    case a re-saved file is treated as a new file.
    """
    files_df = list_files(spark, folder).where(F.lower("path").endswith(".xlsx"))
    file_id = F.xxhash64("path", F.date_trunc("millisecond", "modified_at"))
    if id_pattern:
        extracted_id = F.regexp_extract("path", id_pattern, 1).try_cast("long")
        ids_df = files_df.select(extracted_id.alias("file_id")).dropna()
        if (
            duplicate := ids_df.groupBy("file_id")
            .count()
            .where(F.col("count") > 1)
            .first()
        ):
            raise InputError(
                f"{duplicate['count']} files in {folder} have the id {duplicate.file_id}"
            )
        file_id = F.coalesce(extracted_id, file_id)
    return files_df.select(
        file_id.alias("file_id"),
        F.col("path").alias("file_path"),
        "modified_at",
        F.struct("path", "size").alias("location"),
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `workbook_files` table with enough partitions for parallel decoding."""
    return ensure_min_partitions(read_table(spark, folder, "workbook_files"), "file_id")


@dataclass(frozen=True)
class DecodedFiles:
    """The output of `decode_workbooks`. Materialize it first, since it is read several times."""

    entries: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file with its upload metadata (no bytes), and `error` if it is unreadable."""
        return self.entries.where(F.col("number").isNull()).select("upload.*", "error")

    @property
    def sheet_rows(self) -> DataFrame:
        """The rows of all readable files, in the `sheet_rows` schema.

        Shared strings are resolved by joining on `file_id` and `string_no`, which distributes a
        workbook's strings across all tasks. Files with any decoding error are excluded entirely.
        """
        failed_files_df = self.entries.where(F.col("error").isNotNull()).select(
            "file_id"
        )
        rows_df = self.entries.where(F.col("sheet_name").isNotNull())
        shared_strings_df = self.entries.where(F.col("text").isNotNull()).select(
            "file_id", F.col("number").alias("string_no"), "text"
        )
        resolved_strings_df = (
            rows_df.select("file_id", "number", F.inline("shared"))
            .join(shared_strings_df, ["file_id", "string_no"])
            .groupBy("file_id", "number")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("index", "text"))).alias(
                    "texts"
                )
            )
        )
        cells = F.transform(
            "cells", lambda cell, index: F.coalesce(cell, F.col("texts")[index])
        )
        return (
            rows_df.join(resolved_strings_df, ["file_id", "number"], "left")
            .join(failed_files_df, "file_id", "left_anti")
            .withColumns({"workbook_id": F.col("file_id"), "cells": cells})
            .select("workbook_id", "sheet_name", "row_no", "cells")
        )


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode each file into one row per `xlsx.Entry`, plus one file metadata row.

    Each file is read once, in batches of bounded size. A corrupt file never fails the job: decoding
    of that file stops at the error, which is recorded in its metadata row.
    """
    has_location = "location" in files_df.columns
    source_col = F.col("location.path" if has_location else "file_bytes")
    upload_col = F.struct(*files_df.drop("location", "file_bytes").columns).alias(
        "upload"
    )
    input_df = (
        _repartition_by_file_size(files_df) if has_location else files_df
    ).select("file_id", upload_col, source_col)
    schema = from_arrow_schema(pa.schema([("file_id", pa.int64()), *_ENTRY_TYPE]))
    schema.add("upload", input_df.schema["upload"].dataType).add("error", "string")

    def decode_file(
        file_id: pa.Scalar, file: BinaryIO, upload_type: pa.DataType
    ) -> Iterator:
        for entries in xlsx.batch_entries(xlsx.read_entries(file), BATCH_BYTES):
            columns = pa.array(entries, _ENTRY_TYPE).flatten()
            nulls = [
                pa.nulls(len(entries), dtype) for dtype in (upload_type, pa.string())
            ]
            yield pa.record_batch(
                [pa.repeat(file_id, len(entries)), *columns, *nulls], schema.names
            )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = TaskFileSystems().open if has_location else io.BytesIO
        for batch in batches:
            file_ids, uploads, sources = batch.columns
            errors = []
            for file_id, source in zip(file_ids, sources):
                try:
                    with open_file(source.as_py()) as file:
                        yield from decode_file(file_id, file, uploads.type)
                except (MemoryError, StorageFailure):
                    raise
                except Exception as error:
                    errors.append(f"{type(error).__name__}: {error}")
                else:
                    errors.append(None)
            nulls = [pa.nulls(len(file_ids), field.type) for field in _ENTRY_TYPE]
            metadata_cols = [file_ids, *nulls, uploads, pa.array(errors, pa.string())]
            yield pa.record_batch(metadata_cols, schema.names)

    return input_df.mapInArrow(decode_partition, schema)


def _repartition_by_file_size(files_df: DataFrame) -> DataFrame:
    """Repartition by total file size, since Spark would size tasks from the listing alone."""
    total_bytes = files_df.agg(F.sum("location.size")).first()[0] or 0
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(parallelism, math.ceil(total_bytes / _FILE_BYTES_PER_TASK)), "file_id"
    )
