"""Persist intermediate results to the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hearthcast.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hearthcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_temp_path(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, to avoid recomputing reused results."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for a join, adding a broadcast hint if it is small enough.

    The limits are `BROADCAST_ROWS` rows and `BROADCAST_BYTES` of variable-length data. Above
    either, both sides are shuffled and adaptive query execution splits the skewed partitions.
    """
    rows = checkpoint(rows)
    can_broadcast = (
        rows.count() <= BROADCAST_ROWS
        and _measure_variable_length_bytes(rows) <= BROADCAST_BYTES
    )
    return F.broadcast(rows) if can_broadcast else rows


def _measure_variable_length_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the variable-length columns, serialized as JSON."""
    variable_length_columns = [
        field.name for field in rows.schema if _has_variable_length(field.dataType)
    ]
    if not variable_length_columns:
        return 0
    return (
        rows.agg(
            F.sum(F.octet_length(F.to_json(F.struct(*variable_length_columns))))
        ).first()[0]
        or 0
    )


def _has_variable_length(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_has_variable_length(field.dataType) for field in kind)
    return isinstance(kind, (StringType, BinaryType, ArrayType, MapType))


class ScratchSpace:
    """Context manager for a job's temporary tables, which are deleted on exit.

    Unlike checkpoints they are Parquet, so later reads get column pruning and predicate pushdown.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, get_shared_folder(spark))
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)
