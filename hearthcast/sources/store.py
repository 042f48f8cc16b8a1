"""Atomic commits across multiple Parquet tables, so readers never see a partial run.

A run writes to a new directory under `data/`, then publishes a small manifest under `commits/`
listing each table's directories. Readers use the latest commit. Committed files are never modified
or deleted, and a store supports only one writer at a time.

Upserted tables are partitioned by `bucket`, a hash of one column. Upserts are copy-on-write: each
affected partition is rewritten with its existing rows, minus the replaced keys, plus the new rows.
In large partitions, only rows that may be replaced are shuffled; the rest are copied directly.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthcast.assumptions import Assumptions
from hearthcast.errors import CommitConflict, InputError
from hearthcast.operators.joins import (
    null_safe_join,
    shuffle_join,
    split_by_bloom_filter,
)
from hearthcast.sources.files import HadoopFileSystem, ManagedFolder, escape_glob
from hearthcast.sources.scratch import make_temp_path

DEFAULT_BUCKETS = 16

_CONCURRENT_WRITES = 6
# Long-format tables compress so well that files need a row limit to keep task sizes reasonable.
_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class _TableLocation:
    """A table's schema and data directories. Bucketed tables have one `folders` entry per bucket."""

    schema: dict
    folders: list[str]
    bucketed_by: str | None = None

    @property
    def is_in_pieces(self) -> bool:
        return len(set(self.folders)) > 1

    def bucket(self) -> Column:
        bucket_key = F.col(self.bucketed_by).cast("string")
        return F.pmod(F.xxhash64(bucket_key), F.lit(len(self.folders))).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in rows.select(self.bucket()).distinct().collect()
        }

    def write(
        self, rows: DataFrame, path: str, copied: DataFrame | None = None
    ) -> None:
        """Write `rows`, plus any rows `copied` from existing buckets, which skip the shuffle."""
        if not self.bucketed_by:
            rows.write.parquet(path)
            return
        rows = rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        if copied is not None:
            rows = rows.unionByName(copied.withColumn("bucket", self.bucket()))
        writer = rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.parquet(path, partitionBy="bucket", compression="zstd")


class TableStore:
    """A versioned collection of tables under one root directory.

    A partitioned table's bucket count is fixed at its first write. Bucket size determines how much
    a small upsert rewrites, so set `buckets` to give a few gigabytes each in the largest table.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        if buckets < 1:
            raise InputError("A store needs at least one bucket")
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._files = HadoopFileSystem(spark, root)
        version = self._latest_version()
        manifest = (
            json.loads(self._files.read_text(self._commit_path(version)))
            if version
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.last_batch: int = manifest.get("last_batch", -1)
        self._assumptions: dict | None = manifest.get("assumptions")
        self._tables = {
            name: _TableLocation(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._tables)

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table at the version this instance last committed, or loaded when opened.

        For a partitioned table, `near` prunes the scan to the buckets that its rows hash to.
        """
        return self._read(self._published(name), near)

    def location(self, name: str) -> str:
        """Return the path of an export, or of a table stored in a single directory."""
        table = self._published(name)
        if table.is_in_pieces:
            raise InputError(
                f"Table {name} lies in several folders; compact the store first"
            )
        return f"{self.root}/{table.folders[0]}"

    def not_yet_in(self, name: str, rows: DataFrame, *key_cols: str) -> DataFrame:
        """Anti-join `rows` against the named table to find unprocessed rows after a restart."""
        if name not in self:
            return rows
        pruning_df = rows if self._tables[name].bucketed_by in key_cols else None
        return null_safe_join(
            rows, self.read(name, pruning_df).select(*key_cols), key_cols, "left_anti"
        )

    def pin(self, assumptions: Assumptions) -> None:
        """Record an incremental job's assumptions, raising if they differ from the stored ones."""
        requested = asdict(assumptions)
        if self._assumptions not in (None, requested):
            changed = [
                name
                for name in requested
                if requested[name] != self._assumptions.get(name)
            ]
            raise InputError(
                f"{self.root} holds results for other values of {', '.join(changed)}"
            )
        self._assumptions = requested

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Commit all writes in the `with` block atomically. Nothing is published on failure."""
        folder = ManagedFolder(self.spark, f"{self.root}/data", prefix="written_by=")
        try:
            with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
                commit = Commit(self, folder.path.removeprefix(f"{self.root}/"), pool)
                yield commit
                tables = commit.finish()
        except Exception:
            folder.remove()
            raise
        self._publish(tables, self.last_batch if batch_id is None else batch_id)

    def compact(self) -> None:
        """Rewrite each table that spans multiple run directories into a single directory."""
        with self.commit() as commit:
            for name, table in self._tables.items():
                if table.is_in_pieces:
                    commit.replace(name, self._read(table), table.bucketed_by)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version to avoid a listing. Versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def _published(self, name: str) -> _TableLocation:
        if name not in self:
            raise InputError(f"No table {name} has been published to {self.root}")
        return self._tables[name]

    def _publish(self, tables: dict[str, _TableLocation], last_batch: int) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "last_batch": last_batch,
            "assumptions": self._assumptions,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        if not self._files.publish_text(
            self._commit_path(version), json.dumps(manifest)
        ):
            raise CommitConflict(
                f"Another run has published version {version} of {self.root}"
            )
        self.version, self.last_batch, self._tables = version, last_batch, tables

    def _read(self, table: _TableLocation, near: DataFrame | None = None) -> DataFrame:
        if not table.bucketed_by:
            reader = self.spark.read.schema(StructType.fromJson(table.schema))
            return reader.parquet(*self._paths(table), recursiveFileLookup=True)
        return self._read_buckets(
            table, None if near is None else table.buckets_of(near)
        )

    def _read_buckets(
        self, table: _TableLocation, buckets: set[int] | None
    ) -> DataFrame:
        """Read the latest version of each requested bucket in one scan, using partition pruning."""
        schema = StructType.fromJson(table.schema)
        partition_schema = StructType.fromDDL(
            "written_by string, written_as string, bucket int"
        )
        reader = self.spark.read.schema(StructType([*schema, *partition_schema]))
        df = reader.option("basePath", f"{self.root}/data").parquet(*self._paths(table))
        latest_folder = F.split(F.lit("\n".join(table.folders)), "\n")[F.col("bucket")]
        df = df.filter(latest_folder.contains(F.col("written_by")))
        if buckets is not None:
            df = df.filter(F.col("bucket").isin(buckets))
        return df.drop(*partition_schema.names)

    def _paths(self, table: _TableLocation) -> list[str]:
        return [
            escape_glob(f"{self.root}/{folder}")
            for folder in dict.fromkeys(table.folders)
        ]


def create_temp_store(spark: SparkSession, name: str) -> TableStore:
    """Create an empty store in the cluster's shared directory, for output needing no fixed path."""
    return TableStore(spark, make_temp_path(spark, name))


class Commit:
    """A commit's pending writes, at most one per table, run concurrently in background threads."""

    def __init__(
        self, store: TableStore, folder: str, pool: ThreadPoolExecutor
    ) -> None:
        self._store = store
        self._folder = folder
        self._pool = pool
        self._tables = dict(store._tables)
        self._writes: dict[str, Future] = {}

    def replace(
        self, name: str, rows: DataFrame, bucketed_by: str | None = None
    ) -> None:
        """Overwrite the table with `rows`, hash-partitioned on `bucketed_by` if given."""
        existing = self._tables.get(name)
        num_buckets = (
            len(existing.folders)
            if existing and existing.bucketed_by
            else self._store.buckets
        )
        folders = [self._folder_of(name)] * (num_buckets if bucketed_by else 1)
        self._tables[name] = _TableLocation(
            rows.schema.jsonValue(), folders, bucketed_by
        )
        self._start([name], rows, self._tables[name].write)

    def export(
        self, name: str, rows: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> None:
        """Overwrite an export in any file format by calling `write_fn` with `rows` and a new path."""
        self._tables[name] = _TableLocation(
            rows.schema.jsonValue(), [self._folder_of(name)]
        )
        self._start([name], rows, write_fn)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        self._add_folder(name, rows, self._folder_of(name))
        self._start([name], rows, self._tables[name].write)

    def route(
        self, rows: DataFrame, condition: Column, into: str, otherwise: str
    ) -> None:
        """Append each row to one of two tables based on `condition`, in a single pass."""
        routed_df = rows.withColumn(
            "destination", F.when(condition, into).otherwise(otherwise)
        )

        def write_partitioned(rows: DataFrame, path: str) -> None:
            rows.write.partitionBy("destination").parquet(path)
            for name in (into, otherwise):
                self._store._files.make_folder(f"{path}/destination={name}")

        for name in (into, otherwise):
            self._add_folder(name, rows, f"{self._folder_of(into)}/destination={name}")
        self._start([into, otherwise], routed_df, write_partitioned)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with matching keys. Buckets use `key_cols[0]`.

        To also delete keys, pass both the deleted keys and those of `rows` as `replacing`. The
        DataFrame that supplies the keys is read several times, so it should be materialized.
        """
        table = self._to_extend(name, rows)
        if table is None:
            self.replace(name, rows, bucketed_by=key_cols[0])
            return
        if table.bucketed_by != key_cols[0]:
            raise InputError(f"Table {name} is not partitioned by {key_cols[0]}")
        keys_df = (rows if replacing is None else replacing).select(*key_cols)
        affected_buckets = table.buckets_of(keys_df)
        existing_df = self._store._read_buckets(table, affected_buckets)
        write_fn = table.write
        # Small inputs are cheap to shuffle, and shuffling produces one file per bucket.
        if existing_df.count() <= _ROWS_PER_FILE:
            retained_df = null_safe_join(existing_df, keys_df, key_cols, "left_anti")
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df, keys_df, key_cols
            )
            retained_df = shuffle_join(candidates_df, keys_df, key_cols, "left_anti")
            write_fn = partial(write_fn, copied=unmatched_df)
        new_folder = self._folder_of(name)
        folders = [
            new_folder if i in affected_buckets else folder
            for i, folder in enumerate(table.folders)
        ]
        self._tables[name] = replace(table, folders=folders)
        # Rows outside the affected buckets would be written but never read.
        bucket_check = F.assert_true(
            table.bucket().isin(affected_buckets), "A row's key is not being replaced"
        )
        self._start(
            [name],
            retained_df.unionByName(rows.filter(bucket_check.isNull())),
            write_fn,
        )

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table like `TableStore.read`, including this commit's pending changes."""
        if name in self._writes:
            self._writes[name].result()
        return self._store._read(self._tables[name], near)

    def written(self, name: str) -> DataFrame:
        """Only the rows that this commit wrote to a table; after an upsert, whole buckets."""
        self._writes[name].result()
        table = self._tables[name]
        new_folders = [
            folder for folder in table.folders if folder.startswith(self._folder)
        ]
        return self._store._read(
            _TableLocation(table.schema, new_folders or [self._folder_of(name)])
        )

    def finish(self) -> dict[str, _TableLocation]:
        """Wait for all writes, raising the first failure."""
        for future in self._writes.values():
            future.result()
        return self._tables

    def _folder_of(self, name: str) -> str:
        return f"{self._folder}/written_as={name}"

    def _to_extend(self, name: str, rows: DataFrame) -> _TableLocation | None:
        """Return the target table if it exists, validating that its column names match `rows`."""
        table = self._tables.get(name)
        if table and set(StructType.fromJson(table.schema).names) != set(rows.columns):
            raise InputError(
                f"Table {name} has other columns; does another job own this store?"
            )
        return table

    def _add_folder(self, name: str, rows: DataFrame, folder: str) -> None:
        table = self._to_extend(name, rows) or _TableLocation(
            rows.schema.jsonValue(), []
        )
        if table.bucketed_by:
            raise ValueError(
                f"Table {name} is kept by upserts and cannot be appended to"
            )
        self._tables[name] = replace(table, folders=[*table.folders, folder])

    def _start(
        self,
        names: list[str],
        rows: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
    ) -> None:
        if any(name in self._writes for name in names):
            raise ValueError(f"This commit has already written to {' or '.join(names)}")
        task = inheritable_thread_target(self._store.spark)(write_fn)
        future = self._pool.submit(
            task, rows, f"{self._store.root}/{self._folder_of(names[0])}"
        )
        self._writes.update(dict.fromkeys(names, future))
