"""Weighted rendezvous hashing, which moves few keys when a shard is added, removed or resized."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.llm.frames import quoted_col, pack_columns, row_hash, unpack_columns

Shards = int | Mapping[int, float]
"""A count of equally weighted shards, numbered from 0, or a mapping from shard id to weight."""


def rendezvous_shard(key: Column, shards: Shards) -> Column:
    """Return the shard for a key. Shards receive keys in proportion to their weights.

    Each shard gets an exponentially distributed score from a hash of the key and shard id, with its
    weight as the rate, and the lowest score is selected. Scores are independent, so adding a shard
    or increasing its weight only moves keys to it. Keys are compared as strings; null is a valid key.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12)
        score = -F.log((hash_bits + 0.5) / 2.0**52) / weight
        return F.struct(score.alias("wait"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit([*map(float, weights.values())]), score_shard
    )
    return F.array_min(scores)["shard"]


def assign_shards(
    df: DataFrame, key_col: str, shards: Shards, runs: int = 16_384
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots follow a deterministic pseudorandom order. To avoid numbering a whole shard in one task,
    rows are hashed into about `runs` buckets in total. Each bucket is numbered independently and
    joined to a broadcast table of bucket start offsets.

    Rows with equal keys, including null, share a shard, and duplicate rows get consecutive slots.
    Columns other than `shard` and `slot` are unchanged. Empty input returns no rows.
    """
    sharded_df = pack_columns(
        df, shard=rendezvous_shard(quoted_col(key_col), shards), draw=row_hash(df)
    )
    buckets_per_shard = math.ceil(
        runs / (shards if isinstance(shards, int) else len(shards))
    )
    sharded_df = sharded_df.withColumn("run", F.pmod("draw", F.lit(buckets_per_shard)))

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("run"))
    offsets_df = sharded_df.groupBy("shard", "run").count()
    offsets_df = offsets_df.select(
        "shard", "run", (running_total - F.col("count")).alias("start")
    )
    row_number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("draw"))
    numbered_df = sharded_df.withColumn("place", row_number).join(
        F.broadcast(offsets_df), ["shard", "run"], "left"
    )
    return unpack_columns(
        numbered_df, shard=F.col("shard"), slot=F.col("start") + F.col("place") - 1
    )


def write_shards(sharded_df: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Each file contains at most `file_rows` rows, with consecutive slots.
    """
    (
        sharded_df.repartition("shard", F.floor(F.col("slot") / file_rows))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", file_rows)
        .partitionBy("shard")
        .parquet(path)
    )
