"""Running aggregates over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.sources.scratch import checkpoint

RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; null for the first row.

    Each keyword argument names an output column and pairs `F.sum`, `F.min` or `F.max` with its
    input. `order_cols` should uniquely identify the rows within a group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned into
    blocks of similar size regardless of group boundaries. When a group spans blocks, each block is
    seeded with a row holding the group's aggregates from earlier blocks. The blocks are checkpointed
    because range boundaries are sampled, and both passes must see the same ones.
    """
    blocks = checkpoint(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    ).withColumns({name: value for name, (_, value) in aggregates.items()})

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregates.items()
        }

    seed_rows = (
        blocks.groupBy(*group_cols, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(group_cols, ["_block"]))
        .withColumn("_is_row", F.lit(False))
    )
    return (
        blocks.withColumn("_is_row", F.lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding([*group_cols, "_block"], ["_is_row", *order_cols])
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )
