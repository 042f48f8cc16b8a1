"""Tiled pairwise comparison of two row sets per cell, with task memory independent of cell size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthcast.sources.scratch import prepare_lookup_table


def compare_in_tiles(
    stored_df: DataFrame,
    probe_df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], list],
    result: pa.Schema,
    tile: tuple[int, int],
) -> DataFrame:
    """Run `compare_within_cells` on stored and probe rows given as separate DataFrames."""
    stored_df = stored_df.withColumns(
        {"is_stored": F.lit(True), "is_probe": F.lit(False)}
    )
    probe_df = probe_df.withColumns(
        {"is_stored": F.lit(False), "is_probe": F.lit(True)}
    )
    combined_df = stored_df.unionByName(probe_df, allowMissingColumns=True)
    return compare_within_cells(combined_df, compare, result, tile)


def compare_within_cells(
    rows: DataFrame,
    compare: Callable[[pa.Table, pa.Table], list],
    result: pa.Schema,
    tile: tuple[int, int],
) -> DataFrame:
    """Call `compare(stored, probes)` per tile, covering each pair within a `cell` exactly once.

    `rows` must have the columns `cell`, `id`, `is_stored` and `is_probe`; `compare` returns columns
    matching the `result` schema. If a side of a cell exceeds its row limit in `tile`, it is
    hash-partitioned by `id` into slices, and every stored slice is paired with every probe slice.
    A row on both sides of a tile is shuffled to it only once. Only rows are replicated: pairs are
    never materialized outside `compare`.
    """
    stored_limit, probe_limit = tile
    is_stored = F.col("is_stored")
    is_probe = F.col("is_probe")
    oversized_cells_df = prepare_lookup_table(
        rows.groupBy("cell")
        .agg(
            F.ceil(F.count_if(is_stored) / stored_limit).alias("stored_slices"),
            F.ceil(F.count_if(is_probe) / probe_limit).alias("probe_slices"),
        )
        .where("stored_slices > 1 OR probe_slices > 1")
    )
    n_stored_slices, n_probe_slices = (
        F.greatest(name, F.lit(1)) for name in ("stored_slices", "probe_slices")
    )
    stored_slice, probe_slice = (
        F.pmod(F.xxhash64("id"), n) for n in (n_stored_slices, n_probe_slices)
    )
    first_tile = stored_slice * n_probe_slices
    last_tile = (stored_slice + 1) * n_probe_slices - 1
    stored_tiles = F.sequence(first_tile, last_tile)
    probe_tiles = F.sequence(
        probe_slice, n_stored_slices * n_probe_slices - 1, n_probe_slices
    )
    combined_tiles = F.array_union(stored_tiles, probe_tiles)
    tile_ids = (
        F.when(~is_stored, probe_tiles)
        .when(~is_probe, stored_tiles)
        .otherwise(combined_tiles)
    )
    side_flags = {
        "is_stored": is_stored & F.col("tile").between(first_tile, last_tile),
        "is_probe": is_probe & (F.col("tile") % n_probe_slices == probe_slice),
    }

    def compare_tile(table: pa.Table) -> pa.Table:
        sides = table.filter(table["is_stored"]), table.filter(table["is_probe"])
        if not all(side.num_rows for side in sides):
            return result.empty_table()
        return pa.table(compare(*sides), schema=result)

    return (
        rows.join(oversized_cells_df, "cell", "left")
        .withColumn("tile", F.explode(tile_ids))
        .withColumns(side_flags)
        .select(*rows.columns, "tile")
        .groupBy("cell", "tile")
        .applyInArrow(compare_tile, from_arrow_schema(result))
    )
