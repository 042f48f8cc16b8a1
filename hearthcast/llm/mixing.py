"""Temperature sampling: flatten the token distribution across sources and resample the corpus.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the original proportions, and an exponent of 0 weights all sources equally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.errors import InputError
from hearthcast.llm.frames import quoted_col, pack_columns, row_hash, unpack_columns
from hearthcast.operators.running import with_running_aggregates
from hearthcast.sources.scratch import checkpoint, prepare_lookup_table

_BISECTION_STEPS = 40
_TOLERANCE_FACTOR = 1 + 1e-12
_BLOCK_EPOCH_KEY = ["source", "block", "epoch"]


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for the data mix.

    `entropy` is the minimum entropy of the weights, as a fraction of the uniform entropy. No source
    is read more than `max_epochs` times. This cap takes precedence if the two conflict, so an
    entropy of 1 requests the most uniform mix the cap allows. `budget` is the maximum number of
    tokens to sample and defaults to the corpus size. If long documents leave a source under quota
    by more than the fraction `shortfall`, its other documents are repeated, up to `max_epochs`.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    budget: int | None = None
    shortfall: float = 0.01

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "Entropy lies in [0, 1]; epochs are positive and budgets not negative"
            )


def count_word_tokens(text: Column) -> Column:
    """Count the words in a text, plus one end-of-document token. Null text counts as one token."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def solve_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Solve for the sampling exponent, given `counts[i]` sources of `sizes[i]` tokens each.

    As the exponent decreases from 1 to 0, both the entropy and the smallest source's epoch count
    increase. Bisection finds where the entropy meets its target and where the epoch cap is reached.
    """
    total_tokens = float(sizes @ counts)
    budget = total_tokens if target.budget is None else target.budget

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy * _TOLERANCE_FACTOR >= target.entropy * math.log(counts.sum())

    def is_within_epoch_cap(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= target.max_epochs * _TOLERANCE_FACTOR

    if not is_within_epoch_cap(1.0):
        raise InputError(
            f"{target.max_epochs} epochs of {total_tokens:.0f} tokens are less than {budget}"
        )
    # Entropy is so flat near its maximum that bisection would stop short of uniform weights.
    entropy_exponent = (
        0.0
        if target.entropy == 1
        else _bisect_nearest_feasible(meets_entropy_target, 1.0, 0.0)
    )
    return max(
        entropy_exponent, _bisect_nearest_feasible(is_within_epoch_cap, 0.0, 1.0)
    )


def mix_sources(
    documents: DataFrame,
    token_count: Column,
    target: MixTarget = MixTarget(),
    *,
    block_rows: int = 64,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Sample the data mix, returning one row each time a document is sampled.

    Documents are hashed into blocks of about `block_rows` rows. Each epoch of a source uses a new
    permutation of its blocks and of the documents within them. The source is read in that order up
    to its share of the budget, skipping documents that no longer fit. A source therefore never
    stays under quota while an unread document would fit, and unless it has to make up a
    `shortfall`, its documents' sample counts differ by at most one. No step holds an entire source.

    Input columns are preserved, and these are added or replaced: `n_tokens`, `epoch` (0-based),
    `token_offset` (tokens previously sampled from the source), `exponent`, the source's target
    `weight`, and its actual `share` of all sampled tokens.

    Documents are never truncated, so one longer than its source's quota is never sampled. Each
    counts as at least one token, even if `token_count` is null. A null source is treated as a
    separate source. Duplicate rows and rows with a null id are treated as ordinary documents, and
    ties on id are broken by a row hash. Empty input returns no rows. Raises `InputError` if the
    budget exceeds `max_epochs` passes over the corpus.
    """
    tiebreaker = row_hash(documents)
    rows = pack_columns(
        documents,
        source=F.xxhash64(quoted_col(source_col)),
        draw=F.xxhash64(
            F.coalesce(quoted_col(id_col).cast("string"), tiebreaker.cast("string"))
        ),
        tie=tiebreaker,
        n_tokens=F.greatest(token_count.cast("long"), F.lit(1)),
    )
    doc_sizes = checkpoint(rows.drop("row"))
    block_counts = prepare_lookup_table(
        doc_sizes.groupBy("source").agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks")
        )
    )
    block_id = F.pmod(F.xxhash64("draw", F.lit(seed)), "n_blocks")
    rows = rows.join(block_counts, "source").withColumn("block", block_id)
    doc_sizes = doc_sizes.join(block_counts, "source").withColumn("block", block_id)
    block_aggs = F.sum("n_tokens").alias("size"), F.max("n_tokens").alias("longest")
    blocks = checkpoint(doc_sizes.groupBy("source", "block").agg(*block_aggs))
    quotas, exponent = _compute_quotas(blocks, target)
    block_epochs = checkpoint(_permute_blocks(blocks, quotas, seed))

    tail_docs = _with_end_offsets(
        doc_sizes, block_epochs.filter("start + size > quota"), seed
    )
    gap_fills = checkpoint(
        _fill_quota_gaps(checkpoint(tail_docs.filter("end > quota")), target)
    )
    offset_map = F.map_from_entries(F.collect_list(F.struct("end", "new_end"))).alias(
        "moves"
    )
    sampling_plan = (
        block_epochs.join(
            gap_fills.filter("is_drawn").groupBy(*_BLOCK_EPOCH_KEY).agg(offset_map),
            _BLOCK_EPOCH_KEY,
            "left",
        )
        .filter("start < quota OR moves IS NOT NULL")
        .join(_compute_token_shares(quotas, gap_fills), "source")
    )
    end_offset = F.when(F.col("end") <= F.col("quota"), F.col("end")).otherwise(
        F.expr("moves[end]")
    )
    return unpack_columns(
        _with_end_offsets(rows, sampling_plan, seed).filter(end_offset.isNotNull()),
        n_tokens=F.col("n_tokens"),
        epoch=F.col("epoch"),
        token_offset=end_offset - F.col("n_tokens"),
        weight=F.col("weight"),
        exponent=F.lit(exponent),
        share=F.col("share"),
    )


def _bisect_nearest_feasible(
    predicate: Callable[[float], bool], desired: float, feasible: float
) -> float:
    """Find the value nearest `desired` that satisfies `predicate`, given that `feasible` does."""
    if predicate(desired):
        return desired
    for _ in range(_BISECTION_STEPS):
        midpoint = (desired + feasible) / 2
        desired, feasible = (
            (desired, midpoint) if predicate(midpoint) else (midpoint, feasible)
        )
    return feasible


def _compute_quotas(blocks: DataFrame, target: MixTarget) -> tuple[DataFrame, float]:
    """Return each source's `weight`, `quota` and epoch limits, along with the sampling exponent.

    The quota is reached in `last_epoch`. Epochs up to `spare_epoch` can make up a shortfall.
    Only distinct source sizes are collected to the driver. `n` distinct sizes require more than
    `n * n / 2` tokens, so the result stays small regardless of the number of sources.
    """
    sources = blocks.groupBy("source").agg(
        F.sum("size").alias("supply"), F.max("longest").alias("longest")
    )
    size_histogram = sources.groupBy("supply").count().toArrow().sort_by("supply")
    sizes, counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = solve_exponent(sizes, counts, target) if len(size_histogram) else 1.0
    budget = float(sizes @ counts if target.budget is None else target.budget)
    weight = F.pow("supply", F.lit(exponent)) / float(sizes**exponent @ counts or 1)
    quota = F.least(
        weight * budget * _TOLERANCE_FACTOR, F.col("supply") * target.max_epochs
    )
    last_epoch = F.expr("(quota - 1) DIV supply").cast("int")
    may_fall_short = F.col("longest") > target.shortfall * F.col("quota")
    spare_epoch = F.greatest(
        last_epoch, F.when(may_fall_short, math.floor(target.max_epochs) - 1)
    )
    quotas = sources.withColumn("quota", F.floor(quota)).withColumns(
        {"weight": weight, "last_epoch": last_epoch, "spare_epoch": spare_epoch}
    )
    return quotas.filter("quota > 0").drop("supply", "longest"), exponent


def _permute_blocks(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Permute blocks per epoch and add each one's `start` offset, assuming nothing is skipped."""
    block_epochs = (
        blocks.join(prepare_lookup_table(quotas), "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "spare_epoch")))
        .withColumn("turn", F.xxhash64(*_BLOCK_EPOCH_KEY, F.lit(seed)))
    )
    order_cols = ["epoch", "turn", "block"]
    block_offsets = with_running_aggregates(
        block_epochs, ["source"], order_cols, start=(F.sum, F.col("size"))
    )
    return block_offsets.fillna({"start": 0}).drop("turn", "longest", "spare_epoch")


def _with_end_offsets(rows: DataFrame, block_epochs: DataFrame, seed: int) -> DataFrame:
    """Join documents to `block_epochs` and add their `end` offsets, assuming nothing is skipped."""
    block_window = (
        Window.partitionBy(*_BLOCK_EPOCH_KEY)
        .orderBy(F.xxhash64("draw", "epoch", F.lit(seed)), "tie", "n_tokens")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = F.col("start") + F.sum("n_tokens").over(block_window)
    return rows.join(block_epochs, ["source", "block"]).withColumn("end", end_offset)


def _fill_quota_gaps(overflow_docs: DataFrame, target: MixTarget) -> DataFrame:
    """Use later documents to fill the quota gap left by the first document that does not fit.

    Selected documents have `is_drawn` set and get a `new_end` offset. The first overflowing
    document also gets a row, whose `new_end` marks the start of the gap.

    Filling is sequential, but a gap of `g` tokens can only take the first `g / n` documents of `n`
    tokens. A task therefore sees at most about `g log g` candidates, regardless of source size.
    """
    gaps = overflow_docs.groupBy("source").agg(
        F.max(F.expr("quota - end + n_tokens")).alias("gap"),
        F.min("end").alias("first_end"),
    )
    eligible_docs = overflow_docs.join(prepare_lookup_table(gaps), "source").filter(
        "n_tokens <= gap OR end = first_end"
    )
    running_totals = with_running_aggregates(
        eligible_docs.select(
            *_BLOCK_EPOCH_KEY, "end", "n_tokens", "gap", "quota", "last_epoch"
        ),
        ["source", "n_tokens"],
        ["end"],
        before=(F.sum, F.col("n_tokens")),
    )
    candidates = running_totals.filter("before IS NULL OR before + n_tokens <= gap")

    def pack_first_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = epoch = gap = is_epoch_allowed = None
        for batch in batches:
            is_drawn, new_ends = [], []
            for row in batch.to_pylist():
                if row["source"] != source:
                    source = row["source"]
                    epoch = None
                    gap = row["gap"]
                if row["epoch"] != epoch:
                    epoch = row["epoch"]
                    is_epoch_allowed = (
                        epoch <= row["last_epoch"]
                        or gap > target.shortfall * row["quota"]
                    )
                is_drawn.append(is_epoch_allowed and row["n_tokens"] <= gap)
                gap -= row["n_tokens"] * is_drawn[-1]
                new_ends.append(row["quota"] - gap)
            keys = {name: batch[name] for name in (*_BLOCK_EPOCH_KEY, "end")}
            yield pa.record_batch(keys | {"is_drawn": is_drawn, "new_end": new_ends})

    schema = (
        "source long, block long, epoch int, end long, is_drawn boolean, new_end long"
    )
    sorted_candidates = candidates.repartition("source").sortWithinPartitions(
        "source", "end"
    )
    return sorted_candidates.mapInArrow(pack_first_fit, schema)


def _compute_token_shares(quotas: DataFrame, gap_fills: DataFrame) -> DataFrame:
    """Compute each source's `share` of sampled tokens.

    A source with no rows in `gap_fills` has met its quota.
    """
    filled_totals = gap_fills.groupBy("source").agg(F.max("new_end").alias("filled"))
    source_totals = prepare_lookup_table(
        quotas.join(filled_totals, "source", "left").selectExpr(
            "source", "coalesce(filled, quota) AS n"
        )
    )
    total_tokens = source_totals.agg(F.sum("n")).first()[0] or 1
    return source_totals.select("source", (F.col("n") / total_tokens).alias("share"))
