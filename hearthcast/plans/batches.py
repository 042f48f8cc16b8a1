"""Split a backlog into batches in arrival order, to be committed one at a time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def iter_arrival_batches(
    df: DataFrame, n_batches: int = DEFAULT_BATCHES
) -> Iterator[DataFrame]:
    """Yield at most `n_batches` non-empty batches of similar size, split by `received_at` range.

    Batches are plain range filters, so a table sorted by arrival time is scanned only once in total.
    """
    if n_batches < 1:
        raise ValueError("There must be at least one batch")
    micros = F.unix_micros("received_at")
    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    boundaries, max_micros = df.agg(
        F.percentile_approx(micros, quantiles, 1000), F.max(micros)
    ).first()
    if max_micros is None:
        return
    remaining = df
    for upper_bound in sorted({*boundaries[:-1], max_micros}):
        is_within_bound = F.col("received_at") <= F.timestamp_micros(F.lit(upper_bound))
        yield remaining.filter(is_within_bound)
        remaining = df.filter(~is_within_bound)
