"""Join and union helpers. Joins are null-safe because the model treats null as a regular label."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SALT_BUCKETS = 4096
# Replicating the other side to every salt bucket adds one input row per this many output rows.
_ROWS_PER_SALT_BUCKET = 64
# Caps the broadcast table of hot keys. Any key beyond the cap has under 0.1% of all rows.
_MAX_SALTED_KEYS = 1000
# Caps the broadcast Bloom filter at 8 MB, which stays selective up to ten million keys.
_FILTER_WORDS = 1 << 20
_NON_NULLABLE_KEYS = {"study_id", "scenario_id", "year"}


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join.

    `on` lists the join keys, or maps left names to right names. The result keeps the left keys.

    Spark hashes null-safe keys differently from grouping keys, so a side that was just aggregated
    still gets its own shuffle. This lets adaptive query execution (AQE) split the skewed partitions
    of a very large study, or broadcast a side based on its runtime size. One null-safe key is
    enough, so when the keys include a label, ids and years use plain equality, which lets filters
    on them be pushed down to both sides.
    """
    keys = on if isinstance(on, Mapping) else {key: key for key in on}
    right_aliases = {key: f"_right_{key}" for key in keys.values()}
    plain_keys = set() if _NON_NULLABLE_KEYS.issuperset(keys) else _NON_NULLABLE_KEYS
    predicates = (
        f"`{key}` {'=' if key in plain_keys else '<=>'} `{right_aliases[keys[key]]}`"
        for key in keys
    )
    join_condition = F.expr(" and ".join(predicates))
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def shuffle_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run `null_safe_join` as a sort-merge join, for sides that both grow with the input.

    Spark decides whether to broadcast from compressed file sizes. Repeated labels compress very
    well, so a few megabytes on disk can become a gigabyte on the driver and on every executor.
    """
    return null_safe_join(left, right.hint("merge"), on, how, condition)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches of `keys_df`, without shuffling it.

    Builds a bounded-size Bloom filter in which each key sets three bits of one word. False
    positives increase as the filter fills up, so an exact join must follow. If the key types differ
    between the two sides, their hashes would too, so every row is returned as a possible match.
    """
    if df.select(*on).dtypes != keys_df.select(*on).dtypes:
        return df, df.limit(0)
    key_hash = F.xxhash64(*on)
    word_index = F.shiftrightunsigned(key_hash, 18) % _FILTER_WORDS
    bits = (
        F.call_function("shiftleft", F.expr("1L"), _extract_six_bits(key_hash, offset))
        for offset in (0, 6, 12)
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def _extract_six_bits(value: Column, offset: int) -> Column:
    return F.shiftright(value, offset).bitwiseAND(63).cast("int")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    keys_of_many: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left `null_safe_join`, salting the hot keys of `skewed_df` across tasks.

    AQE splits partitions by input size, so it misses skew caused by join fan-out. Here the rows of
    a hot key are assigned to salt buckets by a hash of `spread_by`, and only that key's rows in
    `lookup_df` are replicated to each bucket. Hashing keeps the salt deterministic across task
    retries. Pass `keys_of_many` if the keys can be counted, even approximately, from a DataFrame
    that is cheaper to compute than `skewed_df`.
    """
    salted, replicated = _salt_join_sides(
        skewed_df, lookup_df, on, spread_by, keys_of_many
    )
    return null_safe_join(salted, replicated, [*on, "_slices"], how).drop("_slices")


def salted_join_by_first_key(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    keys_of_many: DataFrame | None = None,
) -> DataFrame:
    """Run an inner join salted on the first key only, and partitioned by that key and `slice`.

    Rows with the same first key and `spread_by` values are co-located, so an aggregation that also
    groups by the salt bucket, `slice`, needs no further shuffle. Spark joins partition by all their
    keys, so matches are found with a window instead, which buffers `lookup_df` one key at a time.
    """
    salted, replicated = _salt_join_sides(
        skewed_df, lookup_df, on[:1], spread_by, keys_of_many
    )
    lookup_struct = F.struct(
        *(name for name in lookup_df.columns if name not in on)
    ).alias("_partner")
    matches = F.collect_list("_partner").over(Window.partitionBy(*on, "slice"))
    return (
        union_all([salted, replicated.select(*on, "_slices", lookup_struct)])
        .withColumnRenamed("_slices", "slice")
        .repartition(on[0], "slice")
        .withColumn("_partners", matches)
        .filter(F.col("_partner").isNull())
        .select(*skewed_df.columns, "slice", F.inline("_partners"))
    )


def _salt_join_sides(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    keys_of_many: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Salt `skewed_df` and replicate `lookup_df` to each key's buckets, numbered in `_slices`."""
    n_buckets = F.least(
        F.ceil(F.col("n_rows") / _ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
    ).cast("int")
    hot_keys = F.broadcast(
        count_by(skewed_df if keys_of_many is None else keys_of_many, on)
        .filter(F.col("n_rows") > _ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("n_rows"), *on)
        .limit(_MAX_SALTED_KEYS)
        .select(*on, n_buckets.alias("_slices"))
    )
    salted = null_safe_join(skewed_df, hot_keys, on, "left").withColumn(
        "_slices", F.expr(f"pmod(hash({', '.join(spread_by)}), coalesce(_slices, 1))")
    )
    replicated = null_safe_join(lookup_df, hot_keys, on, "left").withColumn(
        "_slices", F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    )
    return salted, replicated


def with_salt_id(df: DataFrame) -> DataFrame:
    """Add a salt id, `lot`, so that even exact duplicates can be spread across salt buckets.

    Rows read directly from Parquet use their file name and row index, which needs no shuffle. Other
    rows have no position that is stable across task retries, so their ids use duplicate counts.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            "lot", F.hash(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return _with_salt_id_from_counts(df)


def _with_salt_id_from_counts(df: DataFrame) -> DataFrame:
    buckets = count_by(df, df.columns).withColumn(
        "lot", F.expr(f"explode(sequence(0, n_rows - 1, {_ROWS_PER_SALT_BUCKET}))")
    )
    salt_ids = F.expr(
        f"explode(array_repeat(lot, int(least(n_rows - lot, {_ROWS_PER_SALT_BUCKET}))))"
    )
    return buckets.select(*df.columns, salt_ids.alias("lot"))


def salted_left_join(
    lookup_df: DataFrame,
    skewed_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    keys_of_many: DataFrame | None = None,
) -> DataFrame:
    """Run a `salted_join` that keeps unmatched `lookup_df` rows, such as plans that no zone needs.

    One salt bucket cannot tell what the others matched, so unmatched rows are found separately from
    the keys. `keys_of_many` must therefore contain exactly the same keys as `skewed_df`.
    """
    keys_df = skewed_df if keys_of_many is None else keys_of_many
    unmatched = null_safe_join(lookup_df, count_by(keys_df, on), on, "left").filter(
        F.col("n_rows").isNull()
    )
    return union_all(
        [
            salted_join(skewed_df, lookup_df, on, spread_by, keys_df),
            unmatched.drop("n_rows"),
        ]
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union named tables, adding each row's source table name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def rebalance_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance partitions by runtime size, co-locating rows with equal keys where they fit.

    A downstream aggregation then holds few groups per task. The keys are hashed first so that the
    aggregation does not depend on this partitioning, which leaves Spark free to split a hot key.
    """
    return (
        df.withColumn("_group", F.xxhash64(*keys))
        .hint("rebalance", "_group")
        .drop("_group")
    )


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, `n_rows`, for each distinct key."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count in `n_rows`."""
    return count_by(df, keys).filter(F.col("n_rows") > 1)


def find_ambiguous_matches(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of `df` that match multiple rows of `lookup_df`, with `n_rows`.

    Use this to validate a many-to-one join. Duplicate keys that nothing matches are harmless.
    """
    return null_safe_join(df, find_duplicate_keys(lookup_df, on), on).distinct()
