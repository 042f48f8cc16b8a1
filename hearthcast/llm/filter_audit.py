"""Audit how document filters interact: what each removes, and at what cost, in every ordering.

A removal is attributed to the first filter that the document fails, so a filter's removal count
depends on its position. Documents that fail the same set of filters have the same outcome in every
ordering. They are therefore aggregated by that set, and all orderings are evaluated on the counts.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.llm.frames import quoted_col, to_valid_utf8
from hearthcast.llm.term_matrix import build_document_term_matrix
from hearthcast.sources.scratch import checkpoint

# Flag columns from `compute_quality_flags`, keyed by the letter that identifies each in orderings.
QUALITY_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "has_many_capitals",
    "D": "has_symbols",
    "E": "is_copy",
}
# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7

_STEP_SCHEMA = "filter_order string, step int, filter string, own int, earlier int"


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. `symbols` is a regular expression that must not match anywhere."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capitals_percent: int = 3
    symbols: str = "[#$%&*|]"


def compute_quality_flags(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """Return each row's `doc_id`, `part`, `n_words`, `n_distinct` and `QUALITY_FILTERS` flags.

    The two counts are the row sum and the nonzero count of the document-term matrix. Capitals are
    A-Z, as a share of all code points. A text is a duplicate if it also occurs under a smaller id.

    Text is never truncated, and null text is treated as empty. Rows with the same id and text are
    not flagged as duplicates of each other, and rows with a null id are excluded from duplicate
    detection. Other columns are ignored, and empty input returns no rows.
    """
    text = F.coalesce(to_valid_utf8(text_col), F.lit(""))
    n_capitals = F.regexp_count(text, F.lit("[A-Z]"))
    length = F.length(text).cast("long")
    has_many_capitals = (
        100 * n_capitals.cast("long") > rules.max_capitals_percent * length
    )
    metadata = F.struct(
        quoted_col(id_col).alias("doc_id"),
        quoted_col(part_col).alias("part"),
        has_many_capitals.alias("has_many_capitals"),
        text.rlike(rules.symbols).alias("has_symbols"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    totals = build_document_term_matrix(
        documents, metadata, text_col=text_col
    ).row_totals()
    stats = checkpoint(totals.select("key.*", "n_words", "n_distinct"))

    # Including the id in the join key avoids skew, even for a very large group of duplicates.
    originals = stats.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(1).alias("first")
    )
    n_words = F.col("n_words")
    n_distinct = F.col("n_distinct")
    return stats.join(originals, ["digest", "doc_id"], "left").select(
        "doc_id",
        "part",
        n_words,
        n_distinct,
        (n_words < rules.min_words).alias("is_short"),
        (100 * n_distinct < rules.min_distinct_percent * n_words).alias(
            "is_repetitive"
        ),
        "has_many_capitals",
        "has_symbols",
        (F.isnotnull("doc_id") & F.isnull("first")).alias("is_copy"),
    )


def with_labels(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_good` and `is_toxic`: whether any label of the `doc_id` has `quality` or `toxic` = 1.

    Both are null for unlabelled documents.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    return flags.drop("is_good", "is_toxic").join(doc_labels, "doc_id", "left")


def audit_filters(
    flags: DataFrame, filters: Mapping[str, str] = QUALITY_FILTERS
) -> DataFrame:
    """Return one row per `part`, `filter_order` and one-based `step`, with that step's `filter`.

    `flags` must have `part`, `is_good`, `is_toxic`, and the columns that `filters` maps letters to,
    which are true where a document fails. The output has these document counts, including zeros:

    - `kept` and `removed`: documents remaining after the step, and removed by it;
    - `good_lost` and `toxic_lost`: removed documents with that label;
    - `redundant`: documents that fail this filter but were removed earlier;
    - `unique_fails`: documents that fail only this filter;
    - `shapley`: this filter's removals summed over all orderings. Dividing by the number of
      orderings gives the filter's Shapley value.

    A null part is treated as the empty string, and a null flag or label as false. Rows are not
    deduplicated, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(
            f"Name between 1 and {MAX_FILTERS} filters, each by one letter"
        )
    bits = {letter: 1 << i for i, letter in enumerate(filters)}
    failed_mask = sum(
        F.when(quoted_col(filters[letter]), bit).otherwise(0)
        for letter, bit in bits.items()
    )
    part = F.coalesce(F.col("part").cast("string"), F.lit(""))
    mask_counts = flags.groupBy(part.alias("part"), failed_mask.alias("failed")).agg(
        F.count("*").alias("n"),
        F.count_if("is_good").alias("n_good"),
        F.count_if("is_toxic").alias("n_toxic"),
    )

    def sum_if(condition: Column, count_col: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    fails, failed_earlier = (
        F.col("failed").bitwiseAND(F.col(name)) != 0 for name in ("own", "earlier")
    )
    return (
        mask_counts.select("*", F.inline(_steps(bits)))
        .groupBy("part", "filter_order", "step", "filter")
        .agg(
            sum_if(~fails & ~failed_earlier).alias("kept"),
            sum_if(fails & ~failed_earlier).alias("removed"),
            sum_if(fails & failed_earlier).alias("redundant"),
            sum_if(F.col("failed") == F.col("own")).alias("unique_fails"),
            sum_if(fails & ~failed_earlier, "n_good").alias("good_lost"),
            sum_if(fails & ~failed_earlier, "n_toxic").alias("toxic_lost"),
        )
        .withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
        )
        .selectExpr("* EXCEPT (filter)", "filter")
    )


def _steps(bits: dict[str, int]) -> Column:
    """Build an array of every ordering's steps, with `own` and `earlier` filter bitmasks."""
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "filter": letter,
            "own": bits[letter],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in itertools.permutations(bits)
        for i, letter in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), f"array<struct<{_STEP_SCHEMA}>>")
