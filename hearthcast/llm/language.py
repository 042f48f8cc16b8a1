"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.batches import iter_texts
from hearthcast.llm.frames import pack_columns, unpack_columns, to_valid_utf8
from hearthcast.operators.joins import union_all
from hearthcast.sources.scratch import checkpoint

UNDETERMINED = "und"
# Size limit for the weights collected and broadcast at once. Fits 63 languages by default.
BROADCAST_BYTES = 64 << 20

_SLICE_BUCKETS = 1 << 12
_BLOCK_CHARS = 1 << 15
# An odd multiplier near 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR_CODE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Model weights, stored as one row per `lang` and `slice` of the n-gram buckets.

    `weights` has a log-probability for each bucket in the slice. Bucket 0 is reserved for "no
    n-gram" and has zero weight, as do buckets not seen in any language. `log_prior` is not
    normalised, since only ratios of priors matter.
    """

    table: DataFrame
    languages: list[str]
    max_order: int
    hash_bits: int

    def blocks(self) -> list[tuple[str, ...]]:
        """Split the languages, in order, into blocks whose weights fit in `BROADCAST_BYTES`."""
        block_size = BROADCAST_BYTES // (4 * ((1 << self.hash_bits) + 1))
        return list(itertools.batched(self.languages, max(block_size, 1)))


def fit_language_model(
    documents: DataFrame,
    *,
    max_order: int = 4,
    hash_bits: int = 18,
    smoothing: float = 0.5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on n-grams of up to `max_order` characters from all labelled texts, untruncated.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. With no
    usable rows, the model has no languages. The number of languages is unlimited, as tasks build
    the weights in slices that are checkpointed to the shared directory. No task holds all the
    weights of a language.
    """
    if max_order < 1 or not 1 <= hash_bits <= 24 or smoothing <= 0:
        raise ValueError(
            "Order and smoothing must be positive, and hash_bits between 1 and 24"
        )
    n_buckets = (1 << hash_bits) + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _NgramHasher(max_order, hash_bits)
        for batch in batches:
            has_letter = _has_letter(batch["text"])
            for language in batch["lang"].filter(has_letter).unique():
                texts = batch["text"].filter(
                    pc.and_(has_letter, pc.equal(batch["lang"], language))
                )
                totals = np.zeros(n_buckets, np.int64)
                for _, _, buckets in hasher.blocks(iter_texts(texts)):
                    np.add.at(totals, buckets.ravel(), 1)
                totals[0] = len(texts)
                seen = np.flatnonzero(totals)
                labels = pa.repeat(language, len(seen))
                yield pa.record_batch(
                    {"lang": labels, "bucket": seen, "n": totals[seen]}
                )

    counts_df = checkpoint(
        documents.select(
            to_valid_utf8(text_col).alias("text"), to_valid_utf8(lang_col).alias("lang")
        )
        .filter("lang IS NOT NULL")
        .mapInArrow(count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    is_seen = np.zeros(n_buckets, bool)
    is_seen[
        counts_df.filter("bucket > 0")
        .select("bucket")
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True

    weights_df = checkpoint(_build_weight_slices(counts_df, is_seen, smoothing))
    languages = sorted(
        lang for (lang,) in weights_df.filter("slice = 0").select("lang").collect()
    )
    return LanguageModel(weights_df, languages, max_order, hash_bits)


def _build_weight_slices(
    counts_df: DataFrame, is_seen: np.ndarray, smoothing: float
) -> DataFrame:
    """Build `LanguageModel.table` from n-gram counts, where bucket 0 holds the document count."""
    slice_size = _SLICE_BUCKETS
    pseudo_count = smoothing * int(is_seen.sum())

    def compute_weights(slice_counts: pa.Table, lang_stats: pa.Table) -> pa.Table:
        start = lang_stats["slice"][0].as_py() * slice_size
        seen = is_seen[start : start + slice_size]
        smoothed = np.full(len(seen), smoothing, float)
        weights = np.zeros(len(seen), np.float32)
        smoothed[slice_counts["bucket"].to_numpy() - start] += slice_counts[
            "n"
        ].to_numpy()
        weights[seen] = np.log(smoothed[seen] / lang_stats["total"][0].as_py())
        metadata = lang_stats.select(["lang", "slice", "log_prior"])
        return metadata.append_column("weights", pa.array([weights.tobytes()]))

    slices = F.explode(F.expr(f"sequence(0L, {(len(is_seen) - 1) // slice_size}L)"))
    lang_stats_df = counts_df.groupBy("lang").agg(
        F.expr("ln(sum(n) FILTER (WHERE bucket = 0))").alias("log_prior"),
        (F.expr("sum(if(bucket > 0, n, 0))") + pseudo_count).alias("total"),
    )
    return (
        counts_df.withColumn("slice", F.expr(f"bucket DIV {slice_size}"))
        .groupBy("lang", "slice")
        .cogroup(lang_stats_df.withColumn("slice", slices).groupBy("lang", "slice"))
        .applyInArrow(
            compute_weights, "lang string, slice long, log_prior double, weights binary"
        )
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and `score`, its probability.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. All rows, including duplicates, and all
    other columns are preserved. Empty input returns no rows.
    """
    scored_df = _with_prediction(documents, model, text_col)
    language = F.coalesce("guess.lang", F.lit(UNDETERMINED))
    return unpack_columns(scored_df, lang_pred=language, score=F.col("guess.score"))


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.8,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text has a letter and scores at least `min_score`.

    A model with no languages cannot score texts, so only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(to_valid_utf8(text_col).rlike(r"\p{L}"))
    scored_df = _with_prediction(documents, model, text_col)
    return unpack_columns(
        scored_df.filter(
            F.col("guess.lang").isNotNull() & (F.col("guess.score") >= min_score)
        )
    )


def _with_prediction(
    documents: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    """Return the packed rows with a `guess` struct of the predicted `lang` and its `score`.

    Each language block except the last is scored in a separate pass that yields one small
    prediction per distinct text, so no process holds the weights of two blocks at once.
    """
    if not model.languages:
        null_prediction = F.struct(
            F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("score")
        )
        return pack_columns(documents, guess=null_prediction)
    text = to_valid_utf8(text_col)
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    *earlier_blocks, last_block = model.blocks()
    block_dfs = []
    for block in earlier_blocks:
        prediction, broadcast_weights = _predict_block(model, block, text)
        block_dfs.append(
            checkpoint(documents.select(digest, prediction.alias("verdict")))
        )
        broadcast_weights.destroy()

    packed_df = pack_columns(
        documents,
        digest=digest,
        verdicts=F.array(_predict_block(model, last_block, text)[0]),
    )
    if block_dfs:
        deduped_dfs = (
            df.groupBy("digest").agg(F.min("verdict").alias("one")) for df in block_dfs
        )
        predictions_df = (
            union_all(deduped_dfs)
            .groupBy("digest")
            .agg(F.collect_list("one").alias("others"))
        )
        merged = F.coalesce(F.concat("verdicts", "others"), "verdicts")
        packed_df = packed_df.join(predictions_df, "digest", "left").withColumn(
            "verdicts", merged
        )
    best = F.array_min("verdicts")
    mass = F.aggregate(
        "verdicts", F.lit(0.0), lambda acc, x: acc + x.mass * F.exp(best.cost - x.cost)
    )
    score = F.when(best.lang.isNull(), 0.0).otherwise(1 / mass)
    return packed_df.withColumn(
        "guess", F.struct(best.lang.alias("lang"), score.alias("score"))
    )


def _predict_block(
    model: LanguageModel, languages: Sequence[str], text: Column
) -> tuple[Column, Broadcast]:
    """Return the prediction column for a block of languages and its broadcast weight matrix.

    `lang` is the most likely language in the block, `cost` its unnormalised negative log-posterior,
    and `mass` the block's total probability relative to that language.
    """
    table = model.table.filter(F.col("lang").isin(*languages)).toArrow()
    table = table.sort_by([("lang", "ascending"), ("slice", "ascending")])
    slices = [
        np.frombuffer(weights.as_buffer(), np.float32) for weights in table["weights"]
    ]
    matrix = np.ascontiguousarray(np.concatenate(slices).reshape(len(languages), -1).T)
    broadcast_weights = model.table.sparkSession.sparkContext.broadcast(matrix)
    log_priors = table.filter(pc.field("slice") == 0)["log_prior"].to_numpy()
    max_order = model.max_order

    @F.arrow_udf("struct<cost: double, lang: string, mass: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = broadcast_weights.value
        hasher = _NgramHasher(max_order, len(weights).bit_length() - 1)
        for texts in batches:
            log_likelihoods = np.zeros((len(texts), len(languages)))
            for rows, starts, buckets in hasher.blocks(iter_texts(texts)):
                position_weights = sum(
                    weights.take(order_buckets, axis=0) for order_buckets in buckets
                )
                np.add.at(
                    log_likelihoods,
                    rows,
                    np.add.reduceat(position_weights, starts, dtype=np.float64),
                )
            # Every n-gram order covers the same characters, so average their log-likelihoods.
            logits = log_likelihoods / max_order + log_priors
            max_logits = logits.max(axis=1)
            mass = np.exp(logits - max_logits[:, None]).sum(axis=1)
            has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
            best_langs = pa.array(languages).take(
                pa.array(logits.argmax(axis=1), mask=~has_letter)
            )
            yield pa.StructArray.from_arrays(
                [-max_logits, best_langs, mass], ["cost", "lang", "mass"]
            )

    return predict_language(text), broadcast_weights


def _has_letter(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\p{L}").fill_null(False)


class _NgramHasher:
    """Hashes texts into blocks of a sparse matrix with a row per text and a column per bucket.

    Letters are lowercased, and digits, punctuation and whitespace are treated as word separators.
    N-grams never extend into the previous word, so separator type and length have no effect.
    """

    def __init__(self, max_order: int, hash_bits: int) -> None:
        self._max_order = max_order
        self._shift = np.uint32(32 - hash_bits)
        characters = map(chr, range(1 << 16))
        self._folded = np.array(
            [
                (
                    ord(c.lower()[0])
                    if unicodedata.category(c)[0] in "LM"
                    else _SEPARATOR_CODE
                )
                for c in characters
            ],
            np.uint32,
        )

    def blocks(
        self, texts: Iterable[str | None]
    ) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Yield row indices, their start offsets, and the buckets for each n-gram order.

        Long texts span multiple blocks, which overlap to preserve n-grams at the boundaries.
        """
        rows, chunks, size = [], [], 0
        for row, text in enumerate(texts):
            padded = f"{' ' * self._max_order}{text or ''} "
            for start in range(self._max_order, len(padded), _BLOCK_CHARS):
                rows.append(row)
                chunks.append(padded[start - self._max_order : start + _BLOCK_CHARS])
                size += len(chunks[-1])
                if size >= _BLOCK_CHARS:
                    yield rows, *self._hash(chunks)
                    rows, chunks, size = [], [], 0
        if rows:
            yield rows, *self._hash(chunks)

    def _hash(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        letters = np.where(
            code_points >> 16, code_points, self._folded.take(code_points, mode="clip")
        )
        starts = np.cumsum([0, *map(len, chunks[:-1])])
        in_word = letters != _SEPARATOR_CODE
        is_ngram_end = in_word | np.roll(in_word, 1)
        is_ngram_end[starts[:, None] + np.arange(self._max_order)] = False

        buckets = np.empty((self._max_order, len(letters)), np.intp)
        hashes = np.zeros_like(letters)
        for order, order_buckets in enumerate(buckets):
            hashes[1:] = (
                hashes[:-1] * in_word[:-1] + letters[1:] + (order << 24)
            ) * _HASH_MULTIPLIER
            order_buckets[:] = ((hashes >> self._shift) + 1) * is_ngram_end
        return starts, buckets
