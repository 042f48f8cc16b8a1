"""Corpus pipeline from raw documents to token ids: filter, clean, deduplicate, mix and tokenise.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve their input columns, including any extra ones. Empty input yields
empty output, and nulls in any column other than `text` are treated as ordinary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.frames import pack_columns, unpack_columns
from hearthcast.llm.language import fit_language_model, filter_by_language_score
from hearthcast.llm.line_templates import drop_template_lines
from hearthcast.llm.mixing import mix_sources, count_word_tokens
from hearthcast.llm.pieces import encode, load_vocabulary
from hearthcast.llm.queries import UNIFORM_MIX, read_corpus_table
from hearthcast.llm.simhash import drop_near_duplicates
from hearthcast.sources.scratch import ScratchSpace, make_temp_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Texts are scored without truncation. A tie between two languages is dropped as ambiguous.
    Duplicate rows each count as a training example, and are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines from all but their first document, and drop documents left blank.

    Remnants of near-duplicates are also dropped, since the next stage could no longer detect them.
    Null and empty texts are kept, and long texts are not truncated. Duplicate rows count as one
    document and get the same result. Ties on id are broken by a hash of the text.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    texts = docs.select(metadata, "doc_id", "text")
    cleaned = drop_template_lines(texts, keep_first=True, drop_remnants=True)
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return unpack_columns(filtered, text=F.col("text"), n_chars=n_chars)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the lowest id in each group.

    Texts are not truncated, and null and empty texts form one group. Ties are broken by row hash.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Upsampling produces duplicate rows.

    A null or empty text counts as one token, and a text that exceeds its source's quota is
    skipped. Duplicate rows are sampled separately, and ties on id are broken by row hash.
    """
    rows = pack_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_columns(
        mix_sources(rows, count_word_tokens(F.col("row.text")), UNIFORM_MIX)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids: an empty array for empty text, and null for null text.

    Texts are encoded independently and without truncation, so ties and duplicates have no effect.
    """
    encoded = encode(docs, load_vocabulary())
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet for the next one to read.

    All outputs are written to shared storage, and only the final one is retained.
    """
    *intermediate_stages, (name, final_stage) = STAGES
    path = make_temp_path(spark, name)
    with ScratchSpace(spark) as scratch:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        result = final_stage(spark, docs, sf_dir)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
