"""Queries that run each corpus operator on a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.chat import format_chats
from hearthcast.llm.embedding_dedup import find_embedding_duplicates
from hearthcast.llm.filter_audit import (
    audit_filters,
    compute_quality_flags,
    with_labels,
)
from hearthcast.llm.infilling import apply_fill_in_middle, restore_text
from hearthcast.llm.language import fit_language_model, identify_language
from hearthcast.llm.licenses import (
    BASE_NOTICES,
    filter_exact_matches,
    get_distinct_labels,
    scan_licenses,
)
from hearthcast.llm.line_templates import drop_template_lines
from hearthcast.llm.mixing import MixTarget, mix_sources, count_word_tokens
from hearthcast.llm.neighbours import find_nearest_neighbours
from hearthcast.llm.page_diff import extract_main_text
from hearthcast.llm.pieces import encode, load_vocabulary
from hearthcast.llm.sharding import assign_shards, rendezvous_shard
from hearthcast.llm.simhash import find_simhash_duplicates
from hearthcast.sources.scratch import checkpoint
from hearthcast.sources.tables import ensure_min_partitions

N_SHARDS = 24
# As uniform as the epoch limit allows. A lower entropy would not rebalance near-uniform sources.
UNIFORM_MIX = MixTarget(entropy=1)

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), flagged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM flagged, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
       count(*) FILTER (fails AND NOT is_gone) AS removed,
       count(*) FILTER (fails AND is_gone) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM fates GROUP BY part, filter_order, step, letter
"""

INFILLING_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(
               body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
           len(units) AS n,
           [('0x' || substr(sha256('42:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
           coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS tail,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with enough partitions to use all cores."""
    return ensure_min_partitions(spark.read.parquet(f"{folder}/{name}.parquet"))


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair invalid roles in each conversation and render it for training."""
    return format_chats(spark.read.parquet(f"{folder}/conversations.parquet"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each with an id divisible by 100."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    ).neighbours


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` split from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalance sources at the original corpus size, returning one row per document occurrence."""
    token_counts_df = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "source", count_word_tokens(F.col("text")).alias("n_tokens")
    )
    return mix_sources(checkpoint(token_counts_df), F.col("n_tokens"), UNIFORM_MIX)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from each document whose template recurs in other documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_template_lines(documents.select("doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    records = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + 8).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(checkpoint(records), "doc_id", N_SHARDS).withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), N_SHARDS + 1)
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the one to keep per cluster."""
    return find_embedding_duplicates(
        spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.98
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    encoded_df = encode(
        read_corpus_table(spark, folder, "documents"), load_vocabulary()
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = read_corpus_table(spark, folder, "documents")
    return find_simhash_duplicates(documents, shingle_words=4, max_distance=4)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents removed by each of five quality filters, by language, ordering and step."""
    flags_df = compute_quality_flags(read_corpus_table(spark, folder, "documents"))
    return audit_filters(
        with_labels(flags_df, spark.read.parquet(f"{folder}/labels.parquet"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's license notices, separately locating exact matches of base notices."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    base_matches = filter_exact_matches(F.col("matches"), BASE_NOTICES)
    return scan_licenses(documents).select(
        "doc_id",
        "n_words",
        F.array_size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(get_distinct_labels(base_matches), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "matches",
    )


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle splits and digests of output and restored text."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return apply_fill_in_middle(documents).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
