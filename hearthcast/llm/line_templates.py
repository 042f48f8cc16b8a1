"""Remove boilerplate lines using a log-template parse tree, implemented in pure Spark SQL.

The tree has a fixed depth, as in Drain (He et al., 2017): each line is routed to a leaf by its
token count and leading tokens. Drain then compares lines in arrival order. Here, lines in a leaf
share a template if enough of their tokens match, so the result is order-independent and a leaf can
hold any number of lines and templates.

Template mining runs on shapes: distinct lines after masking tokens that contain digits. Each shape
tracks only its few smallest document keys, which is enough to determine exactly whether a template
recurs and where it first occurs. A shape belongs to a bounded number of templates and is resolved
to a single one before being joined back to its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.llm.frames import quoted_col, document_key, pack_columns, unpack_columns
from hearthcast.sources.scratch import checkpoint, prepare_lookup_table

WILDCARD = "<*>"
# Non-leading tokens are split into this many segments, and every subset of segments is tried.
N_SEGMENTS = 8
# Longer lines are also compared with the earliest lines sharing one of their N rarest tokens.
N_ANCHORS = 3
# Up to this many shared tokens can be boilerplate, even if they make up most of two short texts.
MAX_BOILERPLATE_LENGTH = 50

_DIGIT_TOKEN_PATTERN = r"(?<![^ ])[^ \d]*+\d[^ ]*"
_SHAPE_KEY = ["leaf", "shape"]
_BITMAP_WORDS = 1 << 18
_TASK_GROUPS = 32


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for detecting variable fields and recurring templates.

    A template recurs if its lines appear in at least `min_documents` documents. The first
    `leading_tokens` tokens select the leaf. Two kinds of tokens become wildcards:

    - Tokens containing a digit, provided the other tokens make up at least `similarity` of the
      line. Purely numeric lines are therefore not masked.
    - Tokens that differ between the lines of a template. All of those lines must match on at least
      `similarity` of the non-leading tokens, and on `min_fixed` tokens in total. This preserves
      short sentences that only share a prefix, such as 'He was a doctor' and 'He was a liar'.

    A line is removed only if it meets these rules. The template search is exhaustive for lines with
    up to `N_SEGMENTS` non-leading tokens. For longer lines, where that would take exponential time,
    it finds every template whose variable fields leave enough segments intact, and every template
    that a line shares with the earliest lines containing its rarest tokens.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.5
    min_fixed: int = 4

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.leading_tokens < 1:
            raise ValueError(
                "A template needs two documents and a leading token at least"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("Similarity must lie within (0, 1]")


def drop_template_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    keep_first: bool = False,
    drop_remnants: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that match a recurring template, and add `n_lines` and `n_dropped` columns.

    With `keep_first`, a line is kept if none of its templates occurs in a document with a smaller
    id, so one copy of a heavily duplicated text is retained. Its near-duplicates would be reduced
    to their modified lines and could no longer be detected as duplicates. `drop_remnants` drops
    these documents entirely: those whose lines from a single first document make up over half of
    both texts and exceed `MAX_BOILERPLATE_LENGTH` tokens. It also drops exact duplicates of a
    line's first document, since the two would differ after line removal.

    Lines are split on line feeds and tokens on ASCII whitespace. Texts and lines can be any length.
    Non-matching lines, including blank ones, are unchanged. All other rows are kept, with empty
    text if every line is removed; null text stays null and has zero lines. Rows with the same id
    and text count as one document, even if the id is null, and ties on id are broken by a hash of
    the text. Other columns are preserved unless their names collide with the two new ones. Empty
    input returns no rows.
    """
    document = _document_key_with_size(id_col, text_col)
    occurrences, shapes = _parse_line_shapes(documents, rules, document, text_col)
    first_documents = (
        _match_templates(shapes, rules)
        .groupBy(*_SHAPE_KEY)
        .agg(F.min("first").alias("first"))
    )
    dropped_lines = occurrences.join(prepare_lookup_table(first_documents), _SHAPE_KEY)
    if keep_first:
        dropped_lines = dropped_lines.filter("document != first")

    rows = (
        pack_columns(documents, document=document)
        .join(_collect_dropped_lines(dropped_lines), "document", "left")
        .withColumn("lines", F.split(F.col("row")[text_col], "\n"))
    )
    if drop_remnants:
        rows = rows.filter("is_remnant IS NOT TRUE")
    n_lines = F.array_size("lines")
    kept_line_nos = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return unpack_columns(
        rows,
        **{text_col: F.coalesce(text, F.col("row")[text_col])},
        n_lines=F.coalesce(n_lines, F.lit(0)),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)),
    )


def find_recurring_templates(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the earliest `template` of each line that would be dropped, with its `n_documents`."""
    occurrences, shapes = _parse_line_shapes(
        documents, rules, _document_key_with_size(id_col, text_col), text_col
    )
    matches = checkpoint(_match_templates(shapes, rules))
    earliest_pattern = F.min_by(
        "pattern", F.struct("first", -F.col("n_seen"), "pattern")
    ).alias("pattern")
    matches = matches.join(
        matches.groupBy(*_SHAPE_KEY).agg(earliest_pattern), "pattern", "left_semi"
    )
    n_documents = F.count_distinct("document").alias("n_documents")
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))[
        "token"
    ]
    return (
        matches.join(shapes, _SHAPE_KEY)
        .select("pattern", F.posexplode("tokens").alias("position", "token"))
        .groupBy("pattern", "position")
        .agg(template_token.alias("token"))
        .groupBy("pattern")
        .agg(F.array_join(ordered_tokens, " ").alias("template"))
        .join(
            occurrences.join(matches, _SHAPE_KEY).groupBy("pattern").agg(n_documents),
            "pattern",
        )
        .select("template", "n_documents")
        .distinct()
    )


def _document_key_with_size(id_col: str, text_col: str) -> Column:
    return document_key(id_col, text_col).withField(
        "n_bytes", F.octet_length(quoted_col(text_col))
    )


def _parse_line_shapes(
    documents: DataFrame, rules: TemplateRules, document: Column, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate line's shape, and each shape's `tokens` and earliest `documents`.

    Lines are shuffled as hashes. Only leaves with enough lines can contain a recurring template,
    and only one example line per shape in those leaves is re-read.
    """
    texts = documents.select(
        document.alias("document"), quoted_col(text_col).alias("text")
    )
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    prefix = F.substring_index("masked", " ", rules.leading_tokens)
    occurrences = checkpoint(
        _with_masked_tokens(lines.filter(F.col("line").rlike(r"\S")), rules).select(
            "document",
            "line_no",
            "n_tokens",
            F.octet_length("line").alias("n_bytes"),
            F.xxhash64("n_tokens", prefix).alias("leaf"),
            F.xxhash64("masked").alias("shape"),
        )
    )
    frequent_leaves = (
        occurrences.groupBy("leaf")
        .count()
        .filter(F.col("count") >= rules.min_documents)
    )
    occurrences = checkpoint(
        occurrences.join(
            prepare_lookup_table(frequent_leaves.select("leaf")), "leaf", "left_semi"
        )
    )
    summaries = checkpoint(
        _limit_documents_per_key(occurrences, _SHAPE_KEY, rules)
        .groupBy(*_SHAPE_KEY)
        .agg(
            F.collect_set("document").alias("documents"),
            F.min(F.struct("document", "line_no")).alias("example"),
        )
    )
    return occurrences, _with_example_tokens(lines, summaries, rules)


def _limit_documents_per_key(
    rows: DataFrame, key: list[str], rules: TemplateRules
) -> DataFrame:
    """Keep the rows of the first `min_documents` documents per key.

    Spark applies this limit within each task before the shuffle, so skewed keys are safe.
    """
    rank = F.dense_rank().over(Window.partitionBy(*key).orderBy("document"))
    return (
        rows.withColumn("rank", rank)
        .filter(F.col("rank") <= rules.min_documents)
        .drop("rank")
    )


def _with_masked_tokens(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Add `n_tokens` and `masked`, the whitespace-normalised line with digit tokens masked."""
    line = F.col("line")
    needs_normalising = line.contains("  ") | line.rlike(r"[\t-\r]")
    normalised = F.trim(
        F.when(needs_normalising, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    n_literals = F.col("n_tokens") - F.regexp_count(line, F.lit(_DIGIT_TOKEN_PATTERN))
    should_mask = line.rlike("[0-9]") & (
        n_literals >= F.col("n_tokens") * rules.similarity
    )
    masked = F.when(
        should_mask, F.regexp_replace(line, _DIGIT_TOKEN_PATTERN, WILDCARD)
    ).otherwise(line)
    return (
        lines.withColumn("line", normalised)
        .withColumn("n_tokens", n_spaces + 1)
        .withColumn("masked", masked)
    )


def _with_example_tokens(
    lines: DataFrame, summaries: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Add each shape's `tokens`, and a compact surrogate key `number` to keep shuffles small."""
    keyed_lines = lines.select(F.struct("document", "line_no").alias("example"), "line")
    candidates = _prefilter_by_bitmap(keyed_lines, summaries, "example").dropDuplicates(
        ["example"]
    )
    masked = _with_masked_tokens(candidates.join(summaries, "example"), rules).select(
        *_SHAPE_KEY,
        "documents",
        "n_tokens",
        "masked",
        F.monotonically_increasing_id().alias("number"),
    )
    return checkpoint(masked).withColumn("tokens", F.split("masked", " "))


def _prefilter_by_bitmap(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in `lookup`, using a fixed-size bitmap as a Bloom filter.

    This removes most non-matching rows before a join, but allows false positives.
    """
    digest = F.xxhash64(key)
    word = F.pmod(digest, F.lit(_BITMAP_WORDS))
    bit = F.shiftrightunsigned(digest, 58).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
        "bits"
    )
    return (
        rows.withColumn("word", word)
        .join(F.broadcast(lookup.groupBy(word.alias("word")).agg(bits)), "word")
        .filter(F.bit_get("bits", bit) == 1)
        .select(*rows.columns)
    )


def _match_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Match shapes to recurring templates, with each template's `pattern` and `first` document."""
    candidates = checkpoint(_find_common_tokens(shapes, rules))
    exact_patterns = shapes.filter(
        F.array_size("documents") >= rules.min_documents
    ).select(*_SHAPE_KEY, "documents", F.col("shape").alias("pattern"))
    matched = checkpoint(
        _recurring(
            _build_segment_patterns(candidates).unionByName(exact_patterns), rules
        )
    )
    unmatched = candidates.filter(F.col("n_rest") > N_SEGMENTS).join(
        matched.select(*_SHAPE_KEY).distinct(), _SHAPE_KEY, "left_anti"
    )
    anchored_patterns = checkpoint(
        _build_anchored_patterns(checkpoint(unmatched), candidates, rules)
    )
    return matched.unionByName(_recurring(anchored_patterns, rules))


def _recurring(proposals: DataFrame, rules: TemplateRules) -> DataFrame:
    """Keep proposals whose `pattern` recurs, based on the earliest `documents` of their shapes."""
    recurring_patterns = (
        proposals.select("pattern", F.explode("documents").alias("document"))
        .distinct()
        .groupBy("pattern")
        .agg(F.count("*").alias("n_seen"), F.min("document").alias("first"))
        .filter(F.col("n_seen") >= rules.min_documents)
    )
    return proposals.drop("documents").join(recurring_patterns, "pattern")


def _find_common_tokens(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return shapes with at least `needed` common tokens among their `n_rest` non-leading tokens.

    A slot is the hash of (leaf, position, token). It is common if it may occur in enough documents;
    only common slots can be fixed in a recurring template. `slots` lists them, rarest first.
    `hash_<n>` and `size_<n>` hold the hash and count of the common slots in segment `n`.
    """
    multi_shape_leaves = prepare_lookup_table(
        shapes.groupBy("leaf").count().filter("count > 1").select("leaf")
    )
    shapes = shapes.withColumn("n_rest", F.col("n_tokens") - rules.leading_tokens)
    suffix_tokens = F.posexplode(
        F.slice("tokens", rules.leading_tokens + 1, F.col("n_tokens"))
    )
    segment = F.expr(
        f"{N_SEGMENTS}L * position DIV greatest(n_rest, {N_SEGMENTS})"
    ).alias("stretch")
    slots = (
        shapes.join(multi_shape_leaves, "leaf", "left_semi")
        .select(
            "number",
            "leaf",
            "n_rest",
            "documents",
            suffix_tokens.alias("position", "token"),
        )
        .withColumn("slot", F.xxhash64("leaf", "position", "token"))
        .select("number", "documents", "slot", segment)
    )
    common_slots = prepare_lookup_table(
        slots.groupBy("slot")
        .agg(F.sum(F.array_size("documents")).alias("n_seen"))
        .filter(F.col("n_seen") >= rules.min_documents)
    )
    min_fixed_suffix = F.lit(rules.min_fixed - rules.leading_tokens)
    n_required = F.greatest(
        F.ceil(F.col("n_rest") * rules.similarity), min_fixed_suffix
    ).alias("needed")
    segment_exprs = [
        f"filter(ranked, found -> found.stretch = {n}).slot" for n in range(N_SEGMENTS)
    ]
    return (
        _prefilter_by_bitmap(slots.drop("documents"), common_slots, "slot")
        .join(common_slots, "slot")
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_seen", "slot", "stretch"))).alias(
                "ranked"
            )
        )
        .join(
            shapes.select("number", *_SHAPE_KEY, "documents", "n_rest", n_required),
            "number",
        )
        .filter(F.array_size("ranked") >= F.col("needed"))
        .selectExpr(
            "* EXCEPT (number, ranked)",
            "ranked.slot AS slots",
            *(f"xxhash64({expr}) AS hash_{n}" for n, expr in enumerate(segment_exprs)),
            *(f"size({expr}) AS size_{n}" for n, expr in enumerate(segment_exprs)),
        )
    )


def _build_segment_patterns(candidates: DataFrame) -> DataFrame:
    """Build a `pattern` for each minimal subset of segments that has enough fixed tokens.

    No minimal subset contains another, so eight segments yield at most 70 (Sperner's theorem).
    """

    def select_subset_cols(prefix: str) -> list[Column]:
        bits = (F.bit_get("subset", F.lit(segment)) for segment in range(N_SEGMENTS))
        return [
            F.when(bit == 1, F.col(f"{prefix}_{segment}"))
            for segment, bit in enumerate(bits)
        ]

    n_fixed = sum(size.otherwise(0) for size in select_subset_cols("size"))
    n_required = F.col("needed")
    return (
        candidates.withColumn(
            "subset", F.explode(F.sequence(F.lit(1), F.lit(2**N_SEGMENTS - 1)))
        )
        .filter(
            (n_fixed >= n_required)
            & (n_fixed - F.least(*select_subset_cols("size")) < n_required)
        )
        .select(
            *_SHAPE_KEY,
            "documents",
            F.xxhash64(*select_subset_cols("hash")).alias("pattern"),
        )
    )


def _build_anchored_patterns(
    left: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Build patterns for unmatched shapes (`left`), which may have variables in every segment.

    Each rare slot acts as an anchor, representing the tokens common to the shapes that contain it
    in the earliest documents. A shape with enough of those tokens shares their `pattern`. Even a
    shape's rarest slot can occur in every task, so the earliest documents are first selected per
    task group to limit skew.
    """
    anchors = left.withColumn("pattern", F.explode(F.slice("slots", 1, N_ANCHORS)))
    anchor_occurrences = (
        candidates.select(*_SHAPE_KEY, "documents", F.explode("slots").alias("pattern"))
        .join(
            prepare_lookup_table(anchors.select("pattern").distinct()),
            "pattern",
            "left_semi",
        )
        .select("pattern", *_SHAPE_KEY, F.explode("documents").alias("document"))
        .withColumn("tasks", F.spark_partition_id() % _TASK_GROUPS)
    )
    earliest_per_group = _limit_documents_per_key(
        anchor_occurrences, ["pattern", "tasks"], rules
    )
    references = checkpoint(
        _limit_documents_per_key(earliest_per_group, ["pattern"], rules)
        .groupBy("pattern", "leaf", "document")
        .agg(F.min("shape").alias("shape"))
        .join(candidates.select(*_SHAPE_KEY, "documents", "slots"), _SHAPE_KEY)
    )
    slot_lists = F.collect_list("slots")
    fixed_slots = F.aggregate(
        slot_lists, slot_lists[0], lambda acc, slots: F.array_intersect(acc, slots)
    )
    matched = anchors.join(
        references.groupBy("pattern").agg(fixed_slots.alias("fixed")), "pattern"
    ).filter(F.array_size(F.array_intersect("slots", "fixed")) >= F.col("needed"))
    output_cols = [*_SHAPE_KEY, "documents", "pattern"]
    matched_references = references.join(
        matched.select("pattern").distinct(), "pattern", "left_semi"
    )
    return matched.select(*output_cols).union(matched_references.select(*output_cols))


def _collect_dropped_lines(dropped_lines: DataFrame) -> DataFrame:
    """Collect each document's `dropped` line numbers and compute its `is_remnant` flag."""

    def sum_field(field: str) -> Column:
        return F.aggregate(
            f"lines.{field}", F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    has_majority_overlap = 2 * sum_field("n_bytes") > F.greatest(
        "document.n_bytes", "first.n_bytes"
    )
    is_near_duplicate = has_majority_overlap & (
        sum_field("n_tokens") > MAX_BOILERPLATE_LENGTH
    )
    is_duplicate = F.expr("document != first") & (
        is_near_duplicate | F.expr("document.digest = first.digest")
    )
    return (
        dropped_lines.groupBy("document", "first")
        .agg(F.collect_set(F.struct("line_no", "n_tokens", "n_bytes")).alias("lines"))
        .groupBy("document")
        .agg(
            F.flatten(F.collect_list("lines.line_no")).alias("dropped"),
            F.bool_or(is_duplicate).alias("is_remnant"),
        )
    )
