"""Tests for recurring line templates. The bylines, notices and log lines are synthetic."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

from hearthcast.llm import line_templates
from hearthcast.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from hearthcast.llm.queries import documents_without_boilerplate

DOCUMENTS_SCHEMA = "doc_id long, text string"
NAMES = ["ada", "bo", "cy", "dee", "eli", "fay"]


def by_token_subsets(documents, needed, min_documents):
    """Find the recurring lines in a leaf by enumerating every subset of `needed` tokens."""
    doc_ids_by_subset = defaultdict(set)
    for line, doc_ids in documents.items():
        for subset in itertools.combinations(line, needed):
            doc_ids_by_subset[subset] |= doc_ids
    recurring = {
        subset
        for subset, doc_ids in doc_ids_by_subset.items()
        if len(doc_ids) >= min_documents
    }
    return [
        line
        for line in documents
        if recurring & {*itertools.combinations(line, needed)}
    ]


def by_line_subsets(documents, needed, min_documents):
    """Find the recurring lines in a leaf by enumerating line subsets, which scales to long lines."""

    def is_recurring(fixed_tokens, doc_ids, candidates):
        similar_lines = [
            other
            for other in candidates
            if len(fixed_tokens.intersection(other)) >= needed
        ]
        return len(doc_ids) >= min_documents or any(
            is_recurring(
                fixed_tokens.intersection(other),
                doc_ids | documents[other],
                similar_lines[i + 1 :],
            )
            for i, other in enumerate(similar_lines)
            if documents[other] - doc_ids
        )

    return [
        line
        for line, doc_ids in documents.items()
        if is_recurring(set(line), doc_ids, documents)
    ]


def reference_clean_texts(texts, search_fn, rules=TemplateRules()):
    def normalize_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        literal_tokens = [token for token in tokens if not re.search("[0-9]", token)]
        if len(literal_tokens) < len(tokens) * rules.similarity:
            return tuple(tokens)
        return tuple("<*>" if re.search("[0-9]", token) else token for token in tokens)

    leaves = defaultdict(lambda: defaultdict(set))
    for doc_id, text in texts.items():
        for pattern in filter(None, map(normalize_line, text.split("\n"))):
            leaves[len(pattern), pattern[: rules.leading_tokens]][pattern].add(doc_id)
    recurring = set()
    for (length, prefix), patterns in leaves.items():
        lines = {
            tuple(enumerate(pattern[len(prefix) :])): doc_ids
            for pattern, doc_ids in patterns.items()
        }
        suffix_len = length - len(prefix)
        min_shared = min(
            suffix_len,
            max(
                math.ceil(suffix_len * rules.similarity), rules.min_fixed - len(prefix)
            ),
        )
        matched_lines = search_fn(lines, min_shared, rules.min_documents)
        recurring |= {(*prefix, *dict(line).values()) for line in matched_lines}

    def should_keep(line):
        return normalize_line(line) not in recurring

    return {
        doc_id: "\n".join(filter(should_keep, text.split("\n")))
        for doc_id, text in texts.items()
    }


def collect_cleaned_texts(spark, rows, **options):
    result_df = drop_template_lines(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), **options
    )
    return dict(result_df.select("doc_id", "text").collect())


def make_word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_near_duplicates(rng, n_copies, n_words, mutation_rate):
    words = [make_word(rng.randrange(10**6)) for _ in range(n_words)]
    return [
        " ".join(
            make_word(rng.randrange(10**6)) if rng.random() < mutation_rate else w
            for w in words
        )
        for _ in range(n_copies)
    ]


def test_masks_variable_fields_and_preserves_prose_and_numbers(spark):
    bodies = [
        f"It was {w} {w}s {w}ed {w}ly\n\n{n} {n + 1}.5" for n, w in enumerate(NAMES)
    ]
    bodies = [f"{text}\nHe was a {name}" for text, name in zip(bodies, NAMES)]
    rows = [
        (
            n,
            f"Posted by {name} on 2024-01-0{n} in news\n{bodies[n]}\n  Page {n}\tof  9\r",
        )
        for n, name in enumerate(NAMES)
    ]
    assert collect_cleaned_texts(spark, rows) == dict(enumerate(bodies))
    assert sorted(
        find_recurring_templates(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        ).collect()
    ) == [
        ("Page <*> of <*>", 6),
        ("Posted by <*> on <*> in news", 6),
    ]


def test_frequent_template_does_not_suppress_others_in_same_leaf(spark):
    lines = [f"Posted by {make_word(n)} in the news section" for n in range(1000)]
    lines += [f"Posted by {make_word(n)} via our mobile app" for n in range(9500)]
    templates_df = find_recurring_templates(
        spark.createDataFrame(enumerate(lines), DOCUMENTS_SCHEMA)
    )
    assert sorted(templates_df.collect()) == [
        ("Posted by <*> in the news section", 1000),
        ("Posted by <*> via our mobile app", 9500),
    ]


def test_drops_all_templates_in_leaf_with_shared_or_distinct_names(spark):
    suffixes = [f"in the {make_word(n)}ish {make_word(n)}room" for n in range(11)]
    lines = [f"Posted by {name} {suffix}" for suffix in suffixes for name in NAMES]
    lines += [f"Written by {make_word(n)} {suffixes[n % 11]}" for n in range(66)]
    prose = "Posted by mistake and never read again"
    cleaned = collect_cleaned_texts(spark, list(enumerate([*lines, prose])))
    assert Counter(cleaned.values()) == {"": 132, prose: 1}


def test_rare_variant_is_counted_and_dropped_with_its_template(spark):
    notice = "This site uses small cookies to count visits"
    variant = notice.replace("small", "tiny")
    prose = "This site was a quarry to begin with"
    multi_field_variant = "This site sets small files to log visits"
    rows = list(enumerate([multi_field_variant, variant, prose, *[notice] * 5]))
    assert sorted(
        find_recurring_templates(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        ).collect()
    ) == [
        ("This site <*> small <*> to <*> visits", 6),
        ("This site uses <*> cookies to count visits", 6),
    ]
    assert {
        doc_id: text
        for doc_id, text in collect_cleaned_texts(spark, rows).items()
        if text
    } == {2: prose}


def test_counts_only_distinct_documents(spark):
    rows = [(1, "again\n" * 50), *[(2, "one row six times")] * 6]
    rows += [(doc_id, "in four documents") for doc_id in range(10, 14)]
    assert collect_cleaned_texts(spark, rows) == dict(rows)


def test_keep_first_preserves_lines_of_lowest_doc_id(spark):
    rows = [(doc_id, "All rights reserved") for doc_id in (None, 9, 3, 4, 5)]
    expected = {None: "", 9: "", 3: "All rights reserved", 4: "", 5: ""}
    assert collect_cleaned_texts(spark, rows, keep_first=True) == expected


def test_short_random_lines_match_brute_force(spark, either_join):
    rng = random.Random(6)
    words = [
        "a",
        "a",
        "a",
        "b",
        "7",
        "x1",
        *(f"w{letter}" for letter in "cdefghijklmnop"),
    ]

    def make_line():
        tokens = ["a", *rng.choices(words, k=rng.randint(0, 9))]
        return rng.choice([" ", "\t ", " "]).join(tokens)

    texts = {
        doc_id: "\n".join(make_line() for _ in range(rng.randint(1, 6)))
        for doc_id in range(400)
    }
    rules = TemplateRules(min_documents=3)
    expected = reference_clean_texts(texts, by_token_subsets, rules)
    assert 50 < sum(expected[doc_id] != texts[doc_id] for doc_id in texts) and any(
        expected.values()
    )
    assert collect_cleaned_texts(spark, texts.items(), rules=rules) == expected


def test_long_lines_with_scattered_fields_match_brute_force(spark):
    rng = random.Random(1)
    groups = itertools.product([4, 5, 6, 10, 30], [12, 30, 100])
    texts = dict(
        enumerate(
            line for group in groups for line in make_near_duplicates(rng, *group, 0.05)
        )
    )
    expected = reference_clean_texts(texts, by_line_subsets)
    assert 10 < sum(map(bool, expected.values())) < len(texts) / 2
    assert collect_cleaned_texts(spark, texts.items()) == expected


def test_joined_row_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    original_recurring = line_templates._recurring
    row_counts = Counter()

    def recurring_with_count(candidates_df, rules):
        row_counts[n_copies] += candidates_df.count()
        return original_recurring(candidates_df, rules)

    monkeypatch.setattr(line_templates, "_recurring", recurring_with_count)
    for n_copies in (500, 1000):
        cleaned = collect_cleaned_texts(
            spark,
            enumerate(make_near_duplicates(random.Random(2), n_copies, 100, 0.02)),
        )
        assert sum(map(bool, cleaned.values())) < 0.06 * n_copies
    assert 1.8 < row_counts[1000] / row_counts[500] < 2.2


def test_drop_remnants_removes_only_duplicate_documents(spark):
    (passage,), (story,) = (
        make_near_duplicates(random.Random(seed), 1, 60, 0) for seed in (1, 2)
    )
    rows = [(doc_id, f"{story}\n{name}") for doc_id, name in enumerate(NAMES)]
    rows += [
        (10, f"{passage}\n{'long ' * 200}"),
        *((11 + n, passage) for n in range(5)),
    ]
    rows += [(20 + n, f"{name}\nAll rights reserved") for n, name in enumerate(NAMES)]
    rows.append((30, dict(rows)[20]))
    cleaned = collect_cleaned_texts(spark, rows, keep_first=True, drop_remnants=True)
    assert (
        sorted(cleaned) == [0, *range(10, 16), *range(20, 26)]
        and cleaned[0] == rows[0][1]
    )


def test_sample_documents_match_brute_force(spark, sample_folder):
    documents = spark.read.parquet(f"{sample_folder}/documents.parquet")
    cleaned_rows = documents_without_boilerplate(spark, sample_folder).collect()
    assert {row.doc_id: row.text for row in cleaned_rows} == reference_clean_texts(
        dict(documents.select("doc_id", "text").collect()), by_line_subsets
    )
    assert (
        0
        < sum(row.n_dropped for row in cleaned_rows)
        < 0.2 * sum(row.n_lines for row in cleaned_rows)
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "word " * 100_000
    rows = [(1, None), (2, ""), (3, "menu\n" * 50_000 + "own")]
    rows += [
        (doc_id, f"menu\n{long_text}{name}") for doc_id, name in enumerate(NAMES, 10)
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS lines", "8 AS n_lines"
    )
    result_df = drop_template_lines(documents)
    assert result_df.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    assert sorted(result_df.collect()) == [
        (1, None, 7, 0, 0),
        (2, "", 7, 1, 0),
        (3, "own", 7, 50_001, 50_000),
        *((doc_id, "", 7, 2, 2) for doc_id in range(10, 16)),
    ]
    assert drop_template_lines(documents.limit(0)).collect() == []
