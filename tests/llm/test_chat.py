"""Tests for chat role repair and rendering. All chat turns are synthetic."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from hearthcast.llm.chat import ROLES, ChatTemplate, RepairCosts, format_chats

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(opening="<{role}>", closing=".", joiner="+")
VALID_CHAT_PATTERN = re.compile(r"(<system>[^<]*\.)?(<user>[^<]*\.<assistant>[^<]*\.)+")


def make_turns(conv_id, roles):
    return [(conv_id, turn, role, f"t{turn}") for turn, role in enumerate(roles)]


def collect_rows_by_chat(spark, rows, **options):
    rows_by_chat = defaultdict(list)
    result = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), template=SHORT_TEMPLATE, **options
    )
    for row in sorted(result.collect(), key=lambda row: row.position):
        assert row.position == len(rows_by_chat[row.conv_id])
        rows_by_chat[row.conv_id].append(row)
    return rows_by_chat


def concat_text(rows):
    return "".join(row.text for row in rows)


def total(rows, column):
    return sum(row[column] for row in rows)


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost over all in-order assignments of turns to a valid chat's messages."""
    candidate_costs = []
    for prefix in ([], ["system"]):
        for n_exchanges in range(1, len(roles) + 1):
            messages = prefix + ["user", "assistant"] * n_exchanges
            for assignment in itertools.combinations_with_replacement(
                range(len(messages)), len(roles)
            ):
                n_used = len(set(assignment))
                mismatched = [
                    role
                    for role, index in zip(roles, assignment)
                    if role != messages[index]
                ]
                label_cost = sum(
                    costs.relabel if role else costs.label_unknown
                    for role in mismatched
                )
                edit_cost = costs.merge * (len(roles) - n_used) + costs.insert * (
                    len(messages) - n_used
                )
                candidate_costs.append(label_cost + edit_cost)
    return min(candidate_costs)


def test_each_edit_type_produces_expected_text_and_cost(spark):
    cases = {
        ("system", "user", "assistant"): ("<system>t0.<user>t1.<assistant>t2.", 0),
        ("user", "user", "assistant"): ("<user>t0+t1.<assistant>t2.", 2),
        ("user", "user"): ("<user>t0.<assistant>t1.", 3),
        ("assistant",): ("<user>.<assistant>t0.", 3),
        ("user", "assistant", "user"): (
            "<user>t0.<assistant>t1.<user>t2.<assistant>.",
            3,
        ),
        (" Human ", None, "narrator", "BOT"): (
            "<user>t0.<assistant>t1.<user>t2.<assistant>t3.",
            2,
        ),
    }
    actual = collect_rows_by_chat(
        spark, [row for case in enumerate(cases) for row in make_turns(*case)]
    )
    assert [(concat_text(actual[n]), total(actual[n], "cost")) for n in range(6)] == [
        *cases.values()
    ]


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, relabel=4, insert=1)]
)
def test_repair_is_valid_and_has_minimum_cost(spark, costs):
    chats = [
        roles
        for n in (1, 2, 3, 4)
        for roles in itertools.product([*ROLES, None], repeat=n)
    ]
    rows = [row for chat in enumerate(chats) for row in make_turns(*chat)]
    actual = collect_rows_by_chat(spark, rows, costs=costs)
    for conv_id, roles in enumerate(chats):
        turns = actual[conv_id]
        text = concat_text(actual[conv_id])
        assert VALID_CHAT_PATTERN.fullmatch(text)
        assert re.findall(r"t\d", text) == [f"t{turn}" for turn in range(len(roles))]
        assert total(turns, "cost") == brute_force_min_cost(roles, costs)
        assert total(turns, "is_merged") == text.count("+")
        assert total(turns, "n_inserted") == text.count(">.")
        for original_role, row in zip(roles, turns, strict=True):
            assert row.is_relabelled == (original_role != row.role)
            reply = row.reply_span and row.text[slice(*row.reply_span)]
            assert reply == (f"t{row.turn}" if row.role == "assistant" else None)


def test_returns_one_row_per_turn_across_chat_sizes_with_sparse_turn_numbers(spark):
    chats_by_size = {
        size: list(enumerate(["user", "assistant"] * (size // 2)))
        for size in (2, 256, 258)
    }
    rows = [
        (size, 1000 * n, role, "x")
        for size in chats_by_size
        for n, role in chats_by_size[size]
    ]
    for size, turns in collect_rows_by_chat(spark, rows).items():
        expected = [(1000 * n, f"<{role}>x.") for n, role in chats_by_size.pop(size)]
        assert [(row.turn, row.text) for row in turns] == expected
    assert not chats_by_size


def test_splitting_long_chats_preserves_repair_cost(spark, either_join):
    rng = random.Random(2)
    rows = make_turns(1, rng.choices([*ROLES, None], k=600))
    rows += [
        (2, rng.choice([-3, 7, None]), rng.choice(ROLES), f"t{n}") for n in range(300)
    ]
    rows += [
        (3, n, rng.choice(ROLES), f"t{n}" + "x" * 20_000 * (n % 9)) for n in range(30)
    ]
    unsplit, split = (
        collect_rows_by_chat(spark, rows, part_turns=size) for size in (1000, 8)
    )
    for conv_id in (1, 2, 3):
        texts = [concat_text(result[conv_id]) for result in (unsplit, split)]
        assert total(split[conv_id], "cost") == total(unsplit[conv_id], "cost")
        assert VALID_CHAT_PATTERN.fullmatch(texts[1]) and ".+" not in texts[1]
        assert re.findall(r"t\d+", texts[1]) == re.findall(r"t\d+", texts[0])


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é" * 1_000_000
    rows = [(1, 0, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    rows += [
        (2, None, "assistant", long_text),
        (2, 5, "user", None),
        (None, None, None, ""),
    ]
    actual = collect_rows_by_chat(spark, rows)
    assert concat_text(actual[1]) == "<user>a.<assistant>b."
    assert concat_text(actual[2]) == f"<user>.<assistant>{long_text}."
    assert concat_text(actual[None]) == "<user>.<assistant>."


def test_handles_extra_columns_and_empty_input(spark):
    turns_df = spark.createDataFrame(make_turns(1, ["user", "assistant"]), TURNS_SCHEMA)
    wide_df = turns_df.selectExpr(
        "*", "1 AS key", "2 AS label", "3 AS part", "4 AS cost"
    )
    expected = [
        "<|im_start|>user\nt0<|im_end|>\n",
        "<|im_start|>assistant\nt1<|im_end|>\n",
    ]
    actual = sorted(format_chats(wide_df).select("position", "text", "cost").collect())
    assert actual == [(*row, 0) for row in enumerate(expected)]
    assert format_chats(turns_df.limit(0)).collect() == []
