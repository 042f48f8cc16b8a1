"""Render conversations for training after a minimum-cost repair of their role sequence.

A valid conversation is an optional system message followed by one or more pairs of user and
assistant messages. Dynamic programming over that automaton finds the cheapest way to make a
conversation valid by merging turns, relabelling them and inserting empty ones.

Conversations are processed in parts of bounded size. Each part of a long conversation is reduced to
a state-to-state cost matrix. Running the same algorithm over those matrices determines the states
at the part boundaries, so the repair is optimal for the whole conversation. If there are too many
matrices for one task, they are combined in groups, recursively.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hearthcast.llm.frames import quoted_col, to_valid_utf8
from hearthcast.operators.running import with_running_aggregates
from hearthcast.sources.scratch import checkpoint, prepare_lookup_table

ROLES = ("system", "user", "assistant")
# Common aliases for the three roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# A state is the role of the last message. A turn's label is one of the roles, or unknown.
_SYSTEM, _USER, _ASSISTANT, _START = range(4)
_UNKNOWN = 3
_ALLOWED_TRANSITIONS = {
    _START: (_SYSTEM, _USER),
    _SYSTEM: (_USER,),
    _USER: (_ASSISTANT,),
    _ASSISTANT: (_USER,),
}
_CLOSING_ROLES = {_SYSTEM: (_USER, _ASSISTANT), _USER: (_ASSISTANT,), _ASSISTANT: ()}

_BOUNDARY_COLS = ("part", "first_state", "last_state")
_PART_KEY = ["chat", "part"]
# Every this many bytes of text count as one extra turn, so parts with long texts hold fewer turns.
_BYTES_PER_SORT_KEY = 1 << 14
# The edits applied to a turn, and the prefix and suffix rendered around its text.
_EDIT_TYPE = pa.struct(
    {
        **dict.fromkeys(("role", "lead", "trail"), pa.string()),
        **dict.fromkeys(("is_merged", "is_relabelled"), pa.bool_()),
        **dict.fromkeys(("n_inserted", "cost"), pa.int64()),
    }
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit. `label_unknown` applies when assigning a role to a turn without one."""

    merge: int = 2
    relabel: int = 3
    insert: int = 3
    label_unknown: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each message, and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = 256,
) -> DataFrame:
    """Repair and render conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per turn, for conversations of any length. Concatenating `text` in order of the
    zero-based `position` gives the rendered conversation. Each row holds its turn's message, plus
    any empty messages inserted before it or after the final turn; only merged turns share a
    message. Rows also include the repaired `role`, the edits (`is_merged`, `is_relabelled`,
    `n_inserted`), their `cost`, and `reply_span`, the code point offsets of the assistant's text
    for loss masking.

    Turns are ordered by number, nulls last, with ties broken by role and then by text checksum.
    Rows that match on all of these are deduplicated. Role matching ignores case and surrounding
    spaces, and a null or unknown role is assigned whichever role fits. Null text is treated as
    empty; text is never truncated or escaped. Rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input returns no rows. `part_turns` limits how much a task
    processes at once and does not affect the repair cost.
    """
    if part_turns < 2:
        raise ValueError("A part must have room for two turns")
    automaton = _RepairAutomaton(costs, template)
    keyed = _with_sort_keys(turns)
    long_turns = _split_long_chats(keyed, part_turns)
    parts = (
        keyed.join(
            prepare_lookup_table(long_turns.drop("position")), ["chat", "place"], "left"
        )
        .fillna({"part": 0})
        .groupBy(*_PART_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("place", "text"))).alias("turns"))
        .join(
            _plan_part_boundaries(long_turns, automaton, part_turns), _PART_KEY, "left"
        )
        .fillna({"start": 0, "first_state": _START, "goes_on": False})
        .withColumn(
            "edits",
            _compute_edits(automaton, F.col("turns.place.label"), F.col("goes_on")),
        )
    )
    exploded_turns = F.posexplode(F.arrays_zip("turns", "edits")).alias("at", "one")
    text = F.col("one.turns.text")
    edit = F.col("one.edits")
    start = F.length(edit.lead).cast("long")
    span = F.struct(start.alias("start"), (start + F.length(text)).alias("end"))
    return parts.select("chat", "start", exploded_turns).select(
        "chat.conv_id",
        (F.col("start") + F.col("at")).alias("position"),
        "one.turns.place.turn",
        "one.edits.role",
        F.concat(edit.lead, text, edit.trail).alias("text"),
        F.when((edit.role == ROLES[_ASSISTANT]) & (text != ""), span).alias(
            "reply_span"
        ),
        *(
            f"one.edits.{name}"
            for name in ("is_merged", "is_relabelled", "n_inserted", "cost")
        ),
    )


def _with_sort_keys(turns: DataFrame) -> DataFrame:
    """Return each turn's `chat` key, its `text`, and its sort key within the chat, `place`."""
    role_name = F.lower(F.trim(quoted_col("role").cast("string")))
    label = F.lit(_UNKNOWN)
    for role_index, role in enumerate(ROLES):
        accepted_names = [
            role,
            *(alias for alias in ROLE_ALIASES if ROLE_ALIASES[alias] == role),
        ]
        label = F.when(role_name.isin(accepted_names), role_index).otherwise(label)
    text = F.coalesce(to_valid_utf8("text"), F.lit(""))
    turn = quoted_col("turn").cast("long")
    sort_key = F.struct(
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        label.alias("label"),
        F.xxhash64(text).alias("checksum"),
    )
    return turns.select(
        F.struct("conv_id").alias("chat"), sort_key.alias("place"), text.alias("text")
    )


def _split_long_chats(df: DataFrame, part_turns: int) -> DataFrame:
    """Assign a `position` and `part` to each distinct turn of chats that exceed one part."""
    size = F.least(
        F.floor(F.octet_length("text") / _BYTES_PER_SORT_KEY) + 1, F.lit(part_turns)
    )
    turn_sizes = df.select("chat", "place", size.alias("size"))
    totals = turn_sizes.groupBy("chat").agg(F.sum("size").alias("total"))
    long_chats = prepare_lookup_table(
        totals.where(F.col("total") > part_turns).select("chat")
    )
    ranked = with_running_aggregates(
        turn_sizes.join(long_chats, "chat", "left_semi").distinct(),
        ["chat"],
        ["place"],
        position=(F.sum, F.lit(1)),
        taken=(F.sum, F.col("size")),
    ).fillna({"position": 0, "taken": 0})
    part = F.expr(f"taken DIV {part_turns}").alias("part")
    return checkpoint(ranked.select("chat", "place", "position", part))


def _plan_part_boundaries(
    long_turns: DataFrame, automaton: _RepairAutomaton, group_size: int
) -> DataFrame:
    """Compute each part's `start` position and boundary states.

    `goes_on` is true if the part's last message continues into the next part.
    """

    @F.arrow_udf("array<double>")
    def compute_part_costs(labels: pa.Array) -> pa.Array:
        return pa.array(
            [_compose_cost_matrices(automaton.steps[part.as_py()]) for part in labels]
        )

    labels = F.sort_array(F.collect_list("place"))["label"].alias("labels")
    parts = long_turns.groupBy(*_PART_KEY).agg(F.min("position").alias("start"), labels)
    part_costs = checkpoint(parts.withColumn("costs", compute_part_costs("labels")))
    planned = checkpoint(
        part_costs.drop("costs").join(
            _compute_boundary_states(part_costs, automaton, group_size), _PART_KEY
        )
    )
    first_merged = _compute_edits(automaton, F.col("labels"), F.lit(False))[
        0
    ].is_merged.alias("goes_on")
    next_parts = planned.select("chat", (F.col("part") - 1).alias("part"), first_merged)
    return planned.drop("labels").join(next_parts, _PART_KEY, "left")


def _compute_edits(
    automaton: _RepairAutomaton, labels: Column, continues: Column
) -> Column:
    """Compute an `_EDIT_TYPE` struct per turn of a part. Python receives only roles, never text."""

    @F.arrow_udf(from_arrow_type(pa.list_(_EDIT_TYPE)))
    def plan_edits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_edits = lru_cache(256)(automaton.edits)
        for parts in batches:
            for start in range(0, len(parts), 256):
                chunk = map(dict.values, parts[start : start + 256].to_pylist())
                yield pa.array(
                    [
                        get_edits(tuple(part_labels), *boundary)
                        for part_labels, *boundary in chunk
                    ],
                    pa.list_(_EDIT_TYPE),
                )

    return plan_edits(
        F.struct(
            labels.alias("labels"), *_BOUNDARY_COLS[1:], continues.alias("goes_on")
        )
    )


def _compute_boundary_states(
    part_costs: DataFrame, automaton: _RepairAutomaton, group_size: int
) -> DataFrame:
    """Compute the `_BOUNDARY_COLS` of each `chat` from the `costs` of each `part`.

    `last_state` is null for the final part of a chat.
    """

    def to_matrices(group: pa.ListScalar) -> np.ndarray:
        return group.values.flatten().to_numpy().reshape(-1, 4, 4)

    @F.arrow_udf("array<double>")
    def compute_group_costs(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_compose_cost_matrices(to_matrices(group)) for group in groups]
        )

    @F.arrow_udf("array<struct<first_state: long, last_state: long>>")
    def resolve_boundaries(
        groups: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        boundaries = []
        for group, first, last in zip(
            groups, first_states.to_pylist(), last_states.to_pylist()
        ):
            states = [
                first,
                *automaton.cheapest_path(to_matrices(group), first, last)[:-1],
                last,
            ]
            boundaries.append(list(pairwise(states)))
        return pa.array(
            boundaries,
            pa.list_(pa.struct(dict.fromkeys(_BOUNDARY_COLS[1:], pa.int64()))),
        )

    ordered_costs = F.sort_array(F.collect_list(F.struct("part", "costs")))["costs"]
    groups = (
        part_costs.groupBy("chat", F.expr(f"part DIV {group_size}").alias("group"))
        .agg(ordered_costs.alias("members"))
        .withColumnRenamed("group", "part")
    )
    if part_costs.where(F.col("part") >= group_size).isEmpty():
        outer_states = {
            "first_state": F.lit(_START),
            "last_state": F.lit(None).cast("long"),
        }
        groups = groups.withColumns(outer_states)
    else:
        group_costs = checkpoint(
            groups.select("chat", "part", compute_group_costs("members").alias("costs"))
        )
        groups = groups.join(
            _compute_boundary_states(group_costs, automaton, group_size),
            ["chat", "part"],
        )
    inner_states = F.posexplode(
        resolve_boundaries("members", *_BOUNDARY_COLS[1:])
    ).alias("at", "states")
    return groups.select("chat", "part", inner_states).select(
        "chat", (F.col("part") * group_size + F.col("at")).alias("part"), "states.*"
    )


def _compose_cost_matrices(matrices: np.ndarray) -> np.ndarray:
    """Return the min-plus product of the 4 x 4 cost matrices, flattened to 16 values."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices
    ).ravel()


class _RepairAutomaton:
    """Weighted automaton for role repair. Each turn label has a 4 x 4 transition cost matrix."""

    def __init__(self, costs: RepairCosts, template: ChatTemplate) -> None:
        self._template = template
        # Maps (state, role) to the empty messages to insert, or None to merge with the last one.
        self._bridges: dict[tuple[int, int], tuple[int, ...] | None] = {}
        self.steps = np.full((4, 4, 4), np.inf)
        for state, next_roles in _ALLOWED_TRANSITIONS.items():
            insertions = {
                role: (filler,)
                for filler in next_roles
                for role in _ALLOWED_TRANSITIONS[filler]
            }
            insertions |= dict.fromkeys(next_roles, ())
            if state != _START and (
                state not in insertions or costs.merge <= costs.insert
            ):
                insertions[state] = None
            for role, inserted in insertions.items():
                self._bridges[state, role] = inserted
                edit_cost = (
                    costs.merge if inserted is None else costs.insert * len(inserted)
                )
                self.steps[:, state, role] = edit_cost + costs.relabel
                self.steps[_UNKNOWN, state, role] = edit_cost + costs.label_unknown
                self.steps[role, state, role] = edit_cost
        self._ending = np.full(4, np.inf)
        for state, missing_roles in _CLOSING_ROLES.items():
            self._ending[state] = costs.insert * len(missing_roles)

    def cheapest_path(
        self, steps: np.ndarray, first_state: int, last_state: int | None
    ) -> list[int]:
        """Return the state after each step on the minimum-cost (Viterbi) path.

        If `last_state` is None, the conversation ends after the final step.
        """
        costs = np.where(np.arange(4) == first_state, 0, np.inf)
        backpointers = np.empty((len(steps), 4), np.int8)
        for predecessors, step in zip(backpointers, steps):
            candidates = costs[:, None] + step
            predecessors[:], costs = candidates.argmin(axis=0), candidates.min(axis=0)
        states = [
            int((costs + self._ending).argmin()) if last_state is None else last_state
        ]
        for predecessors in backpointers[:0:-1]:
            states.append(int(predecessors[states[-1]]))
        return states[::-1]

    def edits(
        self,
        labels: Sequence[int],
        first_state: int,
        last_state: int | None,
        continues: bool,
    ) -> list[tuple]:
        """Return an `_EDIT_TYPE` tuple per turn. Messages stay open if the next turn is merged."""
        roles = self.cheapest_path(self.steps[list(labels)], first_state, last_state)
        states = [first_state, *roles[:-1]]
        insertions = [self._bridges[transition] for transition in zip(states, roles)]
        merged = [*(inserted is None for inserted in insertions), continues]
        turn_edits = []
        for i, (label, state, role) in enumerate(zip(labels, states, roles)):
            before = insertions[i] or ()
            after = ()
            cost = self.steps[label, state, role]
            if last_state is None and i == len(roles) - 1:
                after = _CLOSING_ROLES[role]
                cost = cost + self._ending[role]
            prefix = (
                self._template.joiner
                if merged[i]
                else self._empty(before) + self._open(role)
            )
            suffix = (
                "" if merged[i + 1] else self._template.closing + self._empty(after)
            )
            changes = merged[i], label != role, len(before + after), int(cost)
            turn_edits.append((ROLES[role], prefix, suffix, *changes))
        return turn_edits

    def _open(self, role: int) -> str:
        return self._template.opening.replace("{role}", ROLES[role])

    def _empty(self, roles: Sequence[int]) -> str:
        return "".join(self._open(role) + self._template.closing for role in roles)
