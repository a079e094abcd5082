"""Tests for chat role repair, checked against exhaustive search. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import product

from milepost.llm import chat
from milepost.llm.chat import RepairCosts, ChatTemplate, format_conversations
from milepost.llm.queries import formatted_chats
from milepost.llm.tables import read_table
from tests.building import make_df
from tests.comparing import collect_records, values
from tests.llm.corpus import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="{role}(", closing=")", joiner="+")
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
VALID_ROLE_SEQUENCES = [
    "".join([system, "ua", *rest])
    for system in ("", "s")
    for length in range(5)
    for rest in product(("ua", "ta"), repeat=length)
]


def min_alignment_cost(roles, costs=RepairCosts()):
    """Return the minimum cost of aligning ``roles`` with any valid role sequence."""

    @cache
    def align(input_roles, target_roles, current_role):
        if not input_roles:
            return costs.insert * len(target_roles)

        def get_label_cost(role_initial):
            return (
                costs.label
                if input_roles[0] is None
                else costs.relabel * (input_roles[0][0] != role_initial)
            )

        candidate_costs = []
        if current_role:
            candidate_costs.append(
                costs.merge
                + get_label_cost(current_role)
                + align(input_roles[1:], target_roles, current_role)
            )
        if target_roles:
            candidate_costs.append(
                get_label_cost(target_roles[0])
                + align(input_roles[1:], target_roles[1:], target_roles[0])
            )
            candidate_costs.append(
                costs.insert + align(input_roles, target_roles[1:], target_roles[0])
            )
        return min(candidate_costs)

    return min(
        align(tuple(roles), target_roles, "") for target_roles in VALID_ROLE_SEQUENCES
    )


def make_conversations(spark, sequences):
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]
    return make_df(spark, rows, TURN_SCHEMA).repartition(3)


def test_repairs_all_short_sequences_at_minimum_cost(spark):
    roles = ("user", "assistant", "system", "tool", None)
    sequences = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    repaired_rows = collect_records(
        format_conversations(
            make_conversations(spark, sequences), template=COMPACT_TEMPLATE
        )
    )
    assert len(repaired_rows) == len(sequences)
    for row in repaired_rows:
        sequence = sequences[row["conv_id"]]
        assert row["repair_cost"] == min_alignment_cost(sequence)
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row["roles"]))
        assert re.findall(r"(\w+)\(", row["text"]) == row["roles"]
        assert re.findall(r"t\d", row["text"]) == [
            f"t{turn}" for turn in range(len(sequence))
        ]


def test_chooses_merge_insert_or_relabel_by_cost(spark):
    sequences = [["user", "user", "assistant"], ["assistant"], ["user", "user"]]
    repaired_df = format_conversations(
        make_conversations(spark, sequences), template=COMPACT_TEMPLATE
    )
    assert values(
        repaired_df, "conv_id", "text", "n_merged", "n_inserted", "n_relabelled"
    ) == [
        (0, "user(t0+t1)assistant(t2)", 1, 0, 0),
        (1, "user()assistant(t0)", 0, 1, 0),
        (2, "user(t0)assistant(t1)", 0, 0, 1),
    ]
    high_relabel_cost_df = format_conversations(
        make_conversations(spark, sequences[2:]),
        RepairCosts(relabel=9),
        COMPACT_TEMPLATE,
    )
    assert values(high_relabel_cost_df, "text") == [("user(t0+t1)assistant()",)]


def test_chunked_repair_matches_unchunked_repair(spark, either_join, monkeypatch):
    monkeypatch.setattr(chat, "PARTS_PER_TASK", 6)
    rng = random.Random(0)
    roles = ["user", "assistant", "system", "tool", None]
    turns = make_conversations(
        spark, [rng.choices(roles, k=length) for length in (2, 9, 40, 300)]
    )
    texts, costs = defaultdict(str), defaultdict(int)
    chunked_df = format_conversations(turns, part_bytes=700)
    chunked_rows = values(chunked_df, "conv_id", "part", "text", "repair_cost")
    for conv_id, _, text, cost in chunked_rows:
        texts[conv_id] += text
        costs[conv_id] += cost
    assert len(chunked_rows) > 100
    unchunked_rows = values(
        format_conversations(turns), "conv_id", "text", "repair_cost"
    )
    assert [
        (conv_id, texts[conv_id], costs[conv_id]) for conv_id in texts
    ] == unchunked_rows


def test_handles_null_duplicate_oversized_and_empty_input(spark):
    long_text = "x" * 3_000_000
    rows = [
        (None, 0, " Human ", "hi"),
        (None, None, "narrator", None),
        (1, 0, "assistant", "tied"),
        (1, 0, "user", "twice"),
        (1, 0, "user", "twice"),
        (2, 5, "user", long_text),
    ]
    turns = with_conflicting_columns(
        make_df(spark, rows, TURN_SCHEMA), "part", "key", "bytes"
    )
    assert values(
        format_conversations(turns, template=COMPACT_TEMPLATE),
        "conv_id",
        "part",
        "text",
    ) == [
        (None, 0, "user(hi)assistant()"),
        (1, 0, "user(twice)assistant(tied)"),
        (2, 0, f"user({long_text})assistant()"),
    ]
    assert format_conversations(turns.limit(0)).isEmpty()


def test_assistant_spans_cover_assistant_text(spark):
    rows = [(0, 0, "user", "😀?"), (0, 1, "assistant", "é"), (0, 2, "gpt", "more")]
    (row,) = collect_records(format_conversations(make_df(spark, rows, TURN_SCHEMA)))
    text, spans = row["text"], row["assistant_spans"]
    assert (
        text
        == "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\né\n\nmore<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["é", "more"]


def test_repairs_recorded_conversations_and_preserves_all_turns(spark, small_dir):
    chats = {
        row["conv_id"]: row
        for row in collect_records(formatted_chats(spark, small_dir))
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row["roles"]))
        for row in chats.values()
    )
    for turn in collect_records(read_table(spark, small_dir, "conversations")):
        assert turn["text"] in chats[turn["conv_id"]]["text"]
