"""Minimum-cost repair of conversation roles, and rendering with a chat template.

A valid conversation has an optional system turn, then alternating user and assistant turns, and
ends with the assistant; a tool may respond to the assistant. Each turn is kept, relabelled or
merged into the previous one, with empty turns inserted before it where required. Dynamic
programming over this state machine finds the cheapest repair, breaking ties in favour of leaving
earlier turns unchanged.

A conversation too large for one task is split into parts. Each part is summarised by the cost of
getting from each entry state to each exit state. The same search runs over these summaries, and
each part is rendered between its chosen boundary states. The result matches an unsplit search.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.operators.joins import LookupTable
from milepost.operators.ordering import Ordering
from milepost.storage.scratch import pin

START, END, UNKNOWN = "start", "end", "unknown"
ROLES = ("user", "assistant", "system", "tool")

# State machine: maps each state (the previous turn's role) to the states that may follow it.
ALLOWED_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}
# Common alternative role names.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}

PARTS_PER_TASK = 4_096

_BYTES_PER_TURN = 256
_PART_KEYS = ["key", "part"]
_SUMMARY_SCHEMA = "crossings array<struct<entry: string, exit: string, cost: long>>"
_ROUTE_SCHEMA = "route array<struct<part: long, entry: string, exit: string>>"
_RENDERED_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start: int, end: int>>, "
    "n_merged long, n_relabelled long, n_inserted long, repair_cost long"
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit operation. ``label`` is the cost of assigning a missing or unknown role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    label: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


class Transition(NamedTuple):
    """A transition that consumes one turn, or a whole part, and ends in ``state``."""

    state: str
    cost: int
    inserted: tuple[str, ...] = ()
    merges: bool = False


TransitionTable = dict[str, list[Transition]]


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 2**20,
) -> DataFrame:
    """Repair and render conversation turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per ``conv_id`` and ``part``. A conversation of up to ``part_bytes`` has only
    part 0; for a longer one, concatenate the parts in order to get the full text. Each row has the
    ``text``, the ``roles`` of the turns that start in it, the ``assistant_spans`` to train on (as
    code point offsets), the edit counts and their ``repair_cost``.

    Roles are trimmed and case-insensitive; the repair assigns null and unknown ones. Null text is
    treated as empty, and a turn's text is never split. Null turn numbers sort last, and ties are
    broken by role in ``ROLES`` order, then by text hash. Rows are deduplicated. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives an empty result.
    """
    moves = {role: _build_transitions(role, costs) for role in (*ROLES, UNKNOWN, END)}
    turns = _normalise_turns(turns)
    conversation_sizes = turns.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized_keys = LookupTable(
        pin(conversation_sizes.where(F.col("bytes") > part_bytes).select("key")),
        ["key"],
    )
    short_turns, long_turns = (
        oversized_keys.join_to(turns, how, spread_by=["place", "tie"])
        for how in ("left_anti", "left_semi")
    )

    short_conversations = _collect_turns(
        short_turns.withColumn("part", F.lit(0).cast("long"))
    )
    parts = short_conversations.withColumns({"entry": F.lit(START), "exit": F.lit(END)})
    long_turns = pin(long_turns.distinct())
    if not long_turns.isEmpty():
        parts = parts.unionByName(
            _split_long_conversations(long_turns, moves, part_bytes)
        )
    return _map_rows(
        parts, ["conv_id", "part"], partial(_render, moves, template), _RENDERED_SCHEMA
    )


def find_min_cost_paths(
    entry: str, steps: Iterable[TransitionTable]
) -> dict[str, tuple[int, list[Transition]]]:
    """Return the minimum cost and its path from ``entry`` to each reachable final state.

    Ties go to the path whose first differing transition is listed earlier. The result follows the
    same order, so it can be reused as the transitions of a single combined step.
    """
    frontier: dict[str, tuple[int, tuple]] = {entry: (0, ())}
    for transitions in steps:
        next_frontier: dict[str, tuple[int, tuple]] = {}
        for state, (cost, backpointer) in frontier.items():
            for transition in transitions[state]:
                if (
                    cost + transition.cost
                    < next_frontier.get(transition.state, (math.inf,))[0]
                ):
                    next_frontier.pop(transition.state, None)
                    next_frontier[transition.state] = cost + transition.cost, (
                        transition,
                        backpointer,
                    )
        frontier = next_frontier
    return {
        state: (cost, _backtrack(backpointer))
        for state, (cost, backpointer) in frontier.items()
    }


def _backtrack(backpointer: tuple) -> list[Transition]:
    transitions = []
    while backpointer:
        transition, backpointer = backpointer
        transitions.append(transition)
    return transitions[::-1]


def _build_transitions(role: str, costs: RepairCosts) -> TransitionTable:
    """Map each state to the transitions that consume a turn with this role, cheapest first."""

    def iter_transitions(state: str) -> Iterator[Transition]:
        for target, inserted in _find_shortest_insertions(state).items():
            if (target == END) != (role == END):
                continue
            label_cost = (
                0
                if target == role
                else costs.label if role == UNKNOWN else costs.relabel
            )
            yield Transition(
                target, label_cost + costs.insert * len(inserted), inserted
            )
        if state != START and role != END:
            label_cost = (
                0
                if state == role
                else costs.label if role == UNKNOWN else costs.relabel
            )
            yield Transition(state, label_cost + costs.merge, merges=True)

    return {
        state: sorted(iter_transitions(state), key=lambda transition: transition.cost)
        for state in ALLOWED_TRANSITIONS
    }


def _find_shortest_insertions(state: str) -> dict[str, tuple[str, ...]]:
    """Map each role reachable from ``state`` to the shortest sequence of turns to insert first."""
    insertions, queue = {}, [(state, ())]
    for current, path in queue:
        for role in ALLOWED_TRANSITIONS.get(current, ()):
            if role not in insertions:
                insertions[role] = path
                queue.append((role, (*path, role)))
    return insertions


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Normalise roles and text, and derive a non-null ``key``, sort columns and a size in bytes."""
    canonical_roles = {**dict(zip(ROLES, ROLES)), **_ROLE_ALIASES}
    role_map = F.map_from_arrays(
        F.lit(list(canonical_roles)), F.lit(list(canonical_roles.values()))
    )
    role = F.coalesce(
        F.try_element_at(role_map, F.lower(F.trim("role"))), F.lit(UNKNOWN)
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return turns.select(
        F.to_json(F.struct("conv_id")).alias("key"),
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("place"),
        F.array_position(F.lit([*ROLES, UNKNOWN]), role).alias("precedence"),
        F.xxhash64(text).alias("tie"),
        role.alias("role"),
        text.alias("text"),
        (F.octet_length(text).cast("long") + _BYTES_PER_TURN).alias("bytes"),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("place", "precedence", "tie", "role", "text"))
    )
    parts = turns.groupBy("key", "conv_id", "part").agg(sorted_turns.alias("turns"))
    roles = F.col("turns.role").alias("roles")
    texts = F.col("turns.text").alias("texts")
    return parts.select("key", "conv_id", "part", roles, texts)


def _split_long_conversations(
    turns: DataFrame, moves: dict[str, TransitionTable], part_bytes: int
) -> DataFrame:
    """Split long conversations into parts, each with its optimal entry and exit states."""
    ordering = Ordering.fit(turns, ["place", "precedence", "tie"], "key")
    with_offsets = ordering.with_running_sum(turns, "upto", F.col("bytes"))
    part_index = F.call_function(
        "div", F.col("upto") - F.col("bytes"), F.lit(part_bytes)
    )
    parts = pin(_collect_turns(with_offsets.withColumn("part", part_index)))

    def summarise_part(part: dict) -> dict:
        return _summarise_transitions([moves[role] for role in part["roles"]])

    summaries = _map_rows(
        parts.select(*_PART_KEYS, "roles"), _PART_KEYS, summarise_part, _SUMMARY_SCHEMA
    )
    return parts.join(_resolve_boundary_states(summaries, moves[END]), _PART_KEYS)


def _resolve_boundary_states(
    summaries: DataFrame, closing: TransitionTable
) -> DataFrame:
    """Find each part's ``entry`` and ``exit`` states.

    If there are too many parts for one task, runs of consecutive parts are summarised recursively.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "crossings")))
    runs = summaries.groupBy("key", F.floor(F.col("part") / PARTS_PER_TASK)).agg(
        sorted_parts
    )
    runs = pin(runs.toDF(*_PART_KEYS, "parts"))
    if runs.where(F.col("part") > 0).isEmpty():
        runs = runs.withColumns({"entry": F.lit(START), "exit": F.lit(END)})
    else:
        run_summaries = _map_rows(
            runs,
            _PART_KEYS,
            lambda run: _summarise_transitions(_to_transition_tables(run["parts"])),
            _SUMMARY_SCHEMA,
        )
        runs = runs.join(_resolve_boundary_states(run_summaries, closing), _PART_KEYS)
    routes = _map_rows(runs, ["key"], partial(_find_best_route, closing), _ROUTE_SCHEMA)
    return routes.select("key", F.inline("route"))


def _summarise_transitions(steps: list[TransitionTable]) -> dict:
    path_costs = [
        (entry, state, cost)
        for entry in ALLOWED_TRANSITIONS
        for state, (cost, _) in find_min_cost_paths(entry, steps).items()
    ]
    return {"crossings": path_costs}


def _to_transition_tables(parts: list[dict]) -> list[TransitionTable]:
    tables = [{state: [] for state in ALLOWED_TRANSITIONS} for _ in parts]
    for table, part in zip(tables, parts):
        for edge in part["crossings"]:
            table[edge["entry"]].append(Transition(edge["exit"], edge["cost"]))
    return tables


def _find_best_route(closing: TransitionTable, run: dict) -> dict:
    parts = run["parts"]
    entry_state = run["entry"]
    exit_state = run["exit"]
    _, path = find_min_cost_paths(
        entry_state, _to_transition_tables(parts) + [closing] * (exit_state == END)
    )[exit_state]
    states = [
        entry_state,
        *[transition.state for transition in path[: len(parts) - 1]],
        exit_state,
    ]
    return {"route": list(zip([part["part"] for part in parts], states, states[1:]))}


def _render(
    moves: dict[str, TransitionTable], template: ChatTemplate, part: dict
) -> dict:
    turns = list(zip(part["roles"], part["texts"])) + [(END, "")] * (
        part["exit"] == END
    )
    cost, path = find_min_cost_paths(part["entry"], [moves[role] for role, _ in turns])[
        part["exit"]
    ]
    state = part["entry"]
    fragments = []
    length = 0
    roles = []
    spans = []
    for transition, (_, text) in zip(path, turns):
        if transition.merges:
            markup = template.joiner
        else:
            new_roles = [*transition.inserted, transition.state]
            openings = [
                template.opening.format(role=role) * (role != END) for role in new_roles
            ]
            markup = template.closing * (state != START) + template.closing.join(
                openings
            )
            roles += [role for role in new_roles if role != END]
        fragments += markup, text
        state = transition.state
        length = length + len(markup) + len(text)
        if state == "assistant" and text:
            spans.append((length - len(text), length))
    return {
        "text": "".join(fragments),
        "roles": roles,
        "assistant_spans": spans,
        "n_merged": sum(transition.merges for transition in path),
        "n_relabelled": sum(
            transition.state != role for transition, (role, _) in zip(path, turns)
        ),
        "n_inserted": sum(len(transition.inserted) for transition in path),
        "repair_cost": cost,
    }


def _map_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    row_fn: Callable[[dict], dict],
    schema: str,
) -> DataFrame:
    """Apply ``row_fn`` to each row and return ``passthrough_cols`` plus the computed fields."""
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(map(row_fn, batch.to_pylist()))
            columns = pa.RecordBatch.from_pylist(results, arrow_schema).columns
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + columns,
                [*passthrough_cols, *result_schema.names],
            )

    return df.mapInArrow(
        process_batches,
        StructType([*df.select(*passthrough_cols).schema, *result_schema]),
    )
