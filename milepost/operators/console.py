"""Operator commands: ``query``, ``select`` or ``deselect``, followed by a predicate.

Commands are compiled to column expressions, so a whole batch is evaluated in one pass over the
vehicles. Long sessions are processed in batches of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import rules
from milepost.functions.predicates import CONJUNCTION_PATTERN, Predicate
from milepost.functions.text import trimmed
from milepost.storage.scratch import pin

STATUS_BY_VERB = {"select": rules.SELECTED, "deselect": rules.NORMAL}
COMMANDS_PER_PASS = 100

_COMMAND_PATTERN = rf"\A((?i:query|select|deselect))\s+({CONJUNCTION_PATTERN})\z"


@dataclass(frozen=True)
class Command:
    """One well-formed console line."""

    line_id: int
    issued_micros: int
    verb: str
    predicate: Predicate


def parse_commands(lines: DataFrame) -> DataFrame:
    """Parse each line into ``verb`` and ``predicate``, both null unless it is ``well_formed``."""
    verb, predicate = (
        F.nullif(F.regexp_extract(trimmed("line"), _COMMAND_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = lines.withColumns({"verb": F.lower(verb), "predicate": predicate})
    return parsed.withColumn("well_formed", F.col("verb").isNotNull())


def filter_status_commands(parsed: DataFrame) -> DataFrame:
    """Return only the ``select`` and ``deselect`` commands."""
    return parsed.filter(F.col("verb").isin(*STATUS_BY_VERB))


def iter_command_batches(
    parsed: DataFrame, batch_size: int = COMMANDS_PER_PASS
) -> Iterator[list[Command]]:
    """Yield batches of well-formed commands in ``line_id`` order."""
    ordered = parsed.filter("well_formed").orderBy("line_id")
    rows = ordered.select("line_id", F.unix_micros("issued_at"), "verb", "predicate")
    commands = (
        Command(*row[:3], Predicate(row.predicate)) for row in rows.toLocalIterator()
    )
    while batch := list(islice(commands, batch_size)):
        yield batch


def count_matches(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return whether each line is accepted and how many entries it would match."""
    parse_results = parsed.select(
        "line_id", F.col("well_formed").alias("accepted"), "verb"
    )
    counts = [
        _count_batch_matches(batch, entries) for batch in iter_command_batches(parsed)
    ]
    if not counts:
        return parse_results.withColumn("matches", F.lit(None).cast("bigint"))
    return parse_results.join(reduce(DataFrame.union, counts), "line_id", "left")


def replay_commands(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each entry's final ``status``, number of ``changes`` and last matching line."""
    state = entries.withColumns(
        {"changes": F.lit(0), "last_line_id": F.lit(None).cast("bigint")}
    )
    for batch_idx, batch in enumerate(
        iter_command_batches(filter_status_commands(parsed))
    ):
        state = _apply_commands(batch, pin(state) if batch_idx else state)
    return state.select("vin", "status", "changes", "last_line_id")


def _line_id(command: Command) -> Column:
    return F.lit(command.line_id).cast("bigint").alias("line_id")


def _count_batch_matches(batch: list[Command], entries: DataFrame) -> DataFrame:
    counts = [
        F.struct(
            _line_id(command), F.count_if(command.predicate.holds()).alias("matches")
        )
        for command in batch
    ]
    return entries.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _apply_commands(batch: list[Command], state: DataFrame) -> DataFrame:
    """Apply a batch of commands, in order, to each row's state."""
    state_cols = ["status", "changes", "last_line_id"]

    def apply_step(acc: Column, step: Column) -> Column:
        is_match = F.coalesce(
            F.try_element_at(step["hits_once_set"], acc["status"]), step["hits_now"]
        )
        changed = ~acc["status"].eqNullSafe(step["sets"])
        updated = F.struct(
            step["sets"].alias("status"),
            (acc["changes"] + changed.cast("int")).alias("changes"),
            step["line_id"].alias("last_line_id"),
        )
        return F.when(is_match, updated).otherwise(acc)

    final_state = F.aggregate(
        F.array(*map(_match_by_status, batch)), F.struct(*state_cols), apply_step
    )
    passthrough_cols = [name for name in state.columns if name not in state_cols]
    return state.withColumn("outcome", final_state).select(
        *passthrough_cols, "outcome.*"
    )


def _match_by_status(command: Command) -> Column:
    """Precompute whether a command matches a row under its current and each settable status."""
    status_matches = [
        column
        for status in STATUS_BY_VERB.values()
        for column in (F.lit(status), command.predicate.holds(status))
    ]
    return F.struct(
        _line_id(command),
        F.lit(STATUS_BY_VERB[command.verb]).alias("sets"),
        command.predicate.holds().alias("hits_now"),
        F.create_map(*status_matches).alias("hits_once_set"),
    )
