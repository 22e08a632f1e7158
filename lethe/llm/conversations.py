"""Repair of damaged conversations by the fewest and mildest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Each row is kept, given the other role, or deleted, and empty
turns may be inserted; every edit has a price.  The cheapest way from each state
to the end is found backwards over a conversation's rows, but only the costs at
about every square root of its length are stored.  Walking forward, one stretch
at a time is computed again, and the first edit in ASCII order that stays on a
cheapest way is taken.

What passes through one task for a conversation is one byte for each of its rows,
as in the list of edits that it gets; texts stay spread over all tasks.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import isqrt
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.tables import keyed_rows, sized
from lethe.session import checkpoint

SPACES = " \t\n\v\f\r"
STRETCH_BITS = 14    # of row keys: up to 16,384 rows of a conversation are gathered at first
BATCH_ROWS = 1 << 16
FAULTS = ("blank", "duplicate", "truncated")  # code 0 is none
ROLES = ("system", "user", "assistant")       # by initial; code 0 is any other
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
_CODE = 65  # a row's byte is this + 4 * fault + role

# What may follow: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = (0, None, None, 0)  # cost of stopping in a state
_FAR = 1 << 30


def _turn_after(state: int) -> int:
    """The only turn that can be made after a state."""
    return ASSISTANT if state == USER else USER


def _edits(code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for one row in a state, in ASCII order."""
    fault, role = divmod(code - _CODE, 4)
    edits = [("D", DELETE, state)]
    if fault not in (1, 2):
        short = CUT_SHORT if fault == 3 else 0
        target = _turn_after(state)
        if role == target or (role == SYSTEM and state == START):
            edits.append(("K", KEEP + short, role))
        edits.append(("R", REROLE + short, target))
    return edits


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs to the end, when turns may be inserted before anything else."""
    costs = list(costs)
    for _ in range(2):  # from a state, at most two inserts lead to any that a made turn can reach
        costs = [min(costs[s], INSERT + costs[_turn_after(s)]) for s in range(4)]
    return tuple(costs)


_END = _with_inserts([_FAR if c is None else c for c in _ENDS])


@lru_cache(maxsize=None)
def _before(code: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The costs before a row, from those after it, less their smallest.

    Such differences take few values, so nearly all steps are found in the cache.
    """
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(code, s)) for s in range(4)])
    low = min(costs)
    return low, tuple(c - low for c in costs)


@lru_cache(maxsize=None)
def _step(code: int, state: int, here: tuple[int, ...], low: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first edits in ASCII order on a cheapest way past one row, and the state then."""
    done, left = "", here[state] + low
    while True:
        for edit, cost, to in sorted(_edits(code, state) + [("I", INSERT, _turn_after(state))]):
            ahead = here[to] + low if edit == "I" else after[to]
            if cost + ahead == left:
                done, state, left = done + edit, to, ahead
                break
        if edit != "I":
            return done, state


def cheapest_edits(rows: bytes) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits of a conversation, and their cost."""
    if not rows:
        return "", 0
    stretch = isqrt(len(rows) - 1) + 1
    stored = {}
    costs, total = _END, 0
    for i in range(len(rows) - 1, -1, -1):
        if (i + 1) % stretch == 0 or i == len(rows) - 1:
            stored[i // stretch] = costs
        low, costs = _before(rows[i], costs)
        total += low
    total += costs[START]
    state, out = START, []
    for start in range(0, len(rows), stretch):
        after = stored[start // stretch]
        steps = []
        for code in reversed(rows[start:start + stretch]):
            low, here = _before(code, after)
            steps.append((code, here, low, after))
            after = here
        for code, here, low, after in reversed(steps):
            edit, state = _step(code, state, here, low, after)
            out.append(edit)
    while state not in (START, ASSISTANT):
        out.append("I")
        state = _turn_after(state)
    return "".join(out), total


def ordered_rows(conversations: DataFrame) -> DataFrame:
    """The rows with a key ``_row`` that follows conversation, turn (nulls first),
    role and text, written once; a null role or text is one space."""
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    return keyed_rows(rows.repartitionByRange(*order).sortWithinPartitions(*order))


def _coded(rows: DataFrame) -> DataFrame:
    """(conv_id, _row, code): the fault and role of each row as one character."""
    keyed = rows.withColumn("_same", F.xxhash64("role", "text"))
    first = checkpoint(keyed.groupBy("conv_id", "_same").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
                       .filter("_n > 1").select(F.col("conv_id").alias("_conv"), F.col("_same").alias("_copy"), "_first"))
    marked = keyed.join(sized(first), F.col("conv_id").eqNullSafe(F.col("_conv"))
                        & (F.col("_same") == F.col("_copy")), "left")
    solid = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(solid == "", 1).when(F.col("_row") > F.col("_first"), 2)
             .when(~F.substring(solid, -1, 1).isin(".", "!", "?"), 3).otherwise(0))
    role = F.coalesce(*[F.when(F.col("role").startswith(name[0]), F.lit(i + 1)) for i, name in enumerate(ROLES)],
                      F.lit(0))
    return marked.select("conv_id", "_row", F.char(F.lit(_CODE) + 4 * fault + role).alias("code"))


def _faults(codes: np.ndarray) -> list[int]:
    """Blank, duplicate, truncated and misplaced rows of one conversation."""
    fault, role = np.divmod(codes - _CODE, 4)
    pair = role[:-1] * 4 + role[1:]
    sound = [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]
    return [*(int((fault == i).sum()) for i in (1, 2, 3)), int((~np.isin(pair, sound)).sum())]


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation of :func:`ordered_rows`: its faults and edits.

    Columns: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (rows by their first fault), illegal (neighbours
    whose roles cannot follow each other), cost, audit (one letter per edit: Delete,
    Insert, Keep, Rerole) and stretches (first key and codes of rows stored together).
    """
    near = F.shiftright("_row", STRETCH_BITS)
    in_order = F.array_sort(F.collect_list(F.struct("_row", "code")))
    stretches = (_coded(rows).groupBy("conv_id", near.alias("near"))
                 .agg(F.min("_row").alias("first"), F.array_join(in_order["code"], "").alias("codes"))
                 .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("stretches")))
    turns = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    whole = stretches.join(turns.withColumnRenamed("conv_id", "_conv"),
                           F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    id_type = rows.schema["conv_id"].dataType.simpleString()
    counts = [*FAULTS, "illegal", "cost"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures, audits = [], []
            for parts in batch.column("stretches"):
                codes = "".join(part["codes"].as_py() for part in parts.values).encode()
                audit, cost = cheapest_edits(codes)
                figures.append([*_faults(np.frombuffer(codes, np.uint8).astype(int)), cost])
                audits.append(audit)
            table = np.array(figures, np.int64).reshape(-1, len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"), *(pa.array(c) for c in table.T),
                 pa.array(audits, pa.string()), batch.column("stretches")],
                ["conv_id", "gaps", *counts, "audit", "stretches"])

    return checkpoint(whole.select("conv_id", "gaps", "stretches").mapInArrow(
        plan, f"conv_id {id_type}, gaps long, " + ", ".join(f"{c} long" for c in counts)
        + ", audit string, stretches array<struct<first: long, codes: string>>"))


def _made_turns(audit: str, stretches: list[dict]) -> pa.RecordBatch:
    """The turns that a conversation's edits leave: their place, source row and,
    where it is given to them, role.  Inserted turns get negative source rows."""
    edits = np.frombuffer(audit.encode(), np.uint8)
    old = edits != ord("I")
    source = -1 - np.arange(len(edits))
    source[old] = np.concatenate([s["first"] + np.arange(len(s["codes"])) for s in stretches])
    codes = np.frombuffer("".join(s["codes"] for s in stretches).encode(), np.uint8)
    stays = edits != ord("D")
    edits, source = edits[stays], source[stays]
    kept_first = len(edits) > 0 and edits[0] == ord("K") and (codes[(stays[old]).argmax()] - _CODE) % 4 == SYSTEM
    place = np.arange(len(edits))
    role = np.where((place - kept_first) % 2 == 0, "user", "assistant")
    return pa.RecordBatch.from_arrays(
        [pa.array(place), pa.array(source), pa.array(role, pa.string(), mask=edits == ord("K"))],
        ["place", "source", "made"])


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), turn (null
    for an inserted one), role and text."""
    id_type = rows.schema["conv_id"].dataType

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                made = _made_turns(batch.column("audit")[i].as_py(), batch.column("stretches")[i].as_py())
                for start in range(0, made.num_rows, BATCH_ROWS):
                    part = made.slice(start, BATCH_ROWS)
                    ids = pa.repeat(batch.column("conv_id")[i], part.num_rows)
                    yield pa.RecordBatch.from_arrays([ids, *part.columns], ["conv_id", *part.schema.names])

    made = plans.select("conv_id", "audit", "stretches").mapInArrow(
        turns, f"conv_id {id_type.simpleString()}, place long, source long, made string")
    texts = rows.select(F.col("_row").alias("source"), "turn", "role", "text")
    return made.join(texts, "source", "left").select(
        "conv_id", "place", "turn", F.coalesce("made", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the lines ``role:text`` of each conversation.

    A digest takes its lines in order, so a conversation's turns run through one
    task, but as a sorted stream of which only one batch is held.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, out = [], []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv != current:
                    if state is not None:
                        ids.append(current)
                        out.append(state.hexdigest())
                    current, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type),
                                              pa.array(out, pa.string())], ["conv_id", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type),
                                              pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """The faults and edits of every conversation, and a digest of what it becomes.

    ``conversations`` has the columns conv_id, turn, role and text; others are not
    used.  Rows without a conv_id form one conversation; a null turn comes first,
    rows of one turn follow by role and text.  An empty table gives no rows.  The
    columns are those of :func:`plan_repairs` up to audit, and repaired_sha256.
    """
    rows = ordered_rows(conversations)
    plans = plan_repairs(rows)
    after = digests(repaired_turns(rows, plans)).withColumnRenamed("conv_id", "_conv")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (plans.drop("stretches").join(after, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing)))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations themselves, one row per turn."""
    rows = ordered_rows(conversations)
    return repaired_turns(rows, plan_repairs(rows))
