"""Repair of the turn structure of conversations at least cost.

A conversation fit for training is one optional system turn followed by pairs
of a user and an assistant turn.  Rows may be kept (cost 0), given the role
user or assistant (2) or deleted (3); a turn without text may be inserted
anywhere (2); a truncated row that stays costs 1; blank and repeated rows must
go.  Of the cheapest repairs the one whose edits, written as D, I, K and R,
come first in the alphabet is taken.

What the rest of a conversation costs depends on the turn before it alone, so
it is a vector of four costs.  Less their minimum these vectors take few
values, and tables built once tell, for each of them and every block of four
rows, the vector in front of the block (the method of Four Russians).  Blocks
are looked up from the end of a conversation to its start; then each block is
expanded again and its edits are traced forward, so that a tie is settled by
the first edit that differs.

Rows stream through the tasks in order.  Only one byte a row is held, so a
conversation may be of any length; its own rows go through one task, since a
repair needs all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs
BLOCK = 4
REMEMBERED = 32  # rows of a conversation whose repair is remembered
ROWS_OUT = 2000  # rows returned at once

# What has been written last, and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
WANTED = [USER, USER, ASSISTANT, USER]
ROLES = ["", "system", "user", "assistant"]
FAR = 99

# A row as a byte: 4 x place of its role's initial + fault.
INITIALS = "sua?"
FINE, BLANK, REPEATED, CUT = range(4)
ROW_KINDS = 4 * len(INITIALS)
WHITE = " \t\n\x0b\f\r"


class Tables(NamedTuple):
    row: np.ndarray         # [vector, row]: the vector in front of the row
    row_cost: np.ndarray    # what has to be added to it
    block: np.ndarray       # the same for blocks, by the number their bytes make
    block_cost: np.ndarray
    whole: list[int]        # by vector: cost if nothing is written before
    edits: list             # [vector behind a row][row][last written]: (edits, written then)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[WANTED[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _moves(row: int, rest: tuple[int, ...], state: int) -> list[tuple[str, int, int]]:
    """Ways to treat a row: (edit, cost with all rows after it, written then)."""
    initial, fault = INITIALS[row // 4], row % 4
    moves = [("D", DELETE + rest[state], state)]
    if fault in (FINE, CUT):
        extra = TRUNCATED if fault == CUT else 0
        if initial in AFTER[state]:
            moves.append(("K", KEEP + extra + rest[AFTER[state][initial]], AFTER[state][initial]))
        moves.append(("R", REROLE + extra + rest[WANTED[state]], WANTED[state]))
    return moves


def _traced(row: int, rest: tuple[int, ...], costs: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first cheapest edits in the alphabet, up to the one of the row."""
    written, left = "", costs[state]
    while written[-1:] in ("", "I"):
        ways = [*_moves(row, rest, state), ("I", INSERT + costs[WANTED[state]], WANTED[state])]
        edit, _, state = min(w for w in ways if w[1] == left)
        written += edit
        left -= INSERT
    return written, state


@lru_cache(maxsize=1)
def tables() -> Tables:
    """Every cost vector that can occur, with the way from each to the next."""
    vectors = [_with_inserts([0, FAR, FAR, 0])]  # behind the last row
    number, row, row_cost, edits = {vectors[0]: 0}, [], [], []
    for rest in vectors:  # grows as long as new vectors turn up
        costs = [_with_inserts([min(c for _, c, _ in _moves(r, rest, q)) for q in range(4)]) for r in range(ROW_KINDS)]
        for c in costs:
            vector = tuple(x - min(c) for x in c)
            if vector not in number:
                number[vector] = len(vectors)
                vectors.append(vector)
        row.append([number[tuple(x - min(c) for x in c)] for c in costs])
        row_cost.append([min(c) for c in costs])
        edits.append([[_traced(r, rest, c, q) for q in range(4)] for r, c in enumerate(costs)])
    row, row_cost = np.array(row, np.int32), np.array(row_cost, np.int32)
    block, block_cost = row, row_cost
    for _ in range(BLOCK - 1):  # one more row in front
        block_cost = np.moveaxis(row_cost[block] + block_cost[..., None], -1, 1).reshape(len(vectors), -1)
        block = np.moveaxis(row[block], -1, 1).reshape(len(vectors), -1)
    return Tables(row, row_cost, block, block_cost, [v[NOTHING] for v in vectors], edits)


def _repair(rows: bytes) -> tuple[int, str]:
    t = tables()
    odd = len(rows) % BLOCK
    code = np.frombuffer(rows, np.uint8)[odd:].reshape(-1, BLOCK) @ (ROW_KINDS ** np.arange(BLOCK - 1, -1, -1))
    cost, vector, behind = 0, 0, np.empty(len(code), np.int32)
    for i in range(len(code) - 1, -1, -1):
        behind[i] = vector
        cost += int(t.block_cost[vector, code[i]])
        vector = t.block[vector, code[i]]
    audit, state = [], NOTHING

    def expand(part: bytes, vector: int) -> int:
        """Trace the edits of a few rows; returns the vector in front."""
        nonlocal state
        after = []
        for r in reversed(part):
            after.append(vector)
            vector = t.row[vector, r]
        for r, v in zip(part, reversed(after)):
            edits, state = t.edits[v][r][state]
            audit.append(edits)
        return vector

    front = vector
    for r in reversed(rows[:odd]):
        cost += int(t.row_cost[front, r])
        front = t.row[front, r]
    expand(rows[:odd], vector)
    for i, v in enumerate(behind):
        expand(rows[odd + i * BLOCK:odd + (i + 1) * BLOCK], v)
    return cost + t.whole[front], "".join(audit) + {USER: "I", SYSTEM: "II"}.get(state, "")


_remembered = lru_cache(maxsize=1 << 16)(_repair)


def cheapest_repair(rows: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation.

    Each row is the byte 4 x place of its role's initial in INITIALS + FINE,
    BLANK, REPEATED or CUT.
    """
    return _remembered(rows) if len(rows) <= REMEMBERED else _repair(rows)


def _rows(turns: DataFrame, id_col: str) -> DataFrame:
    """Rows with `like`, equal for rows of equal role and text."""
    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    rows = turns.select(F.col(f"`{id_col}`").alias("id"), F.col("turn").cast("long").alias("turn"),
                        text("role").alias("role"), text("text").alias("text"))
    return rows.withColumn("like", F.md5(F.concat_ws("\0", "role", "text")))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """(id, its rows in slices) for each run of rows with equal ids."""
    def slices():
        for batch in batches:
            runs, start = pc.run_end_encode(batch["id"]), 0
            for conversation, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield conversation, batch.slice(start, end - start)
                start = end

    for conversation, parts in groupby(slices(), key=lambda x: x[0]):
        yield conversation, (part for _, part in parts)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _id_type(df: DataFrame) -> tuple[str, pa.DataType]:
    kind = df.schema["id"].dataType
    return kind.simpleString(), pa.int64() if kind.simpleString() == "bigint" else pa.string()


def examine(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation.

    `turns` has the id (a long or string), turn, role and text; other columns
    are ignored.  Rows are taken by turn, nulls first; rows of the same turn by a
    hash of role and text.  A null role or text reads as one space.  The first
    fault of a row counts: blank, repeated (role and text seen before), or
    truncated (doesn't end with . ! or ?).  Returns the id, gaps (turn numbers
    missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours other than system-user, user-assistant and
    assistant-user), cost and audit (the edits).
    """
    rows = _rows(turns, id_col)
    end = F.rtrim("text", F.lit(WHITE))
    seen = F.row_number().over(Window.partitionBy("id", "like").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(F.col("end") == "", BLANK).when(seen, REPEATED)
             .when(~F.col("end").isin(*".!?"), CUT).otherwise(FINE))
    initial = F.coalesce(F.nullif(F.position(F.left("role", F.lit(1)), F.lit(INITIALS[:3])), F.lit(0)), F.lit(4)) - 1
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    coded = (rows.select("id", "turn", "like", initial.alias("initial"), F.right(end, F.lit(1)).alias("end"))
             .repartition("id").select("id", "turn", "like", (4 * F.col("initial") + fault).cast("int").alias("row"))
             .sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "like").select("id", "turn", "row"))
    name, arrow = _id_type(coded)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    legal = [(INITIALS.index(a), INITIALS.index(b)) for a, b in ("su", "ua", "au")]

    def report(conversation, parts):
        row, low, last, missing = bytearray(), None, None, 0
        for part in parts:
            row += part["row"].to_numpy().astype(np.uint8).tobytes()
            for turn in part["turn"].drop_null().unique().to_pylist():
                missing += turn - last - 1 if last is not None and turn != last else 0
                last = turn
        faults = np.bincount(np.frombuffer(row, np.uint8) % 4, minlength=4)
        initials = np.frombuffer(row, np.uint8) // 4
        allowed = sum(int(((initials[:-1] == a) & (initials[1:] == b)).sum()) for a, b in legal)
        cost, audit = cheapest_repair(bytes(row))
        return (conversation, missing, *map(int, faults[1:]), len(row) - 1 - allowed, cost, audit)

    def examined(batches):
        schema = pa.schema([("id", arrow), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
        return _in_batches((report(*x) for x in _conversations(batches)), schema)

    return (coded.mapInArrow(examined, f"id {name}, {', '.join(f'{c} long' for c in counts)}, audit string")
            .withColumnRenamed("id", id_col))


def repaired(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired turns: the id, turn (from 0), role and text.

    `audits` is the result of `examine`, best stored before.  The turns of a
    conversation follow each other within a partition, in order; one that loses
    all its rows has none.
    """
    rows = _rows(turns, id_col).withColumn("is_row", F.lit(True)).unionByName(audits.select(
        F.col(f"`{id_col}`").alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.col("audit").alias("text"), F.lit("").alias("like"), F.lit(False).alias("is_row")))
    ordered = (rows.repartition("id").sortWithinPartitions("id", "is_row", F.col("turn").asc_nulls_first(), "like")
               .select("id", "role", "text"))
    name, arrow = _id_type(ordered)

    def edited(parts):
        state, place, audit = NOTHING, 0, None
        for part in parts:
            for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist()):
                if audit is None:
                    audit, at = text, 0
                    continue
                while audit[at] == "I":
                    state, at = WANTED[state], at + 1
                    yield ROLES[state], ""
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = AFTER[state][role[0]]
                    yield role, text
                elif edit == "R":
                    state = WANTED[state]
                    yield ROLES[state], text
        for _ in audit[at:]:
            state = WANTED[state]
            yield ROLES[state], ""

    def repair(batches):
        schema = pa.schema([("id", arrow), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        return _in_batches(((c, i, *turn) for c, parts in _conversations(batches)
                            for i, turn in enumerate(edited(parts))), schema)

    return ordered.mapInArrow(repair, f"id {name}, turn long, role string, text string").withColumnRenamed("id", id_col)


def digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation, written as role:text lines.

    Takes turns as `repaired` returns them, a conversation's rows in order
    within one partition, and moves no rows.
    """
    turns = turns.select(F.col(f"`{id_col}`").alias("id"), F.concat_ws(":", "role", "text").alias("line"))
    name, arrow = _id_type(turns)

    def digest(parts):
        h, between = hashlib.sha256(), b""
        for part in parts:
            for line in part["line"].to_pylist():
                h.update(between + line.encode())
                between = b"\n"
        return h.hexdigest()

    def digested(batches):
        return _in_batches(((c, digest(parts)) for c, parts in _conversations(batches)),
                           pa.schema([("id", arrow), ("sha256", pa.string())]))

    return turns.mapInArrow(digested, f"id {name}, sha256 string").withColumnRenamed("id", id_col)
