"""Repair the order of turns in conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. Turns may be kept, given another role, deleted, and inserted without
text. The cheapest repair is found by parsing the rows as a sentence of a weighted grammar.
Its symbols ``(p, q)`` stand for rows that lead from state p of a conversation to state q,
with rules ``(p, q) -> (p, r) (r, q)``. A cell has the cheapest edits of every symbol for
one span of rows. Cells of short spans are combined into those of longer ones. Any split of
a span can derive the same symbols at the same cost, so each needs only one, and long
conversations take little more time per row than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits, and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States of a conversation: at its start, after the system, a user and an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which state a role's first letter leads to from which states.
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
SPACE = " \t\n\v\f\r"
#: Marks a row that has to go.
GONE = "-"

Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """Cheapest edits of two neighbouring spans together; ties go to the first in ASCII order."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in out or (cost + more, audit + rest) < out[p, q]):
                out[p, q] = cost + more, audit + rest
    return out


def inserted() -> Cell:
    """Edits between rows: any number of inserted turns, or none."""
    none: Cell = {(p, p): (0, "") for p in range(4)}
    one = none | {(p, q): (INSERT, "I") for role in "ua" for p, q in STEPS[role].items()}
    return combine(combine(one, one), one)


_INSERTED = inserted()


@lru_cache(maxsize=1024)
def row_cell(row: str) -> Cell:
    """Edits of one row with insertions around it.

    A row is its role's first letter, in upper case if the row is truncated, or ``GONE``.
    """
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if row != GONE:
        extra = TRUNCATED if row.isupper() else 0
        for role in "ua":
            edits |= {step: (REROLE + extra, "R") for step in STEPS[role].items()}
        edits |= {step: (KEEP + extra, "K") for step in STEPS.get(row.lower(), {}).items()}
    return combine(combine(_INSERTED, edits), _INSERTED)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation, one letter for each row."""
    cells = [row_cell(r) for r in rows] or [_INSERTED]
    while len(cells) > 1:  # spans double in length, but for a shorter one at the end
        cells = [combine(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return min(cells[0][START, q] for q in COMPLETE if (START, q) in cells[0])


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; what an edit's role is follows from its place."""
    out, rest, state = [], iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            state = STEPS[role[0]][state]
        else:
            state = ASSISTANT if state == USER else USER
            role = "assistant" if state == ASSISTANT else "user"
        out.append((role, text))
    return out


def examine(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults and cheapest repair of one conversation's rows (turn, role, text), in order."""
    seen: set[tuple[str, str]] = set()
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    rows, before = [], None
    for _, role, text in turns:
        last, initial = text.rstrip(SPACE)[-1:], role[:1]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen
                 else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
        if fault:
            found[fault] += 1
        if before is not None and before + initial not in ("su", "ua", "au"):
            found["illegal"] += 1
        before = initial
        known = initial if initial in STEPS else "x"
        rows.append(GONE if fault in ("blank", "duplicate") else known.upper() if fault else known)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit = cheapest_edits("".join(rows))
    return found | {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "cost": cost,
                    "audit": audit, "turns": apply_edits([t[1:] for t in turns], audit)}


RESULT = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
          "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
          "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation in ``rows`` (conv_id, turn, role, text), repaired.

    Rows are taken by turn, those without one first, and equal turns by role and text. Null
    roles and texts count as empty, and rows without an id as one conversation. A row's
    first fault counts: ``blank``, ``duplicate`` of an earlier row, or ``truncated`` within a
    sentence. ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles can't
    follow each other. ``cost`` and ``audit`` (K for kept, R for another role, D for deleted,
    I for inserted) describe the cheapest repair, and ``turns`` is its result. A conversation
    must fit in memory, as it is one value of the result. Other columns are left out.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rows")
            turns = lists.flatten()
            flat = list(zip(*(turns.field(n).to_pylist() for n in ("turn", "role", "text"))))
            ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
            found = [examine(flat[a:b]) for a, b in zip(ends, ends[1:])]
            for f in found:
                f["turns"] = [{"role": r, "text": t} for r, t in f["turns"]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array([f[c] for f in found], kind) for c, kind in RESULT.items())],
                ["conv_id", *RESULT])

    return whole.mapInArrow(repair, f"conv_id {dict(rows.dtypes)['conv_id']}, gaps long, blank long, duplicate long, "
                                    "truncated long, illegal long, cost long, audit string, "
                                    "turns array<struct<role: string, text: string>>")


def repair_report(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation in ``ids``, with a digest of the repaired
    turns; those without rows have no faults and no turns."""
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    found = repair_conversations(rows).select(
        F.col("conv_id").alias("_id"), *list(RESULT)[:-1], F.sha2(F.array_join(line, "\n"), 256).alias("digest"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", *[count(c) for c in list(RESULT)[:-2]], F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
