"""Compress vectors to a byte for each of a few parts, by codebooks fitted to all of them.

Every part of a vector is replaced by the index of its nearest codebook entry, and the
entries move to the mean of their parts, round after round. A round is one pass over a
stored table that has, for each part, its entry, the closest other entries with a lower
bound of the distance to each, and one outer bound for all the rest. After the entries have
moved, the bounds shrink by how far. Entries whose bound still exceeds the distance to the
part's own entry can't be nearer; only the others are measured, in whole numbers, and all
entries only where the outer bound is too low. How many entries are listed follows from how
many the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.llm.frames import remove, with_field
from facturaflow.session import scratch_path

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are counted in units of 1 / SCALE.
SCALE = 1024
#: Components from this size on are left out: their squares would not fit a 64-bit error.
LARGEST = 1 << 27
#: Entries listed for each part: at first, at least and at most.
LISTED, FEWEST, MOST = 12, 4, 32
#: The next list is as long as this share of all parts needed.
SERVED = 0.9
#: Bounds are stored as whole numbers up to this one; a lower bound may always be lowered.
CAP = 65535
#: Vectors that are compared with a codebook at once.
STEP = 4096


def part_type(listed: int) -> np.dtype:
    """What is stored for one part of a vector, with ``listed`` entries near it."""
    return np.dtype([("entry", "u1"), ("outer", "<u2"), ("used", "u1"),
                     ("near", "u1", (listed,)), ("lower", "<u2", (listed,))])


def root(squares: np.ndarray) -> np.ndarray:
    """Square roots rounded down, and capped so that they can be stored."""
    roots = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return np.minimum(roots - (roots * roots > squares), CAP)


def measure_all(vectors: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """State of some parts and squared distance to their entries, from all distances."""
    # whole numbers, exact in floating point as long as they are small
    kind = np.float64 if max(np.abs(vectors).max(initial=0), np.abs(entries).max()) < 1 << 23 else np.int64
    v, e = vectors.astype(kind), entries.astype(kind)
    away = ((v * v).sum(1)[:, None] + (e * e).sum(1) - 2 * (v @ e.T)).astype(np.int64)
    rows = np.arange(len(vectors))
    state = np.zeros(len(vectors), part_type(listed))
    nearest = away.argmin(1)
    distance = away[rows, nearest]
    away[rows, nearest] = -1  # comes first below
    width = min(listed + 2, len(entries))
    first = np.argpartition(away, width - 1, axis=1)[:, :width]
    first = np.take_along_axis(first, np.take_along_axis(away, first, 1).argsort(1), 1)
    others = first[:, 1:listed + 1]
    state["entry"], state["used"] = nearest, listed + 1
    # places without another entry repeat the own one, which never replaces itself
    state["near"], state["lower"], state["outer"] = nearest[:, None], CAP, CAP
    state["near"][:, :others.shape[1]] = others
    state["lower"][:, :others.shape[1]] = root(np.take_along_axis(away, others, 1))
    if width == listed + 2:
        state["outer"] = root(away[rows, first[:, -1]])
    return state, distance


def resized(state: np.ndarray, listed: int) -> np.ndarray:
    """The same state with another number of listed entries."""
    before = state["near"].shape[1]
    out = np.zeros(len(state), part_type(listed))
    kept = min(before, listed)
    out["entry"], out["outer"] = state["entry"], state["outer"]
    out["near"], out["lower"] = state["entry"][:, None], CAP
    out["near"][:, :kept], out["lower"][:, :kept] = state["near"][:, :kept], state["lower"][:, :kept]
    if listed < before:
        out["outer"] = np.minimum(out["outer"], state["lower"][:, listed])
    return out


def reassign(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, state: np.ndarray,
             listed: int) -> tuple[np.ndarray, np.ndarray]:
    """State and squared distance of some parts after the entries ``moved`` so far.

    Ties go to the entry with the lower index, as if all distances had been measured.
    """
    state = resized(state, listed)
    own = state["entry"].astype(np.int64)
    near = state["near"].astype(np.int64)
    lower = np.maximum(state["lower"] - moved[near], 0)
    outer = np.maximum(state["outer"] - moved.max(), 0)
    distance = ((vectors - entries[own]) ** 2).sum(1)

    unsure = lower * lower <= distance[:, None]
    used = np.where(unsure.any(1), listed - unsure[:, ::-1].argmax(1), 0)
    row, place = np.nonzero(unsure)
    found = near[row, place]
    exact = ((vectors[row] - entries[found]) ** 2).sum(1)
    lower[row, place] = root(exact)
    order = np.lexsort((found, exact, row))
    best = order[np.append(True, np.diff(row[order]) > 0)] if len(order) else order
    at = row[best]
    won = (exact[best] < distance[at]) | ((exact[best] == distance[at]) & (found[best] < own[at]))
    best, at = best[won], at[won]
    # the entry so far takes the listed place of the new one
    near[at, place[best]], lower[at, place[best]] = own[at], root(distance[at])
    own[at], distance[at] = found[best], exact[best]

    order = lower.argsort(1, kind="stable")
    state["near"], state["lower"] = np.take_along_axis(near, order, 1), np.take_along_axis(lower, order, 1)
    state["entry"], state["outer"], state["used"] = own, outer, used
    open_end = np.flatnonzero(outer * outer <= distance)
    if len(open_end):
        state[open_end], distance[open_end] = measure_all(vectors[open_end], entries, listed)
    return state, distance


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def assign(table: DataFrame, books: list[np.ndarray], moved: list[np.ndarray] | None, before: int,
           listed: int) -> DataFrame:
    """``table`` with every part's entry and bounds for the codebooks ``books``.

    ``moved`` has how far each entry went since the bounds in the table, which list
    ``before`` entries; without it there are none yet.
    """
    cuts = np.cumsum([0] + [b.shape[1] for b in books])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, STEP) for i in range(0, whole.num_rows, STEP)):
                vectors = matrix(batch.column("vector"))
                states = np.zeros((len(vectors), len(books)), part_type(listed))
                total = np.zeros(len(vectors), np.int64)
                if moved is not None:
                    held = np.frombuffer(b"".join(batch.column("_bounds").to_pylist()), part_type(before))
                    held = held.reshape(len(vectors), len(books))
                for p, entries in enumerate(books):
                    own = vectors[:, cuts[p]:cuts[p + 1]]
                    states[:, p], distance = measure_all(own, entries, listed) if moved is None else \
                        reassign(own, entries, moved[p], held[:, p], listed)
                    total += distance
                columns = {name: batch.column(name) for name in batch.schema.names}
                columns["_bounds"] = pa.array([s.tobytes() for s in states], pa.binary())
                columns["error"] = pa.array(total)
                columns["code"] = pa.array([s.tobytes().hex() for s in states["entry"]])
                yield pa.RecordBatch.from_pydict(columns)

    plain = table.drop("_bounds", "error", "code")
    kind = with_field(plain, "_bounds", "binary").add("error", "long").add("code", "string")
    return (plain if moved is None else table.drop("error", "code")).mapInArrow(work, kind)


def sums(table: DataFrame, books: list[np.ndarray], listed: int) -> tuple[list, np.ndarray]:
    """For each codebook, the sum of every entry's parts with their number in front, and
    how many parts needed a list of each length."""
    cuts = np.cumsum([0] + [b.shape[1] for b in books])
    width = max(b.shape[1] for b in books) + 1
    size = len(books[0])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books) * size, width), np.int64)
        used = np.zeros(listed + 2, np.int64)
        for batch in (b for b in batches if b.num_rows):
            vectors = matrix(batch.column("vector"))
            states = np.frombuffer(b"".join(batch.column("_bounds").to_pylist()), part_type(listed))
            states = states.reshape(len(vectors), len(books))
            used += np.bincount(states["used"].ravel(), minlength=listed + 2)
            for p in range(len(books)):
                entry, own = states["entry"][:, p], vectors[:, cuts[p]:cuts[p + 1]]
                mine = total[p * size:(p + 1) * size]
                mine[:, 0] += np.bincount(entry, minlength=size)
                for d in range(own.shape[1]):
                    mine[:, d + 1] += np.bincount(entry, own[:, d], size).astype(np.int64)
        held = np.flatnonzero(total[:, 0])
        cells = np.append(held, -1 - np.arange(len(used)))
        values = np.zeros((len(cells), width), np.int64)
        values[:len(held)], values[len(held):, 0] = total[held], used
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int32()),
                                          "sums": pa.array(list(values), pa.list_(pa.int64()))})

    rows = (table.select("vector", "_bounds").mapInArrow(work, "cell int, sums array<long>")
            .groupBy("cell").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
    total, used = np.zeros((len(books) * size, width), np.int64), np.zeros(listed + 2, np.int64)
    for row in rows.collect():  # one row for each codebook entry and list length
        if row.cell < 0:
            used[-1 - row.cell] = row.sums[0]
        else:
            total[row.cell] = row.sums
    return np.split(total, len(books)), used


def next_length(used: np.ndarray, listed: int) -> int:
    """Length of the next lists, from how many parts needed each length in this round."""
    enough = int(np.searchsorted(np.cumsum(used), SERVED * used.sum()))
    return min(MOST, 2 * listed) if enough > listed else max(FEWEST, enough)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with the columns ``code`` and ``error``, and the codebook of each part.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns are
    kept, but for any named ``code``, ``error`` or ``_bounds``. The codebooks start as the
    parts of the first ``entries`` vectors by id, up to 256; rows that repeat an id all
    count, and rows without one come last. ``code`` has two hex digits for each part,
    ``error`` is the squared distance to what the code stands for. Vectors that are null,
    hold a null or a component of ``LARGEST`` or more, or differ in length from the first
    one are left out. Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    able = vectors.filter(F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
                          ).withColumn("vector", F.col("vector").cast("array<int>"))
    start = able.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    length = len(start[0].vector) if start else parts
    able = able.filter(F.size("vector") == length)
    first = np.array([r.vector for r in start if len(r.vector) == length] or [[0] * parts], np.int64)
    books = [b.copy() for b in np.array_split(first, parts, axis=1)]
    moved, before, listed, table, old = None, 0, LISTED, able, None
    for turn in range(rounds + 1):
        path = scratch_path(spark, "codes")
        assign(table, books, moved, before, listed).write.parquet(path)
        table = spark.read.parquet(path)
        if old:
            remove(spark, old)
        old = path
        if turn == rounds:
            return table.drop("_bounds"), books
        found, used = sums(table, books, listed)
        new = [np.where(s[:, :1] > 0, s[:, 1:b.shape[1] + 1] // np.maximum(s[:, :1], 1), b)
               for s, b in zip(found, books)]
        moved = [np.ceil(np.sqrt(((a - b) ** 2).sum(1).astype(np.float64)) * (1 + 1e-12)).astype(np.int64)
                 for a, b in zip(new, books)]
        books, before, listed = new, listed, next_length(used, listed)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``embeddings`` with ``vector``, each component as floor(SCALE * x), in place of
    ``embedding``; rows that are null or hold null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return embeddings.filter(finite).withColumn("vector", vector).drop("embedding")


def compress_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error, and the sum of errors under the same label."""
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded, books = compress(vectors.select("vec_id", "label", "vector"))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(of_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
