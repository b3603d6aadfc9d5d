"""Pack documents into training sequences of fixed length by constrained best fit.

Documents longer than a sequence are cut; whole pieces fill sequences of their own. The
rest goes, longest first, to the open sequence with the least room that still holds it.
Sequences carry one bitmap of the sources and one of the duplicate groups in them, and
take no second document of either, so that no sequence repeats itself or holds only one
source. If the tightest sequence conflicts, the search goes on to the next tightest.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters in a sequence.
CAPACITY = 8192
#: Documents that are packed together; each such shard leaves some sequences half full.
SHARD_ROWS = 4000
PLACE = ["start", "length", "sequence", "position"]


def best_fit(sizes: list[int], sources: list[int], clusters: list[int],
             capacity: int) -> list[tuple[int, int]]:
    """Sequence and position in it for each item, given by descending size.

    ``sources`` and ``clusters`` are small numbers, one bit each in a bitmap.
    """
    open_bins: list[tuple[int, int]] = []  # (room, bin), by room
    held: list[tuple[int, int, int]] = []  # bitmaps of sources and clusters, items
    least, places = sizes[-1] if sizes else 0, []
    for size, source, cluster in zip(sizes, sources, clusters):
        source, cluster = 1 << source, 1 << cluster
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            room, at = open_bins[i]
            if not (held[at][0] & source or held[at][1] & cluster):
                del open_bins[i]
                break
        else:
            room, at = capacity, len(held)
            held.append((0, 0, 0))
        places.append((at, held[at][2]))
        held[at] = (held[at][0] | source, held[at][1] | cluster, held[at][2] + 1)
        if room - size >= max(least, 1):
            insort(open_bins, (room - size, at))
    return places


def pack(items: DataFrame, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Place ``items`` (size, source, cluster and any other columns) into sequences.

    Returns a row for each piece with the other columns and ``start`` and ``length`` of
    the piece within the item, ``sequence`` and ``position`` in it. Null or negative sizes
    count as 0; such items are placed too. Null is a source like any other; items whose
    cluster is null are no duplicates of each other. A column ``text``, if there is one,
    is cut to each piece's part of it; sizes are its lengths then.
    """
    items = items.drop(*PLACE)
    rows = items.count()
    shards = max(1, -(-rows // shard_rows))
    keep = [c for c in items.columns if c not in ("size", "source", "cluster")]
    # a hash of the row's own values: a task that runs again deals its rows alike
    dealt = items.withColumn("_shard", F.pmod(F.xxhash64(
        *[c for c in keep if c != "text"], "size"), F.lit(shards)).cast("int"))

    def run(shard: pa.Table) -> pa.Table:
        number = shard.column("_shard")[0].as_py()
        sizes = [max(s or 0, 0) for s in shard.column("size").to_pylist()]
        code = lambda name: {v: i for i, v in enumerate(dict.fromkeys(shard.column(name).to_pylist()))}
        source_codes, cluster_codes = code("source"), code("cluster")
        sources = [source_codes[v] for v in shard.column("source").to_pylist()]
        clusters = [len(cluster_codes) + i if v is None else cluster_codes[v]
                    for i, v in enumerate(shard.column("cluster").to_pylist())]
        pieces, rest = [], []
        for row, size in enumerate(sizes):
            whole = size // capacity
            pieces += [(row, k * capacity, capacity) for k in range(whole)]
            if size % capacity or not size:
                rest.append((row, whole * capacity, size % capacity))
        rest.sort(key=lambda p: -p[2])
        places = [(i, 0) for i in range(len(pieces))]
        places += [(len(pieces) + at, k) for at, k in best_fit(
            [p[2] for p in rest], [sources[p[0]] for p in rest],
            [clusters[p[0]] for p in rest], capacity)]
        row, start, length = zip(*(pieces + rest))
        out = shard.select([c for c in [*keep, "source", "cluster"] if c != "text"]).take(pa.array(row))
        if "text" in keep:
            texts = shard.column("text").to_pylist()
            parts = [texts[r] and texts[r][a:a + n] for r, a, n in zip(row, start, length)]
            out = out.add_column(keep.index("text"), "text", pa.array(parts, pa.string()))
        # shard and sequence in one number: a shard has fewer than 2**40 sequences
        values = (start, length, [(number << 40) + at for at, _ in places], [k for _, k in places])
        for name, column in zip(PLACE, values):
            out = out.append_column(name, pa.array(column, pa.int64()))
        return out

    schema = items.select(*keep, "source", "cluster").schema
    for name in PLACE:
        schema = schema.add(name, "long")
    return dealt.groupBy("_shard").applyInArrow(run, schema)


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, *, text: bool = True) -> DataFrame:
    """Pack documents; duplicates are documents whose texts differ at most in case or space.

    Returns doc_id, source, the place columns and, if ``text`` is set, each piece's text.
    """
    same = F.xxhash64(F.regexp_replace(F.lower("text"), r"\s+", " "))
    items = documents.select("doc_id", "source", F.char_length("text").cast("long").alias("size"),
                             F.when(F.char_length("text") > 0, same).alias("cluster"),
                             *(["text"] if text else []))
    return pack(items, capacity).drop("cluster")


def pack_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and position of every part of every document."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), text=False)
