"""Document fingerprints that survive edits, from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion moves the
cuts only near itself. Cuts are normalised: up to the wanted length a stricter condition
holds, after it a looser one, which keeps lengths close together. The fingerprint lists
the digests of the distinct chunks with their lengths; the shared length of two
fingerprints measures how much of the shorter one the other contains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.llm.frames import with_field

#: Bytes of a chunk: least, wanted and most.
MIN_CHUNK, WANTED_CHUNK, MAX_CHUNK = 24, 64, 512
#: Hash bits that must be zero at a cut, before and after the wanted length.
STRICT_BITS, LOOSE_BITS = 6, 4
#: One random 32-bit number per byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash after each byte: the sum of the last 32 bytes' numbers, each shifted by
    its distance. Built by doubling the number of bytes that a sum covers."""
    sums = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        wider = sums.copy()
        wider[step:] += sums[:-step] << np.uint32(step)
        sums = wider
    return sums


def cut_points(data: bytes) -> list[int]:
    """End of each chunk."""
    n = len(data)
    if n <= MIN_CHUNK:
        return [n] if n else []
    # high bits depend on all 32 bytes
    top = gear_hashes(np.frombuffer(data, np.uint8)) >> np.uint32(32 - STRICT_BITS)
    loose = np.flatnonzero(top < (1 << (STRICT_BITS - LOOSE_BITS))) + 1
    strict = (top[loose - 1] == 0).tolist()
    ends, start, wanted = [], 0, WANTED_CHUNK
    for at, is_strict in zip(loose.tolist(), strict):
        while at > start + MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        length = at - start
        if length >= MIN_CHUNK and (is_strict or length >= wanted):
            ends.append(at)
            start = at
    while n > start + MAX_CHUNK:
        start += MAX_CHUNK
        ends.append(start)
    if start < n:
        ends.append(n)
    return ends


def chunk_lengths(text: str) -> dict[str, int]:
    """Digest and length of each distinct chunk of a text."""
    data, start, chunks = text.encode("utf-8", "replace"), 0, {}
    for end in cut_points(data):
        piece = data[start:end]
        chunks[hashlib.blake2b(piece, digest_size=6).hexdigest()] = end - start
        start = end
    return chunks


def encode_fingerprint(chunks: dict[str, int]) -> str:
    """Text form: ``digest:length`` of each chunk in digest order, '' for an empty text."""
    return " ".join([f"{k}:{v}" for k, v in sorted(chunks.items())])


def decode_fingerprint(fingerprint: str) -> dict[str, int]:
    return {k: int(v) for k, v in (x.split(":") for x in fingerprint.split())}


def containment(a: dict[str, int], b: dict[str, int]) -> float:
    """Length of the shared chunks over that of the smaller side; two empty texts are equal."""
    least = min(sum(a.values()), sum(b.values()))
    if not least:
        return float(not a and not b)
    return sum(a[k] for k in a.keys() & b.keys()) / least


def fingerprint(documents: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to documents with a ``text`` column; null counts as empty."""
    columns = documents.drop("fingerprint")

    def run(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts:
            found = [encode_fingerprint(chunk_lengths(t or ""))
                     for t in map(pa.StringScalar.as_py, batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             [*batch.schema.names, "fingerprint"])

    return columns.mapInArrow(run, with_field(columns, "fingerprint", "string"))


def in_blocks(documents: DataFrame, blocks: int) -> DataFrame:
    """Deal documents into ranges of ``doc_id``, each closed by the row that follows it.

    Adds ``block`` and ``guest``. Going down through the ids, the document after a
    block's last is the first of the next block; that one row is sent to both, marked as
    guest in the earlier one. After the last block comes the first. Only ids, one pair
    for each block, pass through the driver.
    """
    ids = documents.select(F.col("doc_id").cast("double").alias("id"))
    bounds = sorted(set(ids.approxQuantile("id", [i / blocks for i in range(1, blocks)],
                                           0.1 / blocks)))
    block = F.lit(0)
    if bounds:
        edges = F.array(*map(F.lit, bounds))
        block = F.coalesce(F.size(F.filter(edges, lambda x: x < F.col("doc_id").cast("double"))),
                           F.lit(0))
    placed = documents.withColumn("block", block)
    tops = sorted((r.block, r.top) for r in
                  placed.groupBy("block").agg(F.max("doc_id").alias("top")).collect())
    if not tops:
        return placed.withColumn("guest", F.lit(False))
    after = [(F.col("block") == own) & F.col("doc_id").eqNullSafe(F.lit(top)) for own, top in tops]
    # the first row of a block closes the block of the next larger ids
    target = F.coalesce(*[F.when(is_top, F.lit(tops[(i + 1) % len(tops)][0]))
                          for i, is_top in enumerate(after)])
    return (placed.withColumn("to", F.explode(F.array(
        F.struct(F.col("block").alias("block"), F.lit(False).alias("guest")),
        F.struct(target.alias("block"), F.lit(True).alias("guest")))))
        .drop("block").select("*", "to.*").drop("to").filter("block is not null"))


def edit_report(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it, and measure their likeness.

    The edit replaces the second half of the code points by as many first ones of the
    next document (descending id, after the last comes the first). Rows that repeat an id
    follow each other by text; rows without an id come last. Null text is empty.
    """
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_blocks(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                     blocks)

    def report(doc_id, text: str, chunks: dict, following: str, next_chunks: dict) -> tuple:
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        edited_chunks = chunk_lengths(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                encode_fingerprint(chunks), encode_fingerprint(edited_chunks),
                containment(chunks, edited_chunks), containment(chunks, next_chunks))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(),
             pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, closed = None, None  # the row that waits for the next one; block that ended
        for batch in batches:
            out = []
            for doc_id, text, block, guest in zip(*(c.to_pylist() for c in batch.columns)):
                if block == closed:
                    continue  # more rows with the id that closes the block
                chunks = chunk_lengths(text)
                if before is not None:
                    out.append(report(*before, text, chunks))
                before = None if guest else (doc_id, text, chunks)
                closed = block if guest else None
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types)], names)

    return (rows.select("doc_id", "text", "block", "guest").repartition(blocks, "block")
            .sortWithinPartitions("block", "guest", F.col("doc_id").desc_nulls_last(), "text")
            .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
                             " edited_fingerprint string, near_edited double, near_next double"))


def fingerprint_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited version, with their likeness."""
    return edit_report(spark.read.parquet(f"{root}/documents.parquet"))
