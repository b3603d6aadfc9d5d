"""Remove passages that an earlier document already has, found in suffix order.

A passage counts from LENGTH bytes on. Sorting all suffixes of a corpus is split into
buckets: each LENGTH-byte string goes by the smallest hash of the short strings in it, its
anchor. Equal strings have the same anchor, so they meet in one bucket, and neighbouring
strings mostly share theirs, so they travel as one piece of text. In a bucket the suffixes
are sorted. The nearest ones before and after a suffix that belong to an earlier document
give its longest previous match, and where that is long enough the string is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.llm.frames import groups, raw, slices
from facturaflow.llm.words import mix

#: Bytes of the shortest passage that is removed, and of the strings that anchors hash.
LENGTH, ANCHOR = 50, 16
#: Bits of the filter for anchors that several documents share; false hits only cost time.
FILTER_BITS = 26
#: Bytes of text that are worked on at once; places must fit into PLACE_BITS.
PLACE_BITS = 20
_PLACES = np.uint64((1 << PLACE_BITS) - 1)

PIECE = np.dtype([("anchor", "u4"), ("doc", "i8"), ("version", "u4"), ("start", "u4"), ("size", "u1")])


def anchors(data: np.ndarray) -> np.ndarray:
    """For each LENGTH-byte string of ``data`` its anchor: hash above, place below.

    The smallest hash wins, and of equal ones the first.
    """
    n = len(data) - ANCHOR + 1
    words = np.empty(len(data) - 7, np.uint64)
    for i in range(min(8, len(words))):
        words[i::8] = np.frombuffer(data[i:i + (len(data) - i) // 8 * 8].tobytes(), "<u8")
    hashed = mix(words[:n] ^ (words[8:] * np.uint64(0x9E3779B97F4A7C15)))
    least = (hashed & ~_PLACES) | np.arange(n, dtype=np.uint64)
    span, covered = LENGTH - ANCHOR + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


class Pieces:
    """The pieces of a slice of documents: runs of strings with one anchor.

    ``anchor`` has the hashes, ``row`` the documents' rows, ``at`` and ``count`` the first
    string of each run within ``data`` and their number, ``start`` its place in the document.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, base: int = 0):
        self.data = data
        least = anchors(data) if len(data) >= LENGTH else np.zeros(0, np.uint64)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
        inside = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[1:][row])
        least, row = least[inside], row[inside]
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        self.anchor, self.row, self.at = least[first] >> np.uint64(PLACE_BITS), row[first], inside[first]
        self.count = np.diff(first, append=len(least))
        self.start = self.at - offsets[self.row] + base


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Pieces]]:
    """Pieces of all documents; a very long one is taken in overlapping parts."""
    most = 1 << PLACE_BITS
    for batch in slices(batches, "text", most):
        data, offsets = raw(batch.column("text"))
        if len(data) <= most:
            yield batch, Pieces(data, offsets)
            continue
        for base in range(0, len(data) - LENGTH + 1, most - LENGTH + 1):
            part = data[base:base + most]
            yield batch, Pieces(part, np.array([0, len(part)]), base)


def deal(rows: np.ndarray, bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Split ``rows`` by bucket: number and indexes of each that has any."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(ends)):
        yield int(i), order[ends[i]:ends[i + 1]]


def shared_anchors(documents: DataFrame) -> np.ndarray:
    """A fixed number of bits, set for every anchor that occurs in several documents."""
    buckets = groups(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            # the lowest bit marks anchors of several documents
            found, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            found = (found << np.uint64(1)) | (times > 1)
            parts = list(deal(found, ((found >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64), buckets))
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in parts], pa.int32()),
                 pa.array([found[r].tobytes() for _, r in parts], pa.binary())], ["bucket", "anchors"])

        for _, p in pieces(batches):
            # once for each document
            order = np.lexsort((p.anchor, p.row))
            a, r = p.anchor[order], p.row[order]
            once = np.ones(len(a), bool)
            once[1:] = (a[1:] != a[:-1]) | (r[1:] != r[:-1])
            held.append(a[once])
            if sum(map(len, held)) > 1_000_000:
                yield flush()
        if held:
            yield flush()

    def find(bucket: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(bucket.column("anchors").to_pylist()), np.uint64)
        found, number, times = np.unique(rows >> np.uint64(1), return_inverse=True, return_counts=True)
        shared = times > 1
        shared[number[(rows & np.uint64(1)) > 0]] = True
        cell = found[shared] & np.uint64((1 << FILTER_BITS) - 1)
        words, at = np.unique(cell >> np.uint64(6), return_inverse=True)
        bits = np.zeros(len(words), np.uint64)
        np.bitwise_or.at(bits, at, np.uint64(1) << (cell & np.uint64(63)))
        return pa.table({"word": words.astype(np.int32), "bits": bits.view(np.int64)})

    # at most as many rows as the filter has words
    rows = (documents.mapInArrow(send, "bucket int, anchors binary")
            .groupBy("bucket").applyInArrow(find, "word int, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint8)


def longest_previous(owner: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """Longest match of each suffix with one of a smaller owner, where it reaches ``least``.

    Suffixes are in suffix order; ``common[i]`` is the length that i - 1 and i share. The
    best match is the nearest suffix with a smaller owner, before or after. All suffixes
    look for theirs at once: whoever meets a larger or equal owner goes on to where that
    one has got to, since nothing in between can be smaller.
    """
    best = np.zeros(len(owner), np.int64)
    for turned in (False, True):
        own = owner[::-1] if turned else owner
        match = np.append(0, common[1:][::-1]) if turned else np.append(0, common[1:])
        target = np.arange(len(own)) - 1
        active = np.flatnonzero(match >= least)
        while len(active):
            active = active[own[target[active]] >= own[active]]
            via = target[active]
            match[active], target[active] = np.minimum(match[active], match[via]), target[via]
            active = active[match[active] >= least]
        match[match < least] = 0
        best = np.maximum(best, match[::-1] if turned else match)
    return best


def covered(rows: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Piece, and first and last string in it, of each run of strings to remove in a bucket.

    Equal pieces are sorted once, on behalf of the first document that has them; in later
    ones they are repeats as a whole.
    """
    size = rows["size"].astype(np.int64)
    at = np.cumsum(size) - size
    wide = np.zeros((len(rows), 2 * LENGTH - ANCHOR), np.uint8)
    wide[np.repeat(np.arange(len(rows)), size), np.arange(len(text)) - np.repeat(at, size)] = text
    kind = np.dtype((np.void, wide.shape[1]))
    order = np.lexsort((rows["doc"], size, mix_rows(wide)))
    same = np.zeros(len(rows), bool)
    flat = wide.view(kind).ravel()
    same[1:] = (flat[order[1:]] == flat[order[:-1]]) & (size[order[1:]] == size[order[:-1]])
    number = np.cumsum(~same) - 1
    firsts = order[~same]
    earliest = rows["doc"][firsts]
    later = rows["doc"][order] > earliest[number]
    whole = order[later]
    yield whole, np.zeros(len(whole), np.int64), size[whole] - LENGTH

    # only pieces that share their anchor with a different one can hold further matches
    _, group, times = np.unique(rows["anchor"][firsts], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(times[group] > 1)
    if not len(mixed):
        return
    mixed = mixed[np.argsort(earliest[mixed], kind="stable")]
    counts = size[firsts[mixed]] - LENGTH + 1
    piece = np.repeat(mixed, counts)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = np.lib.stride_tricks.sliding_window_view(wide, LENGTH, 1)[firsts[piece], place]
    suffix = np.argsort(np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel(), kind="stable")
    differ = strings[suffix[1:]] != strings[suffix[:-1]]
    common = np.append(0, np.where(differ.any(1), differ.argmax(1), LENGTH))
    found = suffix[longest_previous(earliest[piece[suffix]], common, LENGTH) >= LENGTH]
    # every piece of the first document, should it have several equal ones
    hit = np.zeros(len(piece), bool)
    hit[found] = True
    begin = np.flatnonzero(hit & np.append(True, ~hit[:-1] | (piece[1:] != piece[:-1])))
    end = np.flatnonzero(hit & np.append(~hit[1:] | (piece[1:] != piece[:-1]), True))
    mine = np.flatnonzero(~later)
    left, right = (np.searchsorted(number[mine], piece[begin], side=s) for s in ("left", "right"))
    times = right - left
    member = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
    yield order[mine[member]], np.repeat(place[begin], times), np.repeat(place[end], times)


def mix_rows(wide: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    total = np.zeros(len(wide), np.uint64)
    padded = np.pad(wide, ((0, 0), (0, -wide.shape[1] % 8)))
    for word in padded.view(np.uint64).T:
        total = mix(total ^ word)
    return total


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc``, ``version`` and ``spans``: packed starts and ends of strings to remove."""
    buckets, shared = groups(documents.sparkSession), shared_anchors(documents)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, held, texts = zstandard.ZstdCompressor(3), [], []

        def flush() -> pa.RecordBatch:
            rows, text = np.concatenate(held), np.concatenate(texts)
            held.clear()
            texts.clear()
            size = rows["size"].astype(np.int64)
            at, out = np.cumsum(size) - size, []
            for i, r in deal(rows, rows["anchor"] % buckets, buckets):
                r = r[np.argsort(rows["anchor"][r], kind="stable")]
                take = np.repeat(at[r] - np.cumsum(size[r]) + size[r], size[r]) + np.arange(size[r].sum())
                # columns of equal kind compress better than records
                head = b"".join(np.ascontiguousarray(rows[n][r]).tobytes() for n in PIECE.names)
                out.append((i, len(r), packer.compress(head + text[take].tobytes())))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int32(), pa.int32(), pa.binary()))], ["bucket", "n", "pieces"])

        for batch, p in pieces(batches):
            cell = (p.anchor & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            hit = np.flatnonzero((shared[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1)
            if not len(hit):
                continue
            rows, size = np.zeros(len(hit), PIECE), p.count[hit] + LENGTH - 1
            rows["anchor"], rows["start"], rows["size"] = p.anchor[hit] & np.uint64(0xFFFFFFFF), p.start[hit], size
            for name in ("doc", "version"):
                rows[name] = batch.column(name).to_numpy()[p.row[hit]]
            held.append(rows)
            texts.append(p.data[np.repeat(p.at[hit] - np.cumsum(size) + size, size) + np.arange(size.sum())])
            if sum(map(len, texts)) > 24 << 20:
                yield flush()
        if held:
            yield flush()

    def find(bucket: pa.Table) -> pa.Table:
        unpacker, heads, texts = zstandard.ZstdDecompressor(), [], []
        for n, packed in zip(bucket.column("n").to_pylist(), bucket.column("pieces").to_pylist()):
            data, rows, at = unpacker.decompress(packed), np.zeros(n, PIECE), 0
            for name in PIECE.names:
                rows[name] = np.frombuffer(data, PIECE[name], n, at)
                at += n * PIECE[name].itemsize
            heads.append(rows)
            texts.append(np.frombuffer(data, np.uint8, offset=at))
        rows = np.concatenate(heads)
        piece, first, last = (np.concatenate(x) for x in zip(*covered(rows, np.concatenate(texts))))
        spans = np.stack([rows["start"][piece] + first, rows["start"][piece] + last + LENGTH], 1).astype("<i8")
        order = np.lexsort((rows["version"][piece], rows["doc"][piece]))
        doc, version, spans = rows["doc"][piece][order], rows["version"][piece][order], spans[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])
        cuts = np.append(np.flatnonzero(new), len(doc))
        return pa.table({"doc": doc[new], "version": version[new].astype(np.int64),
                         "spans": pa.array([spans[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return (documents.mapInArrow(send, "bucket int, n int, pieces binary")
            .groupBy("bucket").applyInArrow(find, "doc long, version long, spans binary"))


def merge_spans(spans: list[bytes]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    if not spans:
        return []
    both = np.frombuffer(b"".join(spans), "<i8").reshape(-1, 2)
    both = both[np.argsort(both[:, 0], kind="stable")]
    ends = np.maximum.accumulate(both[:, 1])
    new = np.append(True, both[1:, 0] > ends[:-1])
    return list(zip(both[new, 0].tolist(), ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist()))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut from each text every LENGTH-byte string that a document with a smaller id has.

    Works on UTF-8 bytes. Returns doc_id, ``kept`` (the remaining bytes), ``n_bytes`` of
    the input, ``n_removed`` and ``n_spans``, the number of removed runs. Overlapping
    strings all count, and strings are judged on the input, not on what is left. Null text
    is empty. Rows without an id come after all others; rows that share an id are no
    earlier than each other.
    """
    rows = documents.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("doc"),
                            F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF)))
    spans = (repeated_spans(rows.select("doc", "version", "text"))
             .groupBy(F.col("doc").alias("of"), F.col("version").alias("of_version"))
             .agg(F.collect_list("spans").alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                gone, kept, at = merge_spans(spans or []), [], 0
                for start, end in gone:
                    kept.append(text[at:start])
                    at = end
                kept = b"".join([*kept, text[at:]])
                out.append((kept, len(text), len(text) - len(kept), len(gone)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (rows.join(spans, (F.col("doc") == F.col("of")) & (F.col("version") == F.col("of_version")), "left")
            .select(F.col("doc_id").cast("long").alias("doc_id"), "text", "spans")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def remove_repeats_query(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
