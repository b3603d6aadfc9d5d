"""Find all documents with similar wording: an n-gram Jaccard join by chosen paths.

A document is the set of its five-word runs, sampled as a signature of minimum hashes.
Each run of the search splits the documents again and again on a few places of the
signature: who shares the token there stays together. Dissimilar documents part soon,
similar ones meet in some small bucket, where all are compared. Runs repeat with other
places until a pair at the wanted similarity has been met with the wanted probability.
What met is then verified on the whole sets, for groups of connected documents. Large
groups are cut into blocks, and each pair of blocks is verified by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.llm.blocks import PART, in_parts, with_blocks
from facturaflow.llm.frames import free_shuffles, groups, slices
from facturaflow.llm.words import mix, shingle_hashes
from facturaflow.operators.groups import linked_groups

SIMILARITY, RECALL = 0.8, 0.999
#: Places in a signature, and levels of splits before documents are sent to buckets.
PLACES, LEVELS = 64, 2
#: Buckets above this size are split further where they are, in so many runs that a pair at
#: the wanted similarity still meets with probability WITHIN.
BUCKET, WITHIN = 500, 0.95
#: Deviations of a signature's estimate that a candidate may lie below the similarity.
DEVIATIONS = 3.5

_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, PLACES, np.uint64) | np.uint64(1)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest hash of each text's shingles under every place's own hash function."""
    out = np.empty((len(offsets) - 1, PLACES), np.uint64)
    for place, factor in enumerate(_FACTORS):
        hashed = shingles * factor
        hashed ^= hashed >> np.uint64(32)
        out[:, place] = np.minimum.reduceat(hashed, offsets[:-1])
    return out


def chosen(paths: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places that each path is split on: one, and at times a second.

    1 / similarity places on average keep the expected number of paths that two documents
    of that similarity share. The choice follows from the path alone, so all documents on
    it make the same one. Returns first and second place and whether the second counts.
    """
    dice = mix(paths + np.uint64(0x51ED2701))
    one = dice % np.uint64(PLACES)
    other = (one + np.uint64(1) + (dice >> np.uint64(8)) % np.uint64(PLACES - 1)) % np.uint64(PLACES)
    return one, other, (dice >> np.uint64(32)) < np.uint64((1 / similarity - 1) * 2 ** 32)


def runs_needed(similarity: float, recall: float, levels: int = LEVELS, within: float = WITHIN) -> int:
    """Runs after which a pair at ``similarity`` has been found with probability ``recall``.

    In each it must stay together for ``levels`` splits, and then be found in its bucket,
    which happens with probability ``within``.
    """
    second, meet = 1 / similarity - 1, 1.0
    for _ in range(levels):
        one = similarity * meet
        meet = (1 - second) * one + second * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet * within)) if meet * within < 1 else 1


def split(paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray,
          similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """One level: the paths and rows that follow from ``paths`` held by ``rows``."""
    one, other, twice = chosen(paths, similarity)
    follow = lambda p, r, place: mix(p ^ mix(tokens[r, place].astype(np.uint64) + place))
    return (np.concatenate([follow(paths, rows, one), follow(paths[twice], rows[twice], other[twice])]),
            np.concatenate([rows, rows[twice]]))


def gather(tokens: np.ndarray, least: float) -> np.ndarray:
    """Label the connected rows of a bucket, where rows sharing ``least`` places are linked.

    A row that is reached is compared only with those not reached yet. In a large group of
    similar rows the first ones reach nearly all others, so the work stays close to linear.
    """
    labels = np.full(len(tokens), -1)
    left = np.arange(len(tokens))
    while len(left):
        label, front = left[0], [left[0]]
        labels[label], left = label, left[1:]
        while front and len(left):
            near = np.count_nonzero(tokens[left] == tokens[front.pop()], axis=1) >= least
            reached, left = left[near], left[~near]
            labels[reached] = label
            front.extend(reached.tolist())
    return labels


def search_bucket(path: int, keys: np.ndarray, tokens: np.ndarray, similarity: float,
                  least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links (key, key of its group's first row) within a bucket.

    A large one is split in several runs, the more the deeper its splits go.
    """
    links, run, depth = [], 0, 0
    while run == 0 or run < runs_needed(similarity, WITHIN, depth, 1):
        start = mix(np.array([path], np.uint64) + np.uint64(run))[0]
        found, reached = search_once(start, keys, tokens, similarity, least)
        if not reached:  # all rows were compared
            return found
        links, run, depth = links + found, run + 1, max(depth, reached)
    return links


def search_once(path: int, keys: np.ndarray, tokens: np.ndarray, similarity: float,
                least: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Links from one run of splits, which go on while parts are large, and their depth."""
    if len(keys) > BUCKET:
        paths, rows = split(np.full(len(keys), path, np.uint64), np.arange(len(keys)), tokens, similarity)
        order = np.argsort(paths, kind="stable")
        paths, rows = paths[order], rows[order]
        cuts = np.flatnonzero(np.diff(paths)) + 1
        parts = [p for p in zip(paths[np.r_[0, cuts]], np.split(rows, cuts)) if len(p[1]) > 1]
        # if most stay together they are alike, and comparing them is cheap
        if max((len(r) for _, r in parts), default=0) < 0.5 * len(keys):
            found = [search_once(p, keys[r], tokens[r], similarity, least) for p, r in parts]
            return [x for links, _ in found for x in links], 1 + max((d for _, d in found), default=0)
    labels = gather(tokens, least)
    linked = labels != np.arange(len(labels))
    return [(keys[linked], keys[labels[linked]])], 0


def candidate_links(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` between keys of ``texts`` (key, text) that connect similar ones."""
    runs = runs_needed(similarity, recall)
    buckets = groups(texts.sparkSession)
    least = PLACES * (similarity - DEVIATIONS * math.sqrt(similarity * (1 - similarity) / PLACES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal texts go out once from each task
        for batch in slices(batches, "text"):
            keys = batch.column("key").to_numpy()
            new = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()])
            shingles, offsets = shingle_hashes(batch.column("text"))
            filled = np.diff(offsets) > 0
            if not (new & filled).any():
                continue
            # texts without words lie between others and hold no shingle
            tokens = signatures(shingles, np.append(offsets[:-1][filled], offsets[-1]))
            keys, tokens = keys[filled][new[filled]], tokens[new[filled]]
            rows = np.tile(np.arange(len(keys)), runs)
            paths = mix(np.repeat(np.arange(runs, dtype=np.uint64), len(keys)) + np.uint64(99))
            for _ in range(LEVELS):
                paths, rows = split(paths, rows, tokens, similarity)
            short = np.ascontiguousarray(tokens.astype(np.uint8))
            for at in range(0, len(rows), 20_000):
                r, p = rows[at:at + 20_000], paths[at:at + 20_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((p % np.uint64(buckets)).astype(np.int32)), pa.array(p.view(np.int64)),
                     pa.array(keys[r]), pa.array([x.tobytes() for x in short[r]], pa.binary())],
                    ["bucket", "path", "key", "tokens"])

    def meet(bucket: pa.Table) -> pa.Table:
        paths = bucket.column("path").to_numpy().view(np.uint64)
        keys = bucket.column("key").to_numpy()
        tokens = np.frombuffer(b"".join(bucket.column("tokens").to_pylist()), np.uint8).reshape(-1, PLACES)
        order = np.lexsort((keys, paths))
        paths, keys = paths[order], keys[order]
        once = np.ones(len(keys), bool)
        once[1:] = (paths[1:] != paths[:-1]) | (keys[1:] != keys[:-1])
        order, paths, keys = order[once], paths[once], keys[once]
        cuts = np.r_[0, np.flatnonzero(np.diff(paths)) + 1, len(paths)]
        links = [(keys[:0], keys[:0])]
        for i in np.flatnonzero(np.diff(cuts) > 1):
            rows = slice(cuts[i], cuts[i + 1])
            links += search_bucket(paths[cuts[i]], keys[rows], tokens[order[rows]], similarity, least)
        a, b = (np.concatenate(x) for x in zip(*links))
        return pa.table({"a": a, "b": b})

    return (texts.mapInArrow(send, "bucket int, path long, key long, tokens binary")
            .groupBy("bucket").applyInArrow(meet, "a long, b long"))


def linked_sets(sets: list[np.ndarray], similarity: float, side: np.ndarray | None = None,
                work: int = 1 << 24) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of sets, their first index and which of all sets each is similar to.

    With ``side``, sets of the same side are not compared. Shared elements are counted by
    multiplying membership matrices, a limited number of elements at a time, so that memory
    stays near ``work`` numbers.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # elements of one set only are shared by none
    shared = times[element] > 1
    number = np.cumsum(times > 1) - 1
    owner, element = owner[shared], number[element[shared]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total, width = int((times > 1).sum()), max(1, min(4096, work // len(sets)))
    height = max(1, work // len(sets))
    for top in range(0, len(sets), height):
        common = np.zeros((min(height, len(sets) - top), len(sets)), np.float32)
        for left in range(0, total, width):
            a, b = np.searchsorted(element, [left, left + width])
            member = np.zeros((len(sets), min(width, total - left)), np.float32)
            member[owner[a:b], element[a:b] - left] = 1
            common += member[top:top + height] @ member.T
        either = sizes[top:top + height, None] + sizes - common
        near = common >= np.float32(similarity) * either - 1e-3
        near[np.arange(len(near)), top + np.arange(len(near))] = False
        if side is not None:
            near &= side[top:top + height, None] != side
        yield top, near


def verify(part: pa.Table, similarity: float) -> pa.Table:
    """Exact links within one part of a group of texts (key, text, one, two, side).

    For each key the number of links, and the smallest key that they lead to, its own
    included.
    """
    keys, first = np.unique(part.column("key").to_numpy(), return_index=True)
    part = part.take(pa.array(first)).combine_chunks()
    sets: list[np.ndarray] = []
    for batch in slices(part.select(["text"]).to_batches(), "text"):
        shingles, offsets = shingle_hashes(batch.column("text"))
        sets += [np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]
    within = part.column("one")[0] == part.column("two")[0]
    side = None if within else part.column("side").to_numpy()
    reached, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    for top, near in linked_sets(sets, similarity, side):
        links[top:top + len(near)] = near.sum(1)
        for row, partners in enumerate(near):
            met = np.unique(np.append(reached[partners], reached[top + row]))
            if len(met) > 1:
                reached[np.isin(reached, met)] = met[0]
    return pa.table({"key": keys, "least_key": keys[reached], "n_links": links})


def text_classes(rows: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Class of each different text in ``rows`` (doc_id, key, text), one row per key."""
    found = linked_groups(candidate_links(rows.select("key", "text"), similarity, recall))
    firsts = (rows.groupBy("key").agg(F.min("doc_id").alias("of_id"), F.max(F.octet_length("text")).alias("n_bytes"))
              .withColumnRenamed("key", "of_key"))
    candidates = firsts.join(found.withColumnRenamed("node", "of_key"), "of_key").checkpoint()
    asked = with_blocks(candidates)
    # one row for each text in question; the join spreads by id, so copies don't pile up
    texts = rows.join(asked, (F.col("key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_id")))
    verified = (in_parts(texts.select("group_id", "key", "text", "blocks")).groupBy(*PART)
                .applyInArrow(lambda part: verify(part, similarity), "key long, least_key long, n_links long")
                .filter("n_links > 0").checkpoint())
    # parts may connect what others do not
    members = (linked_groups(verified.select(F.col("key").alias("a"), F.col("least_key").alias("b")))
               .join(verified.groupBy(F.col("key").alias("node")).agg(F.sum("n_links").alias("n_links")), "node")
               .join(candidates.select(F.col("of_key").alias("node"), "of_id"), "node").checkpoint())
    heads = (members.groupBy(F.col("group_id").alias("of_group"))  # rows without an id come last
             .agg(F.min(F.struct(F.col("of_id").isNull().alias("last"), "of_id", "node")).alias("head")).checkpoint())
    linked = (members.join(heads, F.col("group_id") == F.col("of_group"))
              .select(F.col("node").alias("of_key"), F.col("head.of_id").alias("class_id"),
                      F.col("head.node").alias("class_key"), "n_links"))
    is_linked = F.col("class_key").isNotNull()
    # stored, so that the join with all rows is planned afresh and can split a much copied text
    classes = firsts.join(linked, "of_key", "left").select(
        "of_key", F.when(is_linked, F.col("class_id")).otherwise(F.col("of_id")).alias("class_id"),
        F.coalesce("class_key", "of_key").alias("class_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links")).checkpoint()
    free_shuffles(rows.sparkSession)
    return classes


def keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("text"))


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY,
                      recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for each row of ``documents`` (doc_id, text).

    Two texts are linked if the Jaccard similarity of their sets of five-word runs is at
    least ``similarity``; a class holds all that links connect, and has the smallest
    doc_id in it as its id. ``n_links`` counts the different texts linked to a row's own;
    equal texts are in one class and share their links. Texts of fewer than five words
    are one run; texts without words, null as empty, are linked to none.
    """
    rows = keyed(documents)
    classes = text_classes(rows, similarity, recall)
    return (rows.select("doc_id", "key").join(classes, F.col("key") == F.col("of_key"))
            .select("doc_id", "class_id", "n_links"))


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY,
                     recall: float = RECALL) -> DataFrame:
    """``documents`` with one row of each class: that with the smallest doc_id.

    Of rows that repeat this id the class keeps one; rows without an id only stay if no
    other is in their class.
    """
    rows = keyed(documents)
    heads = (text_classes(rows, similarity, recall).filter("of_key = class_key")
             .select("class_id", "class_key"))
    key = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    return (documents.withColumn("_key", key)
            .join(heads, documents["doc_id"].eqNullSafe(heads["class_id"]) & (F.col("_key") == heads["class_key"]),
                  "left_semi")
            .dropDuplicates(["doc_id", "_key"]).drop("_key"))


def similar_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
