"""Quality classifier: a byte-level convolutional network, trained and run with numpy.

A text's UTF-8 bytes are read in small windows, each passed through learned filters. The
strongest answers within a chunk describe that chunk; chunks overlap and cover the whole
document. Hidden units look at each chunk, the strongest answer of every unit over all
chunks describes the document, and a logistic unit turns that into one probability.
Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.llm.frames import raw, slices, with_field

#: Bytes under a filter, and from one filter position to the next.
WIDTH, STRIDE = 8, 4
#: Filter positions in a chunk, and from one chunk to the next.
CHUNK, HOP = 32, 16
BYTE_DIMS, FILTERS, HIDDEN = 6, 32, 24
#: Labelled documents that are sampled for training, at most and in equal parts by label.
TRAINING_ROWS = 3000
#: Chunks of one document that a training step looks at; scoring uses every chunk.
TRAINING_CHUNKS = 256
#: Share of good documents that a step sees as a short excerpt. Good text is good at any
#: length, but short documents are rare in a sample.
EXCERPTS = 0.3
EPOCHS, BATCH, RATE = 12, 32, 0.004
ACCEPT = 0.7

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    shape = {"bytes": (256, BYTE_DIMS), "filters": (WIDTH * BYTE_DIMS, FILTERS),
             "hidden": (FILTERS, HIDDEN), "out": (HIDDEN, 1)}
    w = {k: (rng.standard_normal(s) * (0.5 if k == "bytes" else (2 / s[0]) ** 0.5))
         .astype(np.float32) for k, s in shape.items()}
    return w | {"filter_bias": np.zeros(FILTERS, np.float32),
                "hidden_bias": np.zeros(HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}


def chunk_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes of every filter position of every chunk: (chunks, CHUNK, WIDTH).

    The end is padded with zero bytes, so that the last chunk is full; an empty text has
    one chunk of zeros.
    """
    covered = STRIDE * (CHUNK - 1) + WIDTH
    chunks = 1 + max(0, -(-(len(data) - covered) // (STRIDE * HOP)))
    padded = np.zeros((chunks - 1) * STRIDE * HOP + covered, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.as_strided(
        padded, (chunks, CHUNK, WIDTH), (STRIDE * HOP, STRIDE, 1), writeable=False)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Weights:
    """Fit the network with Adam on the logistic loss, in an order fixed by ``seed``."""
    rng, w = np.random.default_rng(seed), new_weights(seed)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    step = 0
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            parts = []
            for r in rows:
                text = np.frombuffer(texts[r], np.uint8)
                if labels[r] and len(text) > 15 and rng.random() < EXCERPTS:
                    size = int(15 * (min(len(text), 300) / 15) ** rng.random())
                    start = rng.integers(len(text) - size + 1)
                    text = text[start:start + size]
                x = chunk_bytes(text)
                if len(x) > TRAINING_CHUNKS:
                    x = x[rng.choice(len(x), TRAINING_CHUNKS, replace=False)]
                parts.append(x)
            step += 1
            for k, g in gradients(w, parts, labels[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                w[k] = w[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-7)
    return w


def gradients(w: Weights, parts: list[np.ndarray], labels: np.ndarray) -> Weights:
    """Gradient of the mean loss over documents given as chunk bytes.

    Through a maximum only the winning position or chunk passes its share back.
    """
    x = np.concatenate(parts)
    starts = np.cumsum([0, *map(len, parts)])
    windows = w["bytes"][x].reshape(len(x), CHUNK, -1)
    answers = windows @ w["filters"]
    winner = answers.argmax(1)  # (chunks, filters)
    pooled = np.take_along_axis(answers, winner[:, None], 1)[:, 0] + w["filter_bias"]
    features = np.maximum(pooled, 0)
    units = features @ w["hidden"] + w["hidden_bias"]
    best = np.stack([a + units[a:b].argmax(0) for a, b in zip(starts, starts[1:])])
    top = units[best, np.arange(HIDDEN)]
    document = np.maximum(top, 0)
    error = (logistic(document @ w["out"][:, 0] + w["bias"]) - labels)[:, None] / len(parts)

    g = {"out": document.T @ error, "bias": error.sum(0)}
    d_units = np.zeros_like(units)
    np.add.at(d_units, (best, np.arange(HIDDEN)), (error @ w["out"].T) * (top > 0))
    g["hidden"], g["hidden_bias"] = features.T @ d_units, d_units.sum(0)
    d_pooled = (d_units @ w["hidden"].T) * (pooled > 0)
    g["filter_bias"] = d_pooled.sum(0)
    used = np.flatnonzero(d_pooled.any(1))
    won = windows[used[:, None], winner[used]]  # (used, filters, width * dims)
    g["filters"] = np.einsum("cf,cfk->kf", d_pooled[used], won)
    d_window = (d_pooled[used][:, :, None] * w["filters"].T).reshape(-1, BYTE_DIMS)
    g["bytes"] = np.zeros_like(w["bytes"])
    np.add.at(g["bytes"], x[used[:, None], winner[used]].reshape(-1), d_window)
    return {k: v.astype(np.float32) for k, v in g.items()}


def score_bytes(w: Weights, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text between ``offsets`` of ``data``."""
    covered, hop = STRIDE * (CHUNK - 1) + WIDTH, STRIDE * HOP
    sizes = np.diff(offsets)
    chunks = 1 + np.maximum(0, -(-(sizes - covered) // hop))
    # texts follow each other, each padded to whole chunks, so that filters run only once
    begin = np.concatenate([[0], np.cumsum((chunks - 1) * hop + covered)])
    padded = np.zeros(begin[-1] + STRIDE, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begin[:-1] - offsets[:-1], sizes)] = data
    n = (len(padded) - WIDTH) // STRIDE + 1
    windows = np.lib.stride_tricks.as_strided(padded, (n, WIDTH), (STRIDE, 1), writeable=False)
    answers = w["bytes"][windows].reshape(n, -1) @ w["filters"]
    first = np.repeat(begin[:-1] // STRIDE, chunks) + HOP * (
        np.arange(chunks.sum()) - np.repeat(np.cumsum(chunks) - chunks, chunks))
    # every second maximum is over one chunk, from its first position to its end
    pooled = np.maximum.reduceat(answers, np.stack([first, first + CHUNK], 1).ravel())[::2]
    units = np.maximum(pooled + w["filter_bias"], 0) @ w["hidden"] + w["hidden_bias"]
    document = np.maximum(np.maximum.reduceat(units, np.cumsum(chunks) - chunks), 0)
    return logistic(document @ w["out"][:, 0] + w["bias"])


def training_sample(documents: DataFrame, labels: DataFrame,
                    rows: int = TRAINING_ROWS) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, half of them of each label.

    The choice depends on ids only, so a second run trains the same network.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    order = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("quality") == q).orderBy(order, "doc_id").limit(rows // 2)
              for q in (0, 1)]
    sample = (documents.select("doc_id", "text")
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # at most ``rows`` rows
              .select(F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"), "quality",
                      order.alias("order")).orderBy("order", "text").limit(rows).collect())
    return [bytes(r.text) for r in sample], np.array([r.quality for r in sample], np.float32)


def score_quality(documents: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score`` to every document: the probability that its quality is good.

    ``labels`` (doc_id, quality 0 or 1) are learned from; other values are passed over.
    With labels of one kind or none, every score is that kind, or 0.5. Null text counts
    as empty; empty texts are scored like any other.
    """
    texts, known = training_sample(documents, labels, rows)
    constant = None if len(set(known)) == 2 else float(known[0]) if len(known) else 0.5
    weights = train(texts, known) if constant is None else {}
    columns = documents.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = np.full(batch.num_rows, constant) if constant is not None else \
                score_bytes(weights, *raw(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    return columns.mapInArrow(run, with_field(columns, "score", "double"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no score learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return score_quality(documents, labels.filter(~held_out(F.col("doc_id"))))


def score_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned without the held-out quarter of labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return quality_scores(spark, documents, root).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
