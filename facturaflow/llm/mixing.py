"""Mix sources to target weights by repeating documents a Poisson number of times.

A source that should fill more of the mix than it holds is repeated, one that should fill
less is thinned: each document is drawn from a Poisson distribution whose mean is the
source's wanted over its present share. The draw inverts that distribution at a number
hashed from document and seed, so every run gives the same mix, no task needs to know
another's rows, and expected sizes are exact. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.operators.relational import broadcast_if_small

#: Without given weights a source counts with its length to this power: small sources
#: gain, large ones lose.
FLATTEN = 0.7
SEED = 11
COPY = ["repetition", "copy", "shuffle_key"]


def repetition_rates(sizes: DataFrame, weights: dict[str | None, float] | None = None,
                     flatten: float = FLATTEN) -> DataFrame:
    """Mean repetitions of each source from ``sizes`` (source, n_chars), which keep the
    total length. Sources missing in given ``weights`` have weight 0."""
    size = F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double")
    if weights is None:
        weight = F.pow(size, F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.select("source", size.alias("size"), weight.alias("weight"))
    # one row of totals; a source without text has nothing to repeat
    totals = sizes.filter("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    length, sum_weight = (float(x or 0) for x in totals)
    rate = F.col("weight") / F.lit(sum_weight or 1.0) * F.lit(length) / F.col("size")
    return sizes.select("source", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"))


def poisson_steps(rate: F.Column) -> F.Column:
    """Cumulative probabilities of 0, 1, 2, ... events, up to far beyond any draw.

    Summed from logarithms, so that large means do not underflow.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    zero = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state, k):
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(
            state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), zero, add, lambda s: s["sums"])) \
        .otherwise(F.array(F.lit(1.0)))


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, *,
                flatten: float = FLATTEN, seed: int = SEED) -> DataFrame:
    """Repeat and shuffle ``documents`` so that each source fills its share of the text.

    ``weights`` gives the wanted shares by source (any positive scale); without it they
    follow from ``flatten``. Adds ``repetition`` (mean of the draw), ``copy`` (from 1) and
    ``shuffle_key``, by which each output partition is ordered. Null is a source like any
    other. Rows that repeat an id are drawn alike. Sources without any text keep one copy
    on average.
    """
    documents = documents.drop(*COPY)
    sizes = documents.groupBy("source").agg(F.sum(F.char_length("text")).alias("n_chars"))
    rates = repetition_rates(sizes.checkpoint(), weights, flatten)
    steps = broadcast_if_small(rates.select("source", "rate", poisson_steps(F.col("rate")).alias("steps")))
    # the row stays in one column, so that none of its own names can clash
    rows = documents.select(F.struct("*").alias("row"))
    # 53 bits give every double in [0, 1) that a draw needs
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / F.lit(float(1 << 53))
    return (rows.withColumn("draw", draw).join(steps, F.col("row.source").eqNullSafe(F.col("source")))
            .withColumn("copies", F.size(F.filter("steps", lambda p: p <= F.col("draw"))))
            .filter("copies > 0").withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
            .select("row.*", F.col("rate").alias("repetition"), "copy",
                    F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy").alias("shuffle_key"))
            .repartition("shuffle_key").sortWithinPartitions("shuffle_key"))


def mix_sources_query(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that small sources count more, in shuffled order."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
