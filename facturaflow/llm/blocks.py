"""Compare all rows of a group with each other, without a task that holds a large group.

A large group is cut into blocks of bounded size. Every pair of blocks is a part of its own,
for any task to take, so any two rows of a group meet in exactly one part, or, if they are in
one block, in all parts of that block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a block, and bytes of what is compared in it, about.
BLOCK_ROWS, BLOCK_BYTES = 500, 2 << 20
#: Columns that tell parts apart: blocks ``one`` and ``two`` of a group, equal for a block with itself.
PART = ("group_id", "one", "two")


def with_blocks(rows: DataFrame) -> DataFrame:
    """Add ``blocks``, how many each row's group is cut into, to ``rows`` (group_id, n_bytes)."""
    large = (rows.groupBy(F.col("group_id").alias("of_group"))
             .agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS),
                             F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
             .filter("blocks > 1"))
    return (rows.join(large, F.col("group_id") == F.col("of_group"), "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1))).drop("of_group"))


def in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` (group_id, key, blocks) once for each part that they belong to.

    Adds the columns of ``PART`` and ``side``, true for rows of block ``two``.
    """
    dealt = (rows.withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
            .withColumn("side", F.col("own") == F.col("two")).drop("own", "other", "blocks"))
