"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id`` (the smallest node in its group) for the links (``a``, ``b``).

    Each round first takes out the nodes whose only neighbour is a smaller one: they belong
    to its group, whatever that turns out to be. The others are hung onto smaller ones: a
    node's larger neighbours go to its smallest neighbour, then the node itself does. So
    small groups are done after a round or two, and long chains halve in every round. A
    node's neighbours are never gathered, and what is aggregated is stored before it is
    joined, so that Spark can split the join where one node has very many. Links of a node
    to itself and links with nulls are passed over.
    """
    pairs = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    taken_out = []
    while not pairs.isEmpty():
        both = pairs.union(pairs.select("b", "a"))
        near = (both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
                .checkpoint())
        done = near.filter("n = 1 and m < u").select("u", "m")
        taken_out.append(done)
        left = pairs.join(done, F.col("a") == F.col("u"), "left_anti")
        larger = (left.select(F.col("b").alias("a"), F.col("a").alias("b")).join(near, F.col("a") == F.col("u"))
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct().checkpoint())
        least = larger.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).checkpoint()
        pairs = (larger.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).filter("a <> b").distinct().checkpoint())
    groups = links.select(F.col("a").alias("node"), F.col("a").alias("group_id")).limit(0)
    for done in reversed(taken_out):  # what was taken out last is nearest to the smallest node
        found = groups.select(F.col("node").alias("of"), "group_id")
        groups = groups.union(done.join(found, F.col("m") == F.col("of"), "left")
                              .select("u", F.coalesce("group_id", "m"))).checkpoint()
    return groups.union(groups.select("group_id", "group_id").distinct())
