"""Find the documents that people mean when a key they typed has one slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import keys as K
from facturaflow.plans.reconcile import BARE_SQL
from facturaflow.sources.tables import Tables


def one_left_out(key: str) -> Column:
    """Hashes of a text and of all texts that lack one of its characters.

    Texts that differ in one replaced, missing or extra character have one in common.
    """
    whole = F.col(key)
    without = F.transform(F.sequence(F.lit(1), F.char_length(whole)), lambda i: F.xxhash64(
        F.concat(F.substring(whole, F.lit(1), i - 1), F.substring(whole, i + 1, F.char_length(whole)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(whole)), without))


def one_edit_apart(asked: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of ``bare`` in ``asked`` and ``cufe`` in ``known`` with one wrong, missing or
    extra character. Both hold different, non-empty texts.

    Each key makes as many rows as it has characters, which Spark's estimate of a table's size
    leaves out. So these rows have hashes in place of the keys, and are never broadcast.
    """
    asked, known = asked.withColumn("a", F.xxhash64("bare")), known.withColumn("b", F.xxhash64("cufe"))
    left = asked.select("a", F.explode(one_left_out("bare")).alias("part"))
    right = known.select("b", F.explode(one_left_out("cufe")).alias("part"))
    met = left.hint("merge").join(right, "part").select("a", "b").distinct()
    return (met.join(asked, "a").join(known, "b").select("bare", "cufe")
            .filter(F.levenshtein("bare", "cufe", 1) == 1))


def correct_mistyped_keys(typed: DataFrame, invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """A verdict for each row of ``typed``: exact, corrected, ambiguous or unknown.

    ``cufe`` is the stored key that is meant, if there is only one, and ``candidates`` the
    number of stored keys one slip away from a key that isn't stored itself.
    """
    known = (invoices.select("cufe").union(notes.select("cufe")).filter("cufe <> ''").distinct())
    rows = typed.select("entry_id", "typed", K.bare_key("typed").alias("bare"))
    bares = rows.select("bare").filter("bare <> ''").distinct()
    exact = bares.join(known, F.col("bare") == F.col("cufe"), "left_semi").checkpoint()
    near = one_edit_apart(bares.join(exact, "bare", "left_anti"), known).groupBy("bare").agg(
        F.count(F.lit(1)).alias("n"), F.min("cufe").alias("near"))
    found = exact.select(F.col("bare").alias("_bare"), F.lit(0).cast("long").alias("n"), F.col("bare").alias("near")).union(near)
    n = F.coalesce("n", F.lit(0))
    return rows.join(found, F.col("bare") == F.col("_bare"), "left").select(
        "entry_id", "typed",
        F.when(n > 1, "ambiguous").when(n == 1, "corrected").when(F.col("near").isNotNull(), "exact")
        .otherwise("unknown").alias("verdict"),
        F.when(n <= 1, F.col("near")).alias("cufe"), n.alias("candidates"))


def correct_mistyped_keys_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return correct_mistyped_keys(t.typed_keys, t.invoices, t.credit_notes)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CORRECT_MISTYPED_KEYS_SQL = f"""
WITH known AS MATERIALIZED (SELECT DISTINCT cufe FROM (SELECT cufe FROM invoices UNION ALL SELECT cufe FROM credit_notes)
                            WHERE cufe <> ''),
t AS MATERIALIZED (SELECT entry_id, typed, {BARE_SQL.format(c='typed')} AS bare FROM typed_keys),
near AS (SELECT bare, count(*) AS n, min(cufe) AS cufe
         FROM (SELECT DISTINCT bare FROM t WHERE bare <> '' AND bare NOT IN (SELECT cufe FROM known)) b
         JOIN known k ON abs(length(bare) - length(cufe)) <= 1
           AND (left(bare, length(bare) // 2) = left(cufe, length(bare) // 2)
                OR right(bare, length(bare) - length(bare) // 2 - 1) = right(cufe, length(bare) - length(bare) // 2 - 1))
           AND levenshtein(bare, cufe) = 1 GROUP BY bare)
SELECT entry_id, typed,
  CASE WHEN bare IN (SELECT cufe FROM known) THEN 'exact' WHEN n = 1 THEN 'corrected'
       WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS verdict,
  CASE WHEN bare IN (SELECT cufe FROM known) THEN bare WHEN n = 1 THEN near.cufe END AS cufe,
  coalesce(n, 0) AS candidates
FROM t LEFT JOIN near USING (bare)
"""
