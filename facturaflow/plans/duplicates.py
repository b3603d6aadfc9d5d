"""Find documents that a company issued more than once under different keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturaflow.operators.groups import linked_groups
from facturaflow.plans.changes import LATEST_STATES_SQL, current_invoices
from facturaflow.session import scratch_path
from facturaflow.sources.files import write_csv
from facturaflow.sources.tables import Tables

#: Documents this far apart in time and amount may be the same.
MINUTES, CENTS = 60, 1


def micros(column: str) -> Column:
    """Microseconds since 1970 on the clock that the time was read from."""
    return F.expr(f"unix_date(date({column})) * 86400000000L + (hour({column}) * 60 + minute({column})) * 60000000L"
                  f" + bigint(extract(SECOND FROM {column}) * 1000000)")


def likely_duplicates(documents: DataFrame, minutes: int = MINUTES, cents: int = CENTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``documents`` (invoice_id, company_id, cufe, amount,
    created_at) of one company with different keys that are near in time and amount.

    Documents are dealt into cells: one company, one amount, one stretch of ``minutes``. All
    in a cell are near each other, so a document needs one link into each cell around
    it: to the nearest document there whose key isn't its own. That one is among the first
    or last of two keys, so a cell with any number of documents is known by four of them, and
    equal amounts in great number give no more links than documents. The work grows with
    ``cents``, as each amount within reach is a cell.
    """
    window = minutes * 60_000_000
    cell = ["company_id", "cents", "stretch"]
    rows = (documents.select("invoice_id", "company_id", "cufe", (F.col("amount") * 100).cast("long").alias("cents"),
                             micros("created_at").alias("at"))
            .withColumn("stretch", F.floor(F.col("at") / window)).checkpoint())
    place = F.struct("at", "invoice_id")
    keys = rows.groupBy(*cell, "cufe").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    outer = lambda end, order: (
        keys.withColumn("n", F.row_number().over(Window.partitionBy(*cell).orderBy(order))).filter("n <= 2")
        .select(*cell, F.col("cufe").alias("other_cufe"), F.col(f"{end}.at").alias("other_at"),
                F.col(f"{end}.invoice_id").alias("b")))
    # documents look for the first ones of their own and the next stretch, and the last of the one before
    seen = (outer("first", F.col("first")).withColumn("from", F.explode(F.array(F.lit(0), F.lit(-1))))
            .unionByName(outer("last", F.col("last").desc()).withColumn("from", F.lit(1)))
            .withColumn("step", F.explode(F.sequence(F.lit(-cents), F.lit(cents))))
            .withColumns({"stretch": F.col("stretch") + F.col("from"), "cents": F.col("cents") + F.col("step")}))
    return (rows.join(seen, cell).filter((F.col("cufe") != F.col("other_cufe"))
                                         & (F.abs(F.col("at") - F.col("other_at")) <= window))
            .select(F.col("invoice_id").alias("a"), "b"))


def find_duplicate_documents(invoices: DataFrame, minutes: int = MINUTES, cents: int = CENTS) -> DataFrame:
    """Every active invoice that is linked to another, with its group and the group's size.

    Groups hold what is linked directly or through others and are named by their lowest
    invoice id. Invoices without a key or an amount take no part.
    """
    documents = (invoices.filter("active and cufe <> '' and amount is not null")
                 .select("invoice_id", "company_id", "cufe", "amount", "created_at"))
    groups = linked_groups(likely_duplicates(documents, minutes, cents)).checkpoint()
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("documents"))
    return (documents.join(groups.withColumnRenamed("node", "invoice_id"), "invoice_id").join(sizes, "group_id")
            .select("invoice_id", "company_id", "cufe", "amount", "created_at", "group_id", "documents"))


def find_duplicate_documents_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Suspects among the invoices in their latest state; their keys are written as the key
    list ``<out>/keys``, which the portal check and the deactivation read."""
    t = Tables(spark, root)
    out = out or scratch_path(spark, "duplicates")
    columns = ["invoice_id", "modified_at", "company_id", "cufe", "amount", "created_at", "active"]
    current = current_invoices(t.invoices, t.invoice_changes, columns)
    find_duplicate_documents(current).write.parquet(f"{out}/suspects")
    suspects = spark.read.parquet(f"{out}/suspects")
    write_csv(suspects.select("cufe").distinct(), f"{out}/keys")
    return suspects


# ---------------------------------------------------------------- reference SQL (DuckDB)

FIND_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE {LATEST_STATES_SQL},
d AS MATERIALIZED (SELECT * FROM latest WHERE active AND cufe IS NOT NULL AND cufe <> '' AND amount IS NOT NULL),
links AS MATERIALIZED (
  SELECT x.invoice_id AS a, y.invoice_id AS b FROM d x JOIN d y
  ON x.company_id = y.company_id AND x.cufe <> y.cufe AND abs(x.amount - y.amount) <= 0.01
     AND abs(epoch_us(x.created_at) - epoch_us(y.created_at)) <= 3600000000),
reached AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a, min(b) AS group_id, count(*) AS documents FROM reached GROUP BY a)
SELECT invoice_id, company_id, cufe, amount, created_at, group_id, documents FROM d JOIN groups ON a = invoice_id
"""
