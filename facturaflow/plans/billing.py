"""Sales and billing figures that count each fiscal document once.

Invoices that share a document key are copies of one document. The one with the lowest
invoice id stands for it; invoices without a key stand for themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.operators import relational as R
from facturaflow.session import scratch_path
from facturaflow.sources.tables import Tables


def accepted_documents(invoices: DataFrame, **values: Column) -> DataFrame:
    """``cufe``, ``company_id``, ``month`` and ``values`` of each accepted document.

    The values are read as invoices are scanned, so payloads stay out of the shuffle.
    """
    has_key = F.col("cufe").isNotNull() & (F.col("cufe") != "")
    rows = R.filter_state(invoices, codes=[docs.CODE_PROCESSED]).select(
        "invoice_id", F.when(has_key, F.col("cufe")).alias("cufe"),
        F.when(has_key, F.lit("")).otherwise(F.col("invoice_id")).alias("_single"),
        "company_id", month_of("created_at").alias("month"),
        *[v.alias(k) for k, v in values.items()])
    return R.first_per_key(rows, ["cufe", "_single"], ["invoice_id"]).drop("_single")


def month_of(column: str) -> Column:
    return F.trunc(F.to_date(column), "month")


# ---------------------------------------------------------------- item sales

#: A number as JSON writes it; a plain cast would also take texts such as NaN or 5d.
JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?\s*$"


def item_lines(payload: str = "payload") -> Column:
    """The payload's item lines as (item, quantity, price); fields that are absent or no
    numbers are NULL. NULL for a payload without a list or that is no JSON."""
    lines = docs.json_field(docs.parse(payload), "$.gItem", "array<variant>")
    text = lambda line, name: docs.json_field(line, name, "string")
    number = lambda line, name: F.when(text(line, name).rlike(JSON_NUMBER), text(line, name).try_cast("double"))
    return F.transform(lines, lambda line: F.struct(
        docs.json_field(line, "$.dDescProd", "string").alias("item"),
        number(line, "$.dCantCodInt").alias("quantity"), number(line, "$.dPrUnit").alias("price")))


def usable(line: Column) -> Column:
    return line["quantity"].isNotNull() & line["price"].isNotNull()


def item_sales_by_month(invoices: DataFrame) -> DataFrame:
    """Lines, quantity and value sold per company, month and item."""
    sold = (accepted_documents(invoices, lines=F.filter(item_lines(), usable))
            .select("company_id", "month", F.explode("lines").alias("line")))
    return (sold.groupBy("company_id", "month", F.col("line.item").alias("item"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("line.quantity").alias("quantity"),
                 F.sum(F.col("line.quantity") * F.col("line.price")).alias("value")))


def unusable_items(invoices: DataFrame) -> DataFrame:
    """Accepted documents that sales leave out in whole (``broken``) or in part."""
    lines = item_lines()
    return (accepted_documents(invoices, broken=docs.parse("payload").isNull(),
                               unusable_lines=F.size(F.filter(lines, lambda x: ~usable(x))))
            .filter("broken or unusable_lines > 0")
            .select("invoice_id", "broken", F.greatest("unusable_lines", F.lit(0)).alias("unusable_lines")))


# ---------------------------------------------------------------- net billing

NOTE_ACCEPTED = "SI"


def accepted_credits(notes: DataFrame) -> DataFrame:
    """``note_id``, ``month``, the credited document's key ``of_cufe`` and the ``amount`` of
    each accepted credit note, NULL where the payload lacks them."""
    reference = docs.json_field(docs.parse("payload"), "$.gDGen.gDFRef[0].gDFRefFE.dCUFERef", "string")
    rows = notes.filter(F.col("state") == NOTE_ACCEPTED).select(
        "note_id", month_of("created_at").alias("month"),
        F.regexp_replace(reference, "^FE", "").alias("of_cufe"),
        docs.payload_total("payload").alias("amount"))
    return rows.dropDuplicates(["note_id"])


def monthly_net_billing(invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """Documents billed less accepted credits per company and month."""
    documents = accepted_documents(invoices, amount=F.col("amount"))
    owners = documents.filter("cufe is not null").select(F.col("cufe").alias("of_cufe"), "company_id")
    credits = accepted_credits(notes).filter("amount is not null").join(owners, "of_cufe")
    money, none, one = "decimal(18,2)", F.lit(0).cast("decimal(18,2)"), F.lit(1)
    rows = documents.select("company_id", "month", one.alias("document"), F.lit(0).alias("credit"),
                            F.coalesce("amount", none).cast(money).alias("billed"), none.alias("credited")) \
        .union(credits.select("company_id", "month", F.lit(0), one, none, F.col("amount").cast(money)))
    total = lambda c: F.sum(c).cast("decimal(28,2)")
    return (rows.groupBy("company_id", "month")
            .agg(F.sum("document").alias("documents"), total("billed").alias("billed"),
                 F.sum("credit").alias("credits"), total("credited").alias("credited"))
            .withColumn("net", (F.col("billed") - F.col("credited")).cast("decimal(28,2)")))


def uncounted_credits(invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """Accepted credit notes that net billing leaves out, with the reason."""
    known = (accepted_documents(invoices).filter("cufe is not null")
             .select(F.col("cufe").alias("of_cufe"), F.lit(True).alias("known")))
    reason = (F.when(F.col("of_cufe").isNull(), "no_reference").when(F.col("known").isNull(), "no_document")
              .when(F.col("amount").isNull(), "no_total"))
    return (accepted_credits(notes).join(known, "of_cufe", "left").withColumn("reason", reason)
            .filter("reason is not null").select("note_id", "of_cufe", "reason"))


# ---------------------------------------------------------------- queries over a folder

def item_sales_by_month_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Item sales; documents left out go to ``<out>/unusable``."""
    invoices = Tables(spark, root).invoices
    unusable_items(invoices).write.parquet(f"{out or scratch_path(spark, 'item_sales')}/unusable")
    return item_sales_by_month(invoices)


def monthly_net_billing_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Net billing; credit notes left out go to ``<out>/uncounted``."""
    t = Tables(spark, root)
    uncounted_credits(t.invoices, t.credit_notes).write.parquet(
        f"{out or scratch_path(spark, 'net_billing')}/uncounted")
    return monthly_net_billing(t.invoices, t.credit_notes)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACCEPTED_SQL = """accepted AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(nullif(cufe, ''), 'id ' || invoice_id)
                                 ORDER BY invoice_id) AS n
    FROM invoices WHERE active AND response_code = '0920') WHERE n = 1)"""

ITEM_SALES_BY_MONTH_SQL = f"""
WITH {ACCEPTED_SQL}, lines AS (
  SELECT company_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
         unnest(CAST(json_extract(payload, '$.gItem') AS JSON[])) AS line
  FROM accepted WHERE json_valid(payload)), fields AS (
  SELECT company_id, month, json_extract_string(line, '$.dDescProd') AS item,
         try_cast(json_extract_string(line, '$.dCantCodInt') AS DOUBLE) AS quantity,
         try_cast(json_extract_string(line, '$.dPrUnit') AS DOUBLE) AS price FROM lines)
SELECT company_id, month, item, count(*) AS lines, round(sum(quantity), 6) AS quantity,
       round(sum(quantity * price), 6) AS value
FROM fields WHERE quantity IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""

MONTHLY_NET_BILLING_SQL = f"""
WITH {ACCEPTED_SQL}, notes AS (
  SELECT DISTINCT ON (note_id) note_id, created_at,
         regexp_replace(json_extract_string(payload, '$.gDGen.gDFRef[0].gDFRefFE.dCUFERef'), '^FE', '') AS ref,
         try_cast(json_extract_string(payload, '$.gTot.dVTot') AS DECIMAL(18,2)) AS total
  FROM credit_notes WHERE state = 'SI' AND json_valid(payload)), moves AS (
  SELECT company_id, created_at, 1 AS d, 0 AS c, coalesce(amount, 0) AS billed, 0 AS credited FROM accepted
  UNION ALL
  SELECT a.company_id, n.created_at, 0, 1, 0, n.total FROM notes n JOIN accepted a ON a.cufe = n.ref
  WHERE n.total IS NOT NULL AND a.cufe <> '')
SELECT company_id, CAST(date_trunc('month', created_at) AS DATE) AS month, sum(d) AS documents,
       sum(billed) AS billed, sum(c) AS credits, sum(credited) AS credited, sum(billed) - sum(credited) AS net
FROM moves GROUP BY ALL"""
