"""Repair jobs: fill invoice fields from the document key, requeue price loads.

Both are set-based rewrites: the change set is computed in one pass and applied with a
keyed update to produce a new snapshot. Re-running them changes nothing further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.sources.stored import write_changed_months
from facturaflow.sources.tables import Tables

BACKFILL_COLUMNS = ["issued_at", "issuer_ruc", "environment", "issuing_type"]


def decode_keys(invoices: DataFrame) -> DataFrame:
    """The four fields a document key carries, per invoice."""
    return invoices.select(
        "invoice_id",
        K.key_ruc("cufe").alias("issuer_ruc"),
        K.key_date("cufe").alias("key_date"),
        K.key_issuing_type("cufe").alias("issuing_type"),
        K.key_environment("cufe").alias("environment"))


def key_field_values() -> dict[str, Column]:
    """Issue time, RUC, environment and issuing type from the raw date and the key.

    Undecodable fields are NULL; an unparsable raw date falls back to the key's date, then
    to creation time."""
    return {"issued_at": K.resolve_issue_time(), "issuer_ruc": K.key_ruc("cufe"),
            "environment": K.key_environment("cufe"), "issuing_type": K.key_issuing_type("cufe")}


def backfill_key_fields(invoices: DataFrame) -> DataFrame:
    """Change set for incomplete invoices: all four fields, overwritten."""
    return R.filter_incomplete(invoices).select(
        "invoice_id", *[value.alias(name) for name, value in key_field_values().items()])


def fill_key_fields(invoices: DataFrame) -> DataFrame:
    """``invoices`` with the fields of incomplete ones filled in place, in the pass that reads them."""
    fill = R.incomplete_condition()
    return invoices.withColumns({
        name: F.when(fill, value).otherwise(F.col(name)) for name, value in key_field_values().items()})


def apply_backfill(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """``invoices`` with changes that were computed elsewhere, as by the backfill stream."""
    return R.update_by_key(invoices, changes, "invoice_id", BACKFILL_COLUMNS)


def take_pending_batch(invoices: DataFrame, n: int = 10_000) -> DataFrame:
    """The next ``n`` incomplete invoices in invoice id order (distributed top-k)."""
    return R.take_pending(R.filter_incomplete(invoices).select("invoice_id", "cufe"), n,
                          ["invoice_id"])


REQUEUE_FLAGS = {"active": True, "complete": False, "processed": False}


def requeue_price_logs(codes: DataFrame, product_codes: DataFrame, price_log: DataFrame,
                       file_log: DataFrame, code: str = "key"
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requeue every load holding a listed external code, in both logs, by log id.

    Returns ``(new_price_log, new_file_log, summary)``. Unlisted products of an affected
    load reset too, since the update is by load. ``summary`` has one row per affected
    log id with the number of rows reset in each log.
    """
    logs = R.logs_for_codes(codes, product_codes, price_log, code=code)
    changes = logs.select("log_id", *[F.lit(v).alias(k) for k, v in REQUEUE_FLAGS.items()])
    cols = list(REQUEUE_FLAGS)
    new_price = R.update_by_key(price_log, changes, "log_id", cols)
    new_file = R.update_by_key(file_log, changes, "log_id", cols)
    price_rows = price_log.join(logs, "log_id", "left_semi").groupBy("log_id").agg(
        F.count(F.lit(1)).alias("price_rows"))
    file_rows = file_log.join(logs, "log_id", "left_semi").groupBy("log_id").agg(
        F.count(F.lit(1)).alias("file_rows"))
    summary = (logs.join(price_rows, "log_id", "left").join(file_rows, "log_id", "left")
               .select("log_id", F.coalesce("price_rows", F.lit(0)).alias("price_rows"),
                       F.coalesce("file_rows", F.lit(0)).alias("file_rows")))
    return new_price, new_file, summary


def price_load_status(price_log: DataFrame, file_log: DataFrame) -> DataFrame:
    """Per load file: its product rows, how many are processed and complete, and the
    number of distinct products. Loads without rows have zero counts."""
    counts = price_log.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("processed")).alias("processed_rows"),
        F.count_if(F.col("complete")).alias("complete_rows"),
        F.count_distinct("product_id").alias("products"))
    return (file_log.select("log_id", "file_name").join(counts, "log_id", "left")
            .select("log_id", "file_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "processed_rows", "complete_rows", "products")]))


# ---------------------------------------------------------------- queries over a folder

def backfill_key_fields_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill the key fields of incomplete invoices in the invoice table."""
    invoices = Tables(spark, root).invoices
    return write_changed_months(invoices, backfill_key_fields(invoices),
                                lambda months, _: fill_key_fields(months), out)


def decode_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return decode_keys(Tables(spark, root).invoices)


def resolve_issue_time_query(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).invoices.select(
        "invoice_id", K.resolve_issue_time().alias("issued_at"))


def take_pending_batch_query(spark: SparkSession, root: str) -> DataFrame:
    return take_pending_batch(Tables(spark, root).invoices)


def filter_incomplete_query(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_incomplete(Tables(spark, root).invoices).select(
        "invoice_id", "date_issue", "issued_at", "issuer_ruc", "environment")


def price_load_status_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_load_status(t.price_log, t.file_log)


# ---------------------------------------------------------------- reference SQL (DuckDB)

INCOMPLETE_SQL = ("date_issue IS NOT NULL AND (issued_at IS NULL OR issuer_ruc IS NULL "
                  "OR environment IS NULL)")

FILTER_INCOMPLETE_SQL = f"""
SELECT invoice_id, date_issue, issued_at, issuer_ruc, environment FROM invoices
WHERE {INCOMPLETE_SQL}
"""

TAKE_PENDING_BATCH_SQL = f"""
SELECT invoice_id, cufe FROM invoices WHERE {INCOMPLETE_SQL} ORDER BY invoice_id LIMIT 10000
"""

DECODE_KEYS_SQL = """
SELECT invoice_id,
       nullif(ltrim(substr(cufe, 4, 20), '0'), '') AS issuer_ruc,
       CASE WHEN regexp_full_match(substr(cufe, 31, 8), '[0-9]{8}')
            THEN CAST(try_strptime(substr(cufe, 31, 8), '%Y%m%d') AS DATE) END AS key_date,
       substr(cufe, 52, 2) AS issuing_type,
       CASE WHEN regexp_full_match(substr(cufe, 54, 1), '[0-9]')
            THEN CAST(substr(cufe, 54, 1) AS TINYINT) END AS environment
FROM invoices
"""

PRICE_LOAD_STATUS_SQL = """
SELECT f.log_id, f.file_name, count(p.log_id) AS rows,
       count(*) FILTER (WHERE p.processed) AS processed_rows,
       count(*) FILTER (WHERE p.complete) AS complete_rows,
       count(DISTINCT p.product_id) AS products
FROM file_log f LEFT JOIN price_log p ON p.log_id = f.log_id
GROUP BY f.log_id, f.file_name
"""

# Issue time as the jobs resolve it: raw ISO text without its offset, rounded half up to
# whole seconds; else the key's date at midnight; else the creation time.
ISSUE_TIME_SQL = """
coalesce(
  date_trunc('second', raw_ts)
    + CASE WHEN epoch_us(raw_ts) % 1000000 >= 500000 THEN INTERVAL 1 SECOND
           ELSE INTERVAL 0 SECOND END,
  CASE WHEN regexp_full_match(substr(cufe, 31, 8), '[0-9]{8}')
       THEN CAST(try_strptime(substr(cufe, 31, 8), '%Y%m%d') AS TIMESTAMP) END,
  created_at)
"""

RAW_ISSUE_TIME_SQL = ("try_cast(regexp_replace(trim(date_issue), '([+-][0-9]{2}:[0-9]{2}|Z)$', '')"
                      " AS TIMESTAMP)")

RESOLVE_ISSUE_TIME_SQL = f"""
SELECT invoice_id, {ISSUE_TIME_SQL} AS issued_at
FROM (SELECT *, {RAW_ISSUE_TIME_SQL} AS raw_ts FROM invoices)
"""

BACKFILL_KEY_FIELDS_SQL = f"""
SELECT invoice_id, {ISSUE_TIME_SQL} AS issued_at,
       nullif(ltrim(substr(cufe, 4, 20), '0'), '') AS issuer_ruc,
       CASE WHEN regexp_full_match(substr(cufe, 54, 1), '[0-9]')
            THEN CAST(substr(cufe, 54, 1) AS TINYINT) END AS environment,
       substr(cufe, 52, 2) AS issuing_type
FROM (SELECT *, {RAW_ISSUE_TIME_SQL} AS raw_ts FROM invoices)
WHERE {INCOMPLETE_SQL}
"""
