"""Structured Streaming versions of the jobs, resumable across restarts.

Every job reads arriving files (``readStream`` with a bound on the files or bytes of each
micro-batch), keeps its progress in a checkpoint, and writes each micro-batch
idempotently: a ``foreachBatch`` writer overwrites ``<out>/batch_id=<n>``, so a batch
replayed after a failure replaces its own earlier attempt instead of adding to it.
Runs use ``trigger(availableNow=True)``: they drain what is there and stop; rows that
arrive meanwhile wait for the next run.

Two state patterns are used:

* **ledger as state** (worklist draining, key verification, taxpayers): the set of
  answered keys never expires and has no event time, so it lives in the output
  ledgers, which each batch anti-joins before doing any work;
* **latest per key** (deduplicated answers, portal verdicts, outcome counts): a
  streaming ``max_by`` aggregation in update mode whose changed rows are appended per
  batch; the current table is the last increment per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.plans.reconcile import (RECONCILE_WORKLIST_SQL, pending_worklist,
                                         reconcile_worklist)
from facturaflow.plans.repair import BACKFILL_KEY_FIELDS_SQL, backfill_key_fields
from facturaflow.plans.submit import (LEDGER_COLUMNS, latest_answers_sql, outcome_sql,
                                      taxpayer_ledger_sql, validate_taxpayers)
from facturaflow.plans.verify import BASIC_SQL, NOT_FOUND_SQL, verify_key_file
from facturaflow.session import scratch_path
from facturaflow.sources.tables import Tables, stream_table

BATCH = "batch_id"


# ---------------------------------------------------------------- plumbing

def run_available(stream: DataFrame, checkpoint: str,
                  handler: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", sink_path: str | None = None) -> None:
    """Process everything available now and stop. With ``handler`` each micro-batch goes
    to ``foreachBatch``; otherwise rows go to a Parquet file sink at ``sink_path``
    (exactly-once through the sink's own log)."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        w = w.foreachBatch(handler)
    else:
        w = w.format("parquet").option("path", sink_path)
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows."""
    df.write.mode("overwrite").parquet(os.path.join(out, f"{BATCH}={batch_id}"))


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All written batches of ``out`` with their ``batch_id`` (empty if none yet)."""
    full = f"{schema}, {BATCH} bigint"
    try:
        return spark.read.schema(full).option("basePath", out).parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], full)


def earlier_batches(spark: SparkSession, out: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id``: the state a replayed batch may use."""
    return read_batches(spark, out, schema).filter(F.col(BATCH) < batch_id)


def latest_per_key(stream: DataFrame, keys: Sequence[str], values: dict[str, Column],
                   order: Sequence[Column], out: str, checkpoint: str) -> None:
    """Keep, per key, the values of the row that is greatest by ``order``.

    A streaming ``max_by`` aggregation (partial aggregation per micro-batch, the
    running maximum in the state store) emits the keys it changed; each batch of
    changes is written idempotently under ``out``."""
    agg = (stream.groupBy(*keys)
           .agg(F.max_by(F.struct(*[v.alias(k) for k, v in values.items()]),
                         F.struct(*order)).alias("_v"))
           .select(*keys, *[F.col("_v")[k].alias(k) for k in values]))

    def handler(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)

    run_available(agg, checkpoint, handler, output_mode="update")


def current_table(spark: SparkSession, out: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The last written row per key over all increments."""
    rows = read_batches(spark, out, schema)
    return R.last_write_wins(rows, list(keys), [BATCH]).drop(BATCH)


def answer_arriving(stream: DataFrame, key: str, prepare: Callable[[DataFrame], DataFrame],
                    answer: Callable[[DataFrame], DataFrame], out: str, schema: str,
                    checkpoint: str) -> DataFrame:
    """Answer arriving rows once for each ``key``; returns every answer with its batch.

    ``prepare`` selects the rows of a micro-batch to ask about, ``answer`` returns those
    that could be answered, with the columns of ``schema``. Keys answered before are
    skipped. Rows without an answer wait in a table beside ``out``, since the stream will
    not bring them again; each run begins by asking about them once more.
    """
    spark, waiting = stream.sparkSession, f"{out}-pending"

    def handler(batch: DataFrame, batch_id: int) -> None:
        done = earlier_batches(spark, out, schema, batch_id).select(key)
        todo = R.skip_done(prepare(batch), done, key)
        write_batch(answer(todo), out, batch_id)
        answered = read_batches(spark, out, schema).filter(F.col(BATCH) == batch_id).select(key)
        write_batch(R.skip_done(todo, answered, key), waiting, batch_id)

    kept = prepare(stream).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    left = R.skip_done(read_batches(spark, waiting, columns).drop(BATCH).distinct(),
                       read_batches(spark, out, schema).select(key), key).checkpoint()
    if not left.isEmpty():
        # before every numbered batch, so that all of them see these answers
        answer(left).write.mode("append").parquet(os.path.join(out, f"{BATCH}=-1"))
    run_available(stream, checkpoint, handler)
    return read_batches(spark, out, schema)


# ---------------------------------------------------------------- worklist draining

RECONCILED = ("cufe string, validated boolean, url string, registered boolean, "
              "qr_used boolean, in_ledger boolean, resolution string, response_code string, "
              "auth_protocol string, amount decimal(18,2)")


def drain_worklist(spark: SparkSession, worklist: DataFrame, invoices: DataFrame,
                   pages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Reconcile worklist rows as they arrive; each key text is reconciled once.

    Keys reconciled before are skipped; keys whose page failed are tried again by the next
    run. The result equals the batch reconciliation."""
    rows = answer_arriving(worklist, "cufe", pending_worklist,
                           lambda todo: reconcile_worklist(todo, invoices, pages),
                           out, RECONCILED, checkpoint)
    return R.first_per_key(rows, "cufe", [BATCH]).drop(BATCH)


def drain_worklist_stream_query(spark: SparkSession, root: str,
                                max_files_per_trigger: int = 100) -> DataFrame:
    """Drain the worklist; many files to a batch, as each batch reads the invoices."""
    t = Tables(spark, root)
    stream = stream_table(spark, root, "worklist", max_files_per_trigger)
    return drain_worklist(spark, stream, t.invoices, t.portal_pages,
                          scratch_path(spark, "drain_worklist"),
                          scratch_path(spark, "drain_worklist_checkpoint"))


# ---------------------------------------------------------------- backfill

def backfill(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Repair incomplete invoices chunk by chunk into a Parquet sink; the file sink's
    log makes a restart neither lose nor repeat a row."""
    run_available(backfill_key_fields(stream), checkpoint, sink_path=out)
    return stream.sparkSession.read.parquet(out)


def backfill_stream_query(spark: SparkSession, root: str, max_files_per_trigger: int | None = None
                          ) -> DataFrame:
    stream = stream_table(spark, root, "invoices", max_files_per_trigger)
    return backfill(stream, scratch_path(spark, "backfill"),
                    scratch_path(spark, "backfill_checkpoint"))


# ---------------------------------------------------------------- key-file verification

VERDICTS = "cufe string, route string, qr string"


def verify_arriving_keys(spark: SparkSession, keys: DataFrame, pages: DataFrame, out: str,
                         checkpoint: str) -> DataFrame:
    """Verify arriving key-file rows; a key text already in either ledger is skipped,
    including keys answered by earlier batches or runs. Keys whose page failed get no
    verdict and are retried by the next run."""
    return answer_arriving(
        keys, "cufe", lambda batch: batch.select("cufe").filter(F.col("cufe").isNotNull()).distinct(),
        lambda todo: verify_key_file(todo, pages)[0], out, VERDICTS, checkpoint).drop(BATCH)


def key_file_stream(spark: SparkSession, path: str, sep: str = ";",
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Arriving key files: CSV with a header (a BOM is dropped) and the key first."""
    return (spark.readStream.schema("cufe string").option("header", "true").option("sep", sep)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).csv(path))


# ---------------------------------------------------------------- taxpayers

TAXPAYER_LEDGER = ", ".join(f"{c} string" for c in LEDGER_COLUMNS)


def validate_arriving_taxpayers(spark: SparkSession, taxpayers: DataFrame,
                                responses: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Validate arriving taxpayer numbers; numbers already in a ledger are skipped, the
    rest go to the affiliated / not-affiliated ledgers, or wait for the next run. A number
    that came with several types while it waited is asked about once."""
    once = lambda rows: rows.groupBy("dRuc").agg(F.min("dTipoRuc").alias("dTipoRuc"))
    return answer_arriving(
        taxpayers, "dRuc", lambda batch: batch.select("dRuc", "dTipoRuc").dropDuplicates(["dRuc"]),
        lambda todo: validate_taxpayers(once(todo), responses)[0], out, TAXPAYER_LEDGER, checkpoint).drop(BATCH)


def resume_taxpayer_stream_query(spark: SparkSession, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    stream = stream_table(spark, root, "companies", max_files_per_trigger).select(
        F.col("ruc").alias("dRuc"), F.col("ruc_type").alias("dTipoRuc"))
    return validate_arriving_taxpayers(spark, stream, t.service_responses,
                                       scratch_path(spark, "taxpayer_ledgers"),
                                       scratch_path(spark, "taxpayer_checkpoint"))


# ---------------------------------------------------------------- latest-per-key streams

def dedupe_responses(spark: SparkSession, responses: DataFrame, out: str, checkpoint: str
                     ) -> DataFrame:
    """Latest answer per (request_kind, request_key) as answers arrive."""
    keys = ["request_kind", "request_key"]
    latest_per_key(responses, keys,
                   {"response_id": F.col("response_id"), "status": F.col("status"),
                    "body": F.col("body")},
                   [F.col("received_at"), F.col("response_id")], out, checkpoint)
    return current_table(spark, out, "request_kind string, request_key string, "
                         "response_id bigint, status int, body string", keys)


def stream_dedupe_responses_query(spark: SparkSession, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, root, "service_responses", max_files_per_trigger)
    return dedupe_responses(spark, stream, scratch_path(spark, "responses_latest"),
                            scratch_path(spark, "responses_checkpoint"))


def submission_outcomes(spark: SparkSession, responses: DataFrame, out: str, checkpoint: str
                        ) -> DataFrame:
    """Requests per outcome, counting each request key once by its latest answer. The
    outcome is computed before the aggregation, so the state holds no bodies."""
    subs = responses.filter(F.col("request_kind") == "submission")
    outcome = docs.submission_outcome(docs.parse("body"))
    latest_per_key(subs, ["request_key"], {"outcome": outcome},
                   [F.col("received_at"), F.col("response_id")], out, checkpoint)
    current = current_table(spark, out, "request_key string, outcome string", ["request_key"])
    return current.groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))


def stream_submission_outcomes_query(spark: SparkSession, root: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, root, "service_responses", max_files_per_trigger)
    return submission_outcomes(spark, stream, scratch_path(spark, "outcomes_latest"),
                               scratch_path(spark, "outcomes_checkpoint"))


def portal_verdict(status: Column, body: Column) -> Column:
    """failed (not 200), registered (marker and no not-found sentence), or unregistered."""
    flags = docs.page_flags(body)
    return (F.when(~F.coalesce(status == 200, F.lit(False)), F.lit("failed"))
            .when(flags["basic"] & ~flags["not_found"], F.lit("registered"))
            .otherwise(F.lit("unregistered")))


def portal_verdicts(spark: SparkSession, pages: DataFrame, out: str, checkpoint: str
                    ) -> DataFrame:
    """Latest verdict per url, counted per day of that latest fetch and verdict."""
    latest_per_key(pages, ["url"],
                   {"verdict": portal_verdict(F.col("status"), F.col("body")),
                    "day": F.to_date("fetched_at")},
                   [F.col("fetched_at"), (F.col("status") == 200), F.col("body")],
                   out, checkpoint)
    current = current_table(spark, out, "url string, verdict string, day date", ["url"])
    return current.groupBy("day", "verdict").agg(F.count(F.lit(1)).alias("urls"))


def stream_portal_verdicts_query(spark: SparkSession, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, root, "portal_pages", max_files_per_trigger)
    return portal_verdicts(spark, stream, scratch_path(spark, "verdicts_latest"),
                           scratch_path(spark, "verdicts_checkpoint"))


def daily_outcomes(spark: SparkSession, invoices: DataFrame, out: str, checkpoint: str
                   ) -> DataFrame:
    """Invoices and active invoices per tenant, creation day and response code. Late
    rows update their own day's group; the groups are bounded (tenants x days x codes)."""
    keys = ["tenant_id", "day", "response_code"]
    agg = (invoices.withColumn("day", F.to_date("created_at")).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("invoices"),
                F.count_if(F.col("active")).alias("active_invoices")))

    def handler(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)

    run_available(agg, checkpoint, handler, output_mode="update")
    return current_table(spark, out, "tenant_id int, day date, response_code string, "
                         "invoices bigint, active_invoices bigint", keys)


def stream_daily_outcomes_query(spark: SparkSession, root: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, root, "invoices", max_files_per_trigger)
    return daily_outcomes(spark, stream, scratch_path(spark, "daily_outcomes"),
                          scratch_path(spark, "daily_outcomes_checkpoint"))


# ---------------------------------------------------------------- unconfirmed invoices

AWAITING = ("invoice_id string, tenant_id int, cufe string, created_at timestamp_ntz, "
            "due_at timestamp_ntz, urls array<string>")
CONFIRMING = "url string, fetched_at timestamp_ntz"


def unconfirmed_invoices(spark: SparkSession, invoices: DataFrame, pages: DataFrame, out: str,
                         checkpoint: str, days: int = 30) -> DataFrame:
    """Active invoices that no portal page has confirmed within ``days`` of their creation.

    Both streams are reduced to a few columns and kept under ``out``, each row once however
    often a run restarts. Every run then replaces the table of flagged invoices there, so a
    page that arrives late withdraws a flag. Invoices are flagged once the newest page is
    later than their due time."""
    due = F.col("created_at") + F.make_dt_interval(F.lit(days))
    awaiting = R.filter_state(invoices).filter("cufe is not null").select(
        "invoice_id", "tenant_id", "cufe", "created_at", due.alias("due_at"),
        F.array_distinct(F.array_compact(F.array("qr_url", K.lookup_url("cufe")))).alias("urls"))
    flags = docs.page_flags("body")
    confirms = (F.col("status") == 200) & flags["basic"] & ~flags["not_found"]

    def keep_pages(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(confirms).select("url", "fetched_at").distinct(), f"{out}/pages", batch_id)
        write_batch(batch.agg(F.max("fetched_at").alias("newest")), f"{out}/newest", batch_id)

    run_available(awaiting, f"{checkpoint}/invoices",
                  lambda batch, batch_id: write_batch(batch, f"{out}/invoices", batch_id))
    run_available(pages.select("url", "status", "body", "fetched_at"), f"{checkpoint}/pages", keep_pages)

    newest = read_batches(spark, f"{out}/newest", "newest timestamp_ntz").agg(F.max("newest")).first()[0]
    asked = read_batches(spark, f"{out}/invoices", AWAITING).drop(BATCH)
    asked = asked.filter(F.col("due_at") < (F.lit(None) if newest is None else K.ntz_literal(newest)))
    confirmed = (asked.select("invoice_id", "created_at", "due_at", F.explode("urls").alias("url"))
                 .join(read_batches(spark, f"{out}/pages", CONFIRMING), "url")
                 .filter("fetched_at between created_at and due_at").select("invoice_id"))
    (asked.join(confirmed, "invoice_id", "left_anti").select("invoice_id", "tenant_id", "cufe", "due_at")
     .write.mode("overwrite").parquet(f"{out}/flagged"))
    return spark.read.parquet(f"{out}/flagged")


def stream_unconfirmed_invoices_query(spark: SparkSession, root: str) -> DataFrame:
    return unconfirmed_invoices(spark, stream_table(spark, root, "invoices"),
                                stream_table(spark, root, "portal_pages"),
                                scratch_path(spark, "unconfirmed"), scratch_path(spark, "unconfirmed_checkpoint"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# A stream's final result equals its batch counterpart over the whole table.

DRAIN_WORKLIST_STREAM_SQL = RECONCILE_WORKLIST_SQL

BACKFILL_STREAM_SQL = BACKFILL_KEY_FIELDS_SQL

STREAM_DEDUPE_RESPONSES_SQL = """
SELECT request_kind, request_key, response_id, status, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_kind, request_key
                               ORDER BY received_at DESC NULLS LAST,
                                        response_id DESC NULLS LAST) AS rn
  FROM service_responses) WHERE rn = 1
"""

STREAM_SUBMISSION_OUTCOMES_SQL = f"""
SELECT outcome, count(*) AS requests
FROM (SELECT {outcome_sql('body')} AS outcome FROM {latest_answers_sql('submission')})
GROUP BY outcome
"""

STREAM_PORTAL_VERDICTS_SQL = f"""
SELECT day, verdict, count(*) AS urls FROM (
  SELECT CAST(fetched_at AS DATE) AS day,
         CASE WHEN status IS NULL OR status <> 200 THEN 'failed'
              WHEN {BASIC_SQL.format(b='body')} AND NOT {NOT_FOUND_SQL.format(b='body')}
                THEN 'registered'
              ELSE 'unregistered' END AS verdict
  FROM (SELECT *, row_number() OVER (PARTITION BY url
                                     ORDER BY fetched_at DESC NULLS LAST,
                                              (status = 200) DESC NULLS LAST,
                                              body DESC NULLS LAST) AS rn
        FROM portal_pages) WHERE rn = 1)
GROUP BY day, verdict
"""

STREAM_DAILY_OUTCOMES_SQL = """
SELECT tenant_id, CAST(created_at AS DATE) AS day, response_code, count(*) AS invoices,
       count(*) FILTER (WHERE active) AS active_invoices
FROM invoices GROUP BY tenant_id, CAST(created_at AS DATE), response_code
"""

# Each number is validated once, however often it arrives.
RESUME_TAXPAYER_STREAM_SQL = taxpayer_ledger_sql(
    "(SELECT DISTINCT ruc FROM companies WHERE ruc IS NOT NULL)")

STREAM_UNCONFIRMED_INVOICES_SQL = """
WITH due AS (
  SELECT *, created_at + INTERVAL 30 DAY AS due_at,
         'https://portal.example.invalid/consultas/FacturasPorCUFE?chFE=FE' || cufe AS lookup
  FROM invoices WHERE active AND cufe IS NOT NULL), shown AS (
  SELECT url, fetched_at FROM portal_pages
  WHERE status = 200 AND (strpos(body, 'FACTURA') > 0 OR strpos(body, 'NOTA') > 0)
    AND strpos(body, 'CUFE, digestValue o Ambiente inexistente.') = 0), confirmed AS (
  SELECT invoice_id FROM due JOIN shown ON url = qr_url WHERE fetched_at BETWEEN created_at AND due_at
  UNION SELECT invoice_id FROM due JOIN shown ON url = lookup WHERE fetched_at BETWEEN created_at AND due_at)
SELECT invoice_id, tenant_id, cufe, due_at FROM due
WHERE due_at < (SELECT max(fetched_at) FROM portal_pages)
  AND invoice_id NOT IN (SELECT invoice_id FROM confirmed)"""
