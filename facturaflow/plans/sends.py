"""Send documents without ever sending one twice, also after a run was stopped.

Every send is stored in a log before it goes out, together with the id that its answer will
have. A send whose answer isn't stored is in doubt: the document may or may not have
arrived. Such requests are settled by what the service and the portal know, and only those
that surely didn't arrive are sent again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow import schemas
from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.operators.remote import http_post_json, post_requests
from facturaflow.plans import submit
from facturaflow.session import scratch_path
from facturaflow.sources import stored
from facturaflow.sources.tables import Tables

REQUEST = ["request_id", "request_kind", "request_key"]
ARRIVED, SEND_AGAIN, IN_DOUBT = "arrived", "send_again", "in_doubt"


# ---------------------------------------------------------------- what became of a send

def unanswered_requests(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests without a stored answer below status 500, with their ``sends`` and the last one's time."""
    answers = responses.filter("status < 500").select("response_id", F.lit(True).alias("_answered"))
    return (log.join(answers, "response_id", "left").groupBy(*REQUEST)
            .agg(F.count(F.lit(1)).alias("sends"), F.max("sent_at").alias("last_sent_at"),
                 F.max("_answered").alias("_answered"))
            .filter("_answered is null").drop("_answered"))


def pages_since(asked: DataFrame, pages: DataFrame, base_url: str) -> DataFrame:
    """``request_key`` and whether the latest usable page after ``last_sent_at`` shows the document."""
    wanted = asked.select("request_key", "last_sent_at", K.lookup_url("request_key", base_url).alias("url"))
    urls = wanted.select("url").distinct()
    flags = docs.page_flags("body")
    # one row for each fetch, so that the pages themselves stay out of the next join
    fetched = (pages.filter("status = 200 and body <> ''").join(R.broadcast_if_small(urls), "url", "left_semi")
               .groupBy("url", "fetched_at").agg(F.max("body").alias("body"))
               .select("url", "fetched_at", (flags["basic"] & ~flags["not_found"]).alias("shown")))
    return (wanted.join(fetched, "url").filter("fetched_at > last_sent_at")
            .groupBy("request_key", "last_sent_at").agg(F.max_by("shown", "fetched_at").alias("shown")))


def resolve_interrupted_sends(log: DataFrame, responses: DataFrame, pages: DataFrame,
                              base_url: str = K.LOOKUP_BASE_URL) -> DataFrame:
    """A ``decision`` for each unanswered request: arrived, send_again or in_doubt.

    Only document submissions can be settled: an accepting answer for the same key, or a
    portal page fetched after the last send, tells whether the document arrived.
    """
    submission = F.col("request_kind") == "submission"
    open_requests = unanswered_requests(log, responses).checkpoint()
    code = docs.json_field(docs.parse("body"), "$.Data[0].gResProc.dCodRes", "string")
    accepted = (responses.filter(submission).join(open_requests.filter(submission).select("request_key").distinct(),
                                                  "request_key", "left_semi")
                .filter(code.isin(docs.CODE_PROCESSED, docs.CODE_QUEUED))
                .select("request_key", F.lit(True).alias("accepted")).distinct())
    judged = (open_requests.join(accepted, "request_key", "left")
              .join(pages_since(open_requests.filter(submission), pages, base_url), ["request_key", "last_sent_at"], "left"))
    return judged.select(
        *REQUEST, "sends", "last_sent_at",
        F.when(~submission, IN_DOUBT).when(F.col("accepted") | F.col("shown"), ARRIVED)
        .when(~F.col("shown"), SEND_AGAIN).otherwise(IN_DOUBT).alias("decision"))


# ---------------------------------------------------------------- sending

def send_logged(requests: DataFrame, url: str, log_path: str, responses_path: str,
                transport: Callable[[str, str], tuple[int, str]] = http_post_json, partitions: int = 8,
                concurrency: int = 4) -> DataFrame:
    """Send ``requests`` (request_id, request_kind, request_key, body) once and store the answers.

    All sends are added to the log first, and each answer is stored under the id that its
    log row names. A task that runs again sends nothing, since its first run may have sent
    everything; what has no answer then is for :func:`resolve_interrupted_sends`. Requests
    are sent whatever the log says of them; see :func:`new_requests`. Returns the answers.
    """
    spark = requests.sparkSession
    staged = scratch_path(spark, "sends")
    run = F.lit(uuid.uuid4().hex)
    (requests.select(*[F.col(c).cast("bigint") if c == "request_id" else F.col(c) for c in REQUEST], "body")
     .withColumns({"send_id": F.xxhash64(run, *REQUEST), "response_id": F.xxhash64(F.lit("answer"), run, *REQUEST),
                   "sent_at": F.current_timestamp().cast("timestamp_ntz")})
     .repartition(partitions).write.parquet(staged))
    due = spark.read.parquet(staged)  # read without a shuffle, so that only a lost task runs again
    columns = [f.name for f in spark.createDataFrame([], schemas.SEND_LOG).schema]
    due.select(*columns).write.mode("append").parquet(log_path)
    answers = post_requests(due.withColumn("request_id", F.col("request_id").cast("string")), url, transport,
                            concurrency=concurrency, once=True)
    answers.filter("status is not null").select(
        "response_id", "request_kind", "request_key", "status", "body", "received_at"
    ).write.mode("append").parquet(responses_path)
    return (spark.read.schema(schemas.SERVICE_RESPONSES).parquet(responses_path)
            .join(due.select("response_id"), "response_id", "left_semi"))


def new_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """``requests`` that were never sent."""
    return requests.join(log.select(*REQUEST).distinct(), REQUEST, "left_anti")


def deliver_due_requests(due: DataFrame, url: str, log_path: str, responses_path: str, run: str,
                         **options) -> DataFrame:
    """Send ``due`` requests (request_kind, request_key, body) and return the answers.

    ``run`` names this run: called again with it, nothing is sent twice, while a later run
    may ask again. Requests that any run left in doubt are held back until they are
    settled. ``options`` go to :func:`send_logged`.
    """
    spark = due.sparkSession
    log = spark.read.schema(schemas.SEND_LOG).parquet(log_path)
    responses = spark.read.schema(schemas.SERVICE_RESPONSES).parquet(responses_path)
    key = ["request_kind", "request_key"]
    named = due.withColumn("request_id", F.xxhash64(F.lit(run), *key))
    free = named.join(unanswered_requests(log, responses).select(*key).distinct(), key, "left_anti")
    return send_logged(new_requests(free, log), url, log_path, responses_path, **options)


def resubmit_month(invoices: DataFrame, company_id: str, year: int, month: int, url: str, log_path: str,
                   responses_path: str, run: str, **options) -> DataFrame:
    """Send a company's rejected documents of a month again and return each one's outcome.

    The stored payloads go out unchanged, and the answers are stored before they are read.
    """
    due = submit.resubmit_requests(invoices, company_id, year, month).select(
        F.lit("submission").alias("request_kind"), F.col("cufe").alias("request_key"), F.col("payload").alias("body"))
    deliver_due_requests(due, url, log_path, responses_path, run, **options)
    answers = invoices.sparkSession.read.schema(schemas.SERVICE_RESPONSES).parquet(responses_path)
    return submit.resubmit_rejected(invoices, answers, company_id, year, month)


def request_missing_receipts(invoices: DataFrame, companies: DataFrame, url: str, log_path: str, responses_path: str,
                             run: str, **options) -> DataFrame:
    """Ask for the receipts that processed invoices lack, store the answers, and return which
    requests were acknowledged. Invoices that share a key share the request."""
    spark = invoices.sparkSession
    none = spark.createDataFrame([], schemas.SERVICE_RESPONSES)
    asked = submit.request_receipts(invoices, companies, none).join(invoices.select("invoice_id", "cufe"), "invoice_id")
    due = asked.groupBy(F.lit("receipt").alias("request_kind"), K.prefixed_key("cufe").alias("request_key")).agg(
        F.min_by("request", "invoice_id").alias("body"))
    deliver_due_requests(due, url, log_path, responses_path, run, **options)
    answers = spark.read.schema(schemas.SERVICE_RESPONSES).parquet(responses_path)
    return submit.request_receipts(invoices, companies, answers)


def resend_documents(decisions: DataFrame, invoices: DataFrame, url: str, log_path: str, responses_path: str,
                     **options) -> DataFrame:
    """Send the documents that are to be sent again, each key once, and return the answers.

    The payload is that of the invoice with the lowest id. Requests in doubt are never sent.
    ``options`` go to :func:`send_logged`.
    """
    again = (decisions.filter(F.col("decision") == SEND_AGAIN).groupBy("request_key")
             .agg(F.min("request_id").alias("request_id")).withColumn("request_kind", F.lit("submission")))
    bodies = (invoices.filter("payload is not null").select(F.col("cufe").alias("request_key"), "invoice_id", "payload")
              .join(again.select("request_key"), "request_key", "left_semi")
              .groupBy("request_key").agg(F.min_by("payload", "invoice_id").alias("body")))
    return send_logged(again.join(bodies, "request_key"), url, log_path, responses_path, **options)


def finish_interrupted_run(spark: SparkSession, log_path: str, responses_path: str, pages: DataFrame,
                           invoices: DataFrame, url: str, out: str, **options) -> DataFrame:
    """Settle what a stopped run left open, send what didn't arrive, and return the decisions.

    They are stored under ``out`` before anything is sent, and those in doubt can be read there.
    A second call with the same ``out`` sends nothing.
    """
    out, complete = stored.attempt(spark, out)
    if not complete:
        log = spark.read.schema(schemas.SEND_LOG).parquet(log_path)
        responses = spark.read.schema(schemas.SERVICE_RESPONSES).parquet(responses_path)
        resolve_interrupted_sends(log, responses, pages).write.parquet(out)
        resend_documents(spark.read.parquet(out), invoices, url, log_path, responses_path, **options)
    return spark.read.parquet(out)


def resolve_interrupted_sends_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_interrupted_sends(t.send_log, t.service_responses, t.portal_pages)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RESOLVE_INTERRUPTED_SENDS_SQL = f"""
WITH r AS (
  SELECT request_id, request_kind, request_key, count(*) AS sends, max(sent_at) AS last_sent_at FROM send_log
  GROUP BY ALL HAVING NOT bool_or(coalesce(response_id IN (SELECT response_id FROM service_responses WHERE status < 500), false))),
ok AS (SELECT DISTINCT request_key FROM service_responses WHERE request_kind = 'submission' AND json_valid(body)
       AND CASE WHEN json_valid(body) THEN body ->> '$.Data[0].gResProc.dCodRes' END IN ('0920', '0260')),
p AS (SELECT r.request_id, r.request_key, arg_max(
        (contains(body, 'FACTURA') OR contains(body, 'NOTA')) AND NOT contains(body, 'CUFE, digestValue o Ambiente inexistente.'),
        (fetched_at, body)) AS shown
      FROM r JOIN portal_pages ON url = '{K.LOOKUP_BASE_URL}FE' || r.request_key
      WHERE request_kind = 'submission' AND status = 200 AND body <> '' AND fetched_at > last_sent_at GROUP BY ALL)
SELECT r.*, CASE WHEN request_kind <> 'submission' THEN 'in_doubt' WHEN request_key IN (SELECT request_key FROM ok) THEN 'arrived'
                 WHEN shown THEN 'arrived' WHEN NOT shown THEN 'send_again' ELSE 'in_doubt' END AS decision
FROM r LEFT JOIN p USING (request_id, request_key)
"""
