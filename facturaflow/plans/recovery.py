"""Jobs that find and repair what the other jobs can't see.

Invoices stored without a key, documents the portal has and the tables lack, answers to
resubmissions that were never booked, and portal pages that are still to be fetched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.operators.remote import fetch_pages
from facturaflow.operators.verification import latest_pages
from facturaflow.session import scratch_path
from facturaflow.sources.stored import write_changed_months
from facturaflow.sources.tables import Tables


def key_in_url(url: str) -> Column:
    """The key in a portal url, without its prefix; NULL for other urls."""
    mark = "chFE=FE"
    return F.when(F.contains(F.col(url), F.lit(mark)), F.regexp_extract(url, f"{mark}([^&]*)", 1))


def has_text(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


# ---------------------------------------------------------------- missing keys

def recover_missing_keys(invoices: DataFrame) -> DataFrame:
    """The key of each invoice stored without one, from its QR link or else the certifier's
    answer, and whether another invoice holds it already."""
    whole = lambda c: F.when(F.length(c) == K.KEY_LENGTH, c)
    answered = docs.json_field(docs.parse("response"), "$.xProtFe[0].rProtFe.gInfProt.dCufe", "string")
    found = (invoices.filter(~F.coalesce(has_text("cufe"), F.lit(False)))
             .select("invoice_id", whole(key_in_url("qr_url")).alias("_qr"),
                     whole(F.regexp_replace(answered, "^FE", "")).alias("_response"))
             .select("invoice_id", F.coalesce("_qr", "_response").alias("cufe"),
                     F.when(F.col("_qr").isNotNull(), "qr")
                     .when(F.col("_response").isNotNull(), "response").alias("source")))
    held = (invoices.select("cufe").join(found.select("cufe").distinct(), "cufe", "left_semi").distinct()
            .withColumn("_held", F.lit(True)))
    return found.join(held, "cufe", "left").select(
        "invoice_id", "cufe", "source", F.coalesce("_held", F.lit(False)).alias("taken"))


def apply_recovered_keys(invoices: DataFrame, found: DataFrame) -> DataFrame:
    """New invoice snapshot with every recovered key in place."""
    return R.update_by_key(invoices, found.filter("cufe is not null"), "invoice_id", ["cufe"])


# ---------------------------------------------------------------- unbooked documents

def find_unbooked_documents(pages: DataFrame, invoices: DataFrame, notes: DataFrame,
                            companies: DataFrame) -> DataFrame:
    """Documents that some portal page shows and neither invoices nor notes hold."""
    latest = latest_pages(pages.filter(F.contains("url", F.lit("chFE=FE"))))
    shown = (latest.filter((F.col("status") == 200) & F.col("basic") & ~F.col("not_found"))
             .groupBy(key_in_url("url").alias("cufe")).agg(F.max("fetched_at").alias("last_seen_at")))
    missing = (shown.join(invoices.select("cufe"), "cufe", "left_anti")
               .join(notes.select("cufe"), "cufe", "left_anti")
               .withColumn("issuer_ruc", K.key_ruc("cufe")))
    owners = companies.groupBy(F.col("ruc").alias("issuer_ruc")).agg(F.min("company_id").alias("company_id"))
    return missing.join(owners, "issuer_ruc", "left").select(
        "cufe", "issuer_ruc", K.key_date("cufe").alias("key_date"), "company_id", "last_seen_at")


# ---------------------------------------------------------------- resubmitted invoices

SETTLED_COLUMNS = ["response_code", "resolution", "status_text", "queue_state", "auth_protocol"]
STATUS_TEXT_QUEUED = "En cola"


def answered_resubmissions(invoices: DataFrame, responses: DataFrame) -> DataFrame:
    """Rejected invoices with the code, message and protocol of their latest answer."""
    rejected = (R.filter_state(invoices, codes=[docs.CODE_UNEXPECTED_ENVIRONMENT])
                .filter("cufe is not null").select("invoice_id", "cufe", "queue_state", "auth_protocol"))
    body = docs.parse("body")
    protocol = docs.json_field(body, "$.Data[0].xProtFe[0].rProtFe.gInfProt.dProtAut", "string")
    answers = R.latest_answers(responses, "submission").select(
        F.col("request_key").alias("cufe"), docs.json_field(body, "$.Data[0].gResProc.dCodRes", "string").alias("code"),
        docs.json_field(body, "$.Data[0].gResProc.dMsgRes", "string").alias("message"),
        F.when(protocol != "", protocol).alias("protocol"))
    return rejected.join(answers, "cufe")


def settle_resubmitted_invoices(invoices: DataFrame, responses: DataFrame) -> DataFrame:
    """New values of resubmitted invoices that were accepted or queued."""
    rows = answered_resubmissions(invoices, responses)
    accepted = F.col("code") == docs.CODE_PROCESSED
    pick = lambda yes, no: F.when(accepted, yes).otherwise(no)
    return (rows.filter((accepted & F.col("protocol").isNotNull()) | (F.col("code") == docs.CODE_QUEUED))
            .select("invoice_id", F.col("code").alias("response_code"),
                    pick(F.lit(docs.RESOLUTION_PROCESSED), F.col("message")).alias("resolution"),
                    pick(F.lit(docs.STATUS_TEXT_PROCESSED), F.lit(STATUS_TEXT_QUEUED)).alias("status_text"),
                    pick(F.lit(0), F.col("queue_state")).alias("queue_state"),
                    pick(F.col("protocol"), F.col("auth_protocol")).alias("auth_protocol")))


def accepted_without_protocol(invoices: DataFrame, responses: DataFrame) -> DataFrame:
    """Accepted resubmissions that stay as they are, since the answer has no protocol."""
    return (answered_resubmissions(invoices, responses)
            .filter((F.col("code") == docs.CODE_PROCESSED) & F.col("protocol").isNull())
            .select("invoice_id", "cufe"))


def apply_settlement(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    return R.update_by_key(invoices, changes, "invoice_id", SETTLED_COLUMNS)


# ---------------------------------------------------------------- missing pages

def missing_pages(invoices: DataFrame, pages: DataFrame, base_url: str = K.LOOKUP_BASE_URL) -> DataFrame:
    """Pages that a verification of the active invoices needs and the page table lacks.

    An invoice needs its QR page first, and the lookup page only if it has no QR link or
    the QR page says that it doesn't know the document.
    """
    latest = latest_pages(pages).select("url", "status", "not_found")
    asked = R.filter_state(invoices).filter(has_text("cufe")).select(
        F.when(has_text("qr_url"), F.col("qr_url")).alias("url"),
        K.lookup_url("cufe", base_url).alias("lookup"))
    by_qr = asked.join(latest, "url", "left")
    unusable = ~F.coalesce(F.col("status") == 200, F.lit(False))
    qr = by_qr.filter(F.col("url").isNotNull() & unusable).select("url")
    lookup = by_qr.filter(F.col("url").isNull() | (~unusable & F.col("not_found"))).select(
        F.col("lookup").alias("url"))
    return (qr.union(lookup).groupBy("url").agg(F.count(F.lit(1)).alias("invoices"))
            .join(latest, "url", "left").filter(unusable)
            .select("url", "invoices", F.col("status").alias("last_status")))


def fetch_missing_pages(spark: SparkSession, invoices: DataFrame, page_table: str,
                        transport: Callable[[str], tuple[int, str]], rounds: int = 2, **options) -> None:
    """Fetch the missing pages and append them to ``page_table``.

    The second round asks for the lookup pages that new QR pages call for. ``options`` go
    to :func:`facturaflow.operators.remote.fetch_pages`.
    """
    for _ in range(rounds):
        pages = spark.read.parquet(page_table)
        due = missing_pages(invoices, pages).select("url").checkpoint()
        got = fetch_pages(due, transport, **options).filter("status is not null")
        got.select(*[F.col(f.name).cast(f.dataType) for f in pages.schema]).write.mode("append").parquet(page_table)


# ---------------------------------------------------------------- queries over a folder

def recover_missing_keys_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recover missing keys and write them back to the invoices."""
    invoices = Tables(spark, root).invoices
    return write_changed_months(invoices, recover_missing_keys(invoices), apply_recovered_keys, out)


def find_unbooked_documents_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return find_unbooked_documents(t.portal_pages, t.invoices, t.credit_notes, t.companies)


def settle_resubmitted_invoices_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Book the answers to resubmissions; accepted ones without a protocol are listed
    under ``<out>/without_protocol``."""
    t = Tables(spark, root)
    out = out or scratch_path(spark, "settle_resubmitted")
    accepted_without_protocol(t.invoices, t.service_responses).write.parquet(f"{out}/without_protocol")
    return write_changed_months(t.invoices, settle_resubmitted_invoices(t.invoices, t.service_responses),
                      apply_settlement, out)


def missing_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """The portal pages that a live verification has to fetch next."""
    t = Tables(spark, root)
    return missing_pages(t.invoices, t.portal_pages)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_PAGES_SQL = """latest AS (
  SELECT *, coalesce(strpos(body, 'CUFE, digestValue o Ambiente inexistente.') > 0, false) AS not_found,
         coalesce(strpos(body, 'FACTURA') > 0 OR strpos(body, 'NOTA') > 0, false) AS shown
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, (status = 200) DESC,
                                     body DESC NULLS LAST) AS n FROM portal_pages) WHERE n = 1)"""

RECOVER_MISSING_KEYS_SQL = """
WITH found AS (
  SELECT invoice_id,
         CASE WHEN strpos(qr_url, 'chFE=FE') > 0 THEN regexp_extract(qr_url, 'chFE=FE([^&]*)', 1) END AS qr,
         CASE WHEN json_valid(response) THEN regexp_replace(json_extract_string(response,
           '$.xProtFe[0].rProtFe.gInfProt.dCufe'), '^FE', '') END AS answered
  FROM invoices WHERE cufe IS NULL OR cufe = ''), picked AS (
  SELECT invoice_id, CASE WHEN length(qr) = 64 THEN qr WHEN length(answered) = 64 THEN answered END AS cufe,
         CASE WHEN length(qr) = 64 THEN 'qr' WHEN length(answered) = 64 THEN 'response' END AS source FROM found)
SELECT *, coalesce(cufe IN (SELECT cufe FROM invoices WHERE cufe IS NOT NULL), false) AS taken FROM picked"""

FIND_UNBOOKED_DOCUMENTS_SQL = f"""
WITH {LATEST_PAGES_SQL}, keys AS (
  SELECT regexp_extract(url, 'chFE=FE([^&]*)', 1) AS cufe, max(fetched_at) AS last_seen_at FROM latest
  WHERE status = 200 AND shown AND NOT not_found AND strpos(url, 'chFE=FE') > 0 GROUP BY 1), free AS (
  SELECT *, nullif(ltrim(substr(cufe, 4, 20), '0'), '') AS issuer_ruc FROM keys
  WHERE cufe NOT IN (SELECT cufe FROM invoices WHERE cufe IS NOT NULL)
    AND cufe NOT IN (SELECT cufe FROM credit_notes WHERE cufe IS NOT NULL))
SELECT cufe, issuer_ruc, CAST(try_strptime(substr(cufe, 31, 8), '%Y%m%d') AS DATE) AS key_date,
       (SELECT min(company_id) FROM companies WHERE ruc = issuer_ruc) AS company_id, last_seen_at FROM free"""

SETTLE_RESUBMITTED_INVOICES_SQL = """
WITH answers AS (
  SELECT request_key AS cufe, CASE WHEN json_valid(body) THEN body END AS body FROM (
    SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, response_id DESC) AS n
    FROM service_responses WHERE request_kind = 'submission') WHERE n = 1), fields AS (
  SELECT cufe, json_extract_string(body, '$.Data[0].gResProc.dCodRes') AS code,
         json_extract_string(body, '$.Data[0].gResProc.dMsgRes') AS message,
         nullif(json_extract_string(body, '$.Data[0].xProtFe[0].rProtFe.gInfProt.dProtAut'), '') AS protocol
  FROM answers)
SELECT invoice_id, code AS response_code,
       CASE code WHEN '0920' THEN 'Factura recibida con éxito' ELSE message END AS resolution,
       CASE code WHEN '0920' THEN 'Procesado' ELSE 'En cola' END AS status_text,
       CASE code WHEN '0920' THEN 0 ELSE queue_state END AS queue_state,
       CASE code WHEN '0920' THEN protocol ELSE auth_protocol END AS auth_protocol
FROM invoices JOIN fields USING (cufe)
WHERE active AND response_code = '0141' AND (code = '0260' OR code = '0920' AND protocol IS NOT NULL)"""

MISSING_PAGES_SQL = f"""
WITH {LATEST_PAGES_SQL}, asked AS (
  SELECT nullif(qr_url, '') AS qr,
         'https://portal.example.invalid/consultas/FacturasPorCUFE?chFE=FE' || cufe AS lookup
  FROM invoices WHERE active AND cufe <> ''), needed AS (
  SELECT CASE WHEN qr IS NULL OR (status = 200 AND not_found) THEN lookup WHEN status = 200 THEN NULL ELSE qr END
         AS url FROM asked LEFT JOIN latest ON url = qr)
SELECT url, count(*) AS invoices, any_value(status) AS last_status
FROM needed LEFT JOIN latest USING (url) WHERE url IS NOT NULL AND status IS DISTINCT FROM 200 GROUP BY url"""
