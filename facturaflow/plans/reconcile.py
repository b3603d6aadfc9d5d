"""Reconciliation of listed keys against the invoice table and the tax portal.

Jobs: reconcile a worklist (three-way match), snapshot key counts, audit a monthly
extract, promote queued invoices the portal knows, and soft-delete listed invoices the
portal lacks. Each job returns its result or change set; writing is a separate call
(:func:`facturaflow.operators.relational.update_by_key` gives the new snapshot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.operators.verification import verify_keys, verify_with_fallback
from facturaflow.plans.verify import fallback_sql
from facturaflow.session import scratch_path
from facturaflow.sources.stored import write_changed_months
from facturaflow.sources.tables import Tables, write_back

RESULT_COLUMNS = ["validated", "url", "registered", "qr_used", "in_ledger", "resolution",
                  "response_code", "auth_protocol", "amount"]


def pending_worklist(worklist: DataFrame) -> DataFrame:
    """Rows to reconcile: ``validated`` false (NULL is not pending) and a key present."""
    return R.filter_pending(worklist, "validated", False, require_key="cufe")


def match_worklist(worklist: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each pending worklist row with its matching invoices (no active filter); misses
    are kept with NULL invoice fields and ``in_ledger`` false."""
    pending = pending_worklist(worklist).select("cufe", K.bare_key("cufe").alias("bare_key"))
    inv = invoices.select(F.col("cufe").alias("_icufe"), "invoice_id", "response_code",
                          "resolution", "amount", "auth_protocol", "qr_url")
    joined = pending.join(inv, pending["bare_key"] == inv["_icufe"], "left")
    return joined.select(
        "cufe", "bare_key", "invoice_id",
        F.col("invoice_id").isNotNull().alias("in_ledger"),
        F.coalesce("response_code", F.lit("")).alias("response_code"),
        F.coalesce("resolution", F.lit("")).alias("resolution"),
        F.coalesce("auth_protocol", F.lit("")).alias("auth_protocol"),
        "amount", "qr_url")


def best_invoice_per_key(invoices: DataFrame, keys: DataFrame, key: str = "bare_key",
                         columns: tuple[str, ...] = ("invoice_id", "qr_url", "response_code",
                                                     "resolution", "amount", "auth_protocol",
                                                     "xml_protocol")) -> DataFrame:
    """For each listed stored key, the matching invoice with the greatest invoice_id.

    Invoices are first semi-joined to the listed keys, then reduced per key with a
    map-side ``max_by``, so a key shared by many invoices never moves whole."""
    listed = keys.select(F.col(key).alias("cufe")).filter(F.col("cufe").isNotNull()).distinct()
    cand = invoices.select("cufe", *columns).join(listed, "cufe", "left_semi")
    return R.last_write_wins(cand, "cufe", ["invoice_id"])


def reconcile_worklist(worklist: DataFrame, invoices: DataFrame, pages: DataFrame,
                       base_url: str = K.LOOKUP_BASE_URL) -> DataFrame:
    """New result columns per distinct pending key text.

    A key matches the invoice whose stored key equals its bare form (greatest
    invoice_id among several, whatever ``active`` is). The verdict takes the invoice's
    QR page first, then the lookup page. Matches take resolution, response code,
    amount and a protocol (stored for processed invoices, XML when registered, else '');
    misses keep the worklist's values. Keys whose needed page failed are left out, so
    they stay pending for the next run.

    The protocol is read from the certifier XML as invoices are scanned, so only that
    short text, not the document, takes part in the shuffles and the checkpoint.
    """
    pending = (pending_worklist(worklist)
               .groupBy("cufe")
               .agg(*[F.max(c).alias(f"_wl_{c}") for c in
                      ("resolution", "response_code", "auth_protocol", "amount")])
               .withColumn("bare_key", K.bare_key("cufe")))
    # processed invoices keep their stored protocol, so their XML is not parsed
    processed = F.coalesce(F.col("response_code") == docs.CODE_PROCESSED, F.lit(False))
    inv = invoices.withColumn("xml_protocol", F.when(~processed, docs.xml_protocol("pac_response")))
    best = best_invoice_per_key(inv, pending).withColumnRenamed("cufe", "bare_key")
    matched = pending.join(best, "bare_key", "left")
    verdict = verify_with_fallback(matched, pages, key="bare_key", qr="qr_url",
                                   base_url=base_url, materialize=True
                                   ).filter(F.col("registered").isNotNull())
    hit = F.col("invoice_id").isNotNull()
    return verdict.select(
        "cufe",
        F.lit(True).alias("validated"),
        "url", "registered", "qr_used",
        hit.alias("in_ledger"),
        F.when(hit, F.coalesce("resolution", F.lit(""))).otherwise(F.col("_wl_resolution"))
        .alias("resolution"),
        F.when(hit, F.coalesce("response_code", F.lit("")))
        .otherwise(F.col("_wl_response_code")).alias("response_code"),
        F.when(hit, docs.reconcile_protocol("response_code", "registered",
                                            xml_value="xml_protocol"))
        .otherwise(F.col("_wl_auth_protocol")).alias("auth_protocol"),
        F.when(hit, F.col("amount")).otherwise(F.col("_wl_amount")).alias("amount"))


def apply_reconciliation(worklist: DataFrame, results: DataFrame) -> DataFrame:
    """New worklist snapshot: every row with a reconciled key text takes its results."""
    return R.update_by_key(worklist, results, "cufe", RESULT_COLUMNS)


def snapshot_key_counts(keys: DataFrame, invoices: DataFrame) -> DataFrame:
    """``(cufe, key_count)`` per listed key text (verbatim) with at least one invoice."""
    return R.count_by_key(keys, invoices, key="cufe")


def append_key_counts(counts: DataFrame, target: str) -> None:
    """Append a snapshot of key counts to the key-count table at ``target``."""
    counts.select("cufe", "key_count").write.mode("append").parquet(target)


AUDIT_COLUMNS = ["validated", "registered", "qr_used"]
PROMOTE_COLUMNS = ["response_code", "resolution", "status_text", "queue_state", "qr_url",
                   "auth_protocol"]


def apply_audit(period_invoices: DataFrame, verdicts: DataFrame) -> DataFrame:
    """New extract snapshot with the three flags set by invoice id; invoices whose page
    failed have no verdict and keep their flags (still pending). An extract without the
    flags gets them, NULL where nothing was decided."""
    for column in AUDIT_COLUMNS:
        if column not in period_invoices.columns:
            period_invoices = period_invoices.withColumn(column, F.lit(None).cast("boolean"))
    return R.update_by_key(period_invoices, verdicts, "invoice_id", AUDIT_COLUMNS)


def apply_promotion(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """New invoice snapshot with promoted invoices processed; the deciding url is stored
    as the invoice's QR link."""
    ch = changes.withColumnRenamed("url", "qr_url")
    return R.update_by_key(invoices, ch, "invoice_id", PROMOTE_COLUMNS)


def apply_deactivation(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """New invoice snapshot with the listed unregistered invoices soft-deleted."""
    return R.update_by_key(invoices, changes.select("invoice_id", "active"), "invoice_id",
                           ["active"])


def audit_period(period_invoices: DataFrame, pages: DataFrame,
                 base_url: str = K.LOOKUP_BASE_URL) -> DataFrame:
    """Verdicts for the active, unvalidated invoices of an extract, by invoice id."""
    cand = R.filter_state(period_invoices).filter(F.col("cufe").isNotNull())
    if "validated" in cand.columns:
        cand = cand.filter(~F.coalesce(F.col("validated"), F.lit(False)))
    verdict = verify_with_fallback(cand.select("invoice_id", "cufe", "qr_url"), pages,
                                   base_url=base_url, materialize=True)
    return (verdict.filter(F.col("registered").isNotNull())
            .select("invoice_id", F.lit(True).alias("validated"), "registered", "qr_used"))


def promote_queued(invoices: DataFrame, pages: DataFrame,
                   base_url: str = K.LOOKUP_BASE_URL) -> tuple[DataFrame, DataFrame]:
    """Changes for active queued invoices the portal shows as registered.

    The QR page is judged with the extended markers and the lookup page with the basic
    ones. The protocol comes from the first non-empty source (stored, XML, JSON).
    Returns ``(changes, without_protocol)``: registered candidates that get no protocol
    are not promoted and are reported with the reason. Protocol and source are read as
    the candidates are selected, so the XML and JSON documents stay out of the page
    joins.
    """
    protocol, source = docs.recover_protocol()
    cand = (R.filter_state(invoices, codes=[docs.CODE_QUEUED])
            .filter(F.col("cufe").isNotNull())
            .select("invoice_id", "cufe", "qr_url", protocol.alias("_protocol"),
                    source.alias("_source")))
    verdict = verify_with_fallback(cand, pages, qr_profile="extended",
                                   lookup_profile="basic", base_url=base_url,
                                   materialize=True)
    registered = verdict.filter(F.col("registered") == F.lit(True))
    changes = registered.filter(F.col("_protocol").isNotNull()).select(
        "invoice_id",
        F.lit(docs.CODE_PROCESSED).alias("response_code"),
        F.lit(docs.RESOLUTION_PROCESSED).alias("resolution"),
        F.lit(docs.STATUS_TEXT_PROCESSED).alias("status_text"),
        F.lit(0).alias("queue_state"),
        "url",
        F.col("_protocol").alias("auth_protocol"))
    missing = registered.filter(F.col("_protocol").isNull()).select(
        "invoice_id",
        F.when(F.col("_source") == "xml", F.lit("unreadable_xml"))
        .when(F.col("_source") == "json", F.lit("no_protocol_in_json"))
        .otherwise(F.lit("no_protocol_source")).alias("reason"))
    return changes, missing


def deactivate_unregistered(keys: DataFrame, invoices: DataFrame, pages: DataFrame,
                            key: str = "cufe", base_url: str = K.LOOKUP_BASE_URL) -> DataFrame:
    """Listed active invoices the portal does not know, as ``active = false`` changes.

    Only a status-200 page without a marker deactivates; a failed or absent page
    leaves the invoice active. A key listed twice deactivates each invoice once."""
    listed = (keys.filter(F.col(key).isNotNull())
              .select(K.bare_key(key).alias("cufe")).distinct())
    active = R.filter_state(invoices).select("invoice_id", "cufe").join(
        listed, "cufe", "left_semi")
    checked = verify_keys(active, pages, key="cufe", profile="basic", base_url=base_url,
                          materialize=True)
    return (checked.filter(F.col("registered") == F.lit(False))
            .select("invoice_id", "cufe", F.lit(False).alias("active")))


# ---------------------------------------------------------------- queries over a folder

def reconcile_worklist_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reconcile the pending keys and write the results back to the worklist."""
    t = Tables(spark, root)
    return write_back(t.worklist, reconcile_worklist(t.worklist, t.invoices, t.portal_pages),
                      apply_reconciliation, out)


def match_worklist_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_worklist(t.worklist, t.invoices)


def snapshot_key_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Count invoices per listed key and append the counts to a new key-count table."""
    t = Tables(spark, root)
    target = scratch_path(spark, "key_counts")
    append_key_counts(snapshot_key_counts(t.worklist.select("cufe"), t.invoices), target)
    return spark.read.parquet(target)


AUDIT_YEAR, AUDIT_MONTH = 2026, 3


def audit_period_query(spark: SparkSession, root: str, year: int = AUDIT_YEAR,
                       month: int = AUDIT_MONTH, out: str | None = None) -> DataFrame:
    """Verify one month's invoices and set the flags in that month's extract."""
    t = Tables(spark, root)
    extract = R.filter_month(t.invoices, year, month)
    return write_back(extract, audit_period(extract, t.portal_pages), apply_audit, out)


def promote_queued_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Promote queued invoices in the invoice table; registered ones without a protocol
    are listed under ``<out>/without_protocol`` with the reason."""
    t = Tables(spark, root)
    out = out or scratch_path(spark, "promote_queued")
    changes, missing = promote_queued(t.invoices, t.portal_pages)
    missing.write.parquet(f"{out}/without_protocol")
    return write_changed_months(t.invoices, changes, apply_promotion, out)


def deactivate_unregistered_query(spark: SparkSession, root: str, out: str | None = None
                                  ) -> DataFrame:
    """Soft-delete the listed invoices that the portal lacks in the invoice table."""
    t = Tables(spark, root)
    changes = deactivate_unregistered(t.worklist.select("cufe"), t.invoices, t.portal_pages)
    return write_changed_months(t.invoices, changes, apply_deactivation, out)


def reconcile_protocol_query(spark: SparkSession, root: str) -> DataFrame:
    """Protocol each invoice would store if matched, taking a non-empty QR link as a
    registered verdict."""
    inv = Tables(spark, root).invoices
    registered = F.coalesce(F.col("qr_url") != "", F.lit(False))
    return inv.select("invoice_id",
                      docs.reconcile_protocol("response_code", registered).alias("auth_protocol"))


def recover_protocol_query(spark: SparkSession, root: str) -> DataFrame:
    protocol, source = docs.recover_protocol()
    return Tables(spark, root).invoices.select(
        "invoice_id", protocol.alias("auth_protocol"), source.alias("source"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BARE_SQL = ("regexp_replace(regexp_replace(regexp_replace({c}, '\\s+', '', 'g'), '^Cufe', ''), "
            "'^FE', '')")
# rProtFe/gInfFE/dProtAut of a complete document whose root is rProtFe.
XML_PROTOCOL_SQL = ("nullif(regexp_extract({c}, '(?s)^\\s*(<\\?xml[^>]*\\?>\\s*)?<rProtFe[\\s>]"
                    ".*<gInfFE>.*<dProtAut>([^<]*)</dProtAut>.*</gInfFE>\\s*</rProtFe>\\s*$', 2), '')")

MATCH_WORKLIST_SQL = f"""
WITH p AS (SELECT cufe, {BARE_SQL.format(c='cufe')} AS bare_key FROM worklist
           WHERE validated = false AND cufe IS NOT NULL)
SELECT p.cufe, p.bare_key, i.invoice_id, i.invoice_id IS NOT NULL AS in_ledger,
       coalesce(i.response_code, '') AS response_code, coalesce(i.resolution, '') AS resolution,
       coalesce(i.auth_protocol, '') AS auth_protocol, i.amount, i.qr_url
FROM p LEFT JOIN invoices i ON i.cufe = p.bare_key
"""

SNAPSHOT_KEY_COUNTS_SQL = """
SELECT w.cufe, count(*) AS key_count
FROM worklist w JOIN invoices i ON i.cufe = w.cufe GROUP BY w.cufe
"""

RECONCILE_WORKLIST_SQL = f"""
WITH {fallback_sql(f'''
  SELECT p.*, b.invoice_id, b.qr_url, b.response_code, b.resolution, b.amount,
         b.auth_protocol, b.pac_response
  FROM (SELECT cufe, {BARE_SQL.format(c='cufe')} AS bare, max(resolution) AS wl_res,
               max(response_code) AS wl_code, max(auth_protocol) AS wl_prot,
               max(amount) AS wl_amount
        FROM worklist WHERE validated = false AND cufe IS NOT NULL GROUP BY cufe) p
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cufe
                                      ORDER BY invoice_id DESC) AS rn
                            FROM invoices WHERE cufe IS NOT NULL) WHERE rn = 1) b
    ON b.cufe = p.bare''')}
SELECT cufe, true AS validated, url, registered, qr_used, invoice_id IS NOT NULL AS in_ledger,
  CASE WHEN invoice_id IS NOT NULL THEN coalesce(resolution, '') ELSE wl_res END AS resolution,
  CASE WHEN invoice_id IS NOT NULL THEN coalesce(response_code, '') ELSE wl_code END
    AS response_code,
  CASE WHEN invoice_id IS NULL THEN wl_prot
       WHEN response_code = '0920' THEN coalesce(auth_protocol, '')
       WHEN registered THEN coalesce({XML_PROTOCOL_SQL.format(c='pac_response')}, '')
       ELSE '' END AS auth_protocol,
  CASE WHEN invoice_id IS NOT NULL THEN amount ELSE wl_amount END AS amount
FROM v WHERE decided
"""

AUDIT_PERIOD_SQL = f"""
WITH {fallback_sql('''SELECT invoice_id, cufe AS bare, qr_url FROM invoices
  WHERE active AND cufe IS NOT NULL AND created_at >= TIMESTAMP '2026-03-01'
    AND created_at < TIMESTAMP '2026-04-01' ''')}
SELECT invoice_id, true AS validated, registered, qr_used FROM v WHERE decided
"""

PROMOTE_QUEUED_SQL = f"""
WITH {fallback_sql('''SELECT invoice_id, cufe AS bare, qr_url, auth_protocol, pac_response,
         response FROM invoices WHERE active AND response_code = '0260' AND cufe IS NOT NULL''',
                   qr_markers=("FACTURA", "NOTA", "REEMBOLSO", "OTRO"))},
r AS (SELECT v.*,
        CASE WHEN auth_protocol IS NOT NULL AND auth_protocol <> '' THEN auth_protocol
             WHEN pac_response IS NOT NULL AND pac_response <> ''
               THEN {XML_PROTOCOL_SQL.format(c='pac_response')}
             WHEN response IS NOT NULL AND response <> ''
               THEN json_extract_string(response, '$.xProtFe[0].rProtFe.gInfProt.dProtAut')
        END AS protocol
      FROM v WHERE decided AND registered)
SELECT invoice_id, '0920' AS response_code, 'Factura recibida con éxito' AS resolution,
       'Procesado' AS status_text, 0 AS queue_state, url, protocol AS auth_protocol
FROM r WHERE protocol IS NOT NULL
"""

DEACTIVATE_UNREGISTERED_SQL = """
WITH latest AS (
  SELECT url, status, body FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC,
                                 (status = 200) DESC, body DESC NULLS LAST) AS rn
    FROM portal_pages) WHERE rn = 1),
k AS (SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(cufe, '\\s+', '', 'g'),
        '^Cufe', ''), '^FE', '') AS cufe FROM worklist WHERE cufe IS NOT NULL),
a AS (SELECT i.invoice_id, i.cufe,
        'https://portal.example.invalid/consultas/FacturasPorCUFE?chFE=FE' || i.cufe AS url
      FROM invoices i WHERE i.active AND i.cufe IN (SELECT cufe FROM k))
SELECT a.invoice_id, a.cufe, false AS active
FROM a JOIN latest l ON l.url = a.url
WHERE l.status = 200 AND NOT coalesce(strpos(l.body, 'FACTURA') > 0 OR strpos(l.body, 'NOTA') > 0,
                                      false)
"""

RECOVER_PROTOCOL_SQL = f"""
SELECT invoice_id,
  CASE WHEN auth_protocol IS NOT NULL AND auth_protocol <> '' THEN auth_protocol
       WHEN pac_response IS NOT NULL AND pac_response <> ''
         THEN {XML_PROTOCOL_SQL.format(c='pac_response')}
       WHEN response IS NOT NULL AND response <> ''
         THEN json_extract_string(response, '$.xProtFe[0].rProtFe.gInfProt.dProtAut') END
    AS auth_protocol,
  CASE WHEN auth_protocol IS NOT NULL AND auth_protocol <> '' THEN 'stored'
       WHEN pac_response IS NOT NULL AND pac_response <> '' THEN 'xml'
       WHEN response IS NOT NULL AND response <> '' THEN 'json' END AS source
FROM invoices
"""

RECONCILE_PROTOCOL_SQL = f"""
SELECT invoice_id,
  CASE WHEN response_code = '0920' THEN coalesce(auth_protocol, '')
       WHEN qr_url IS NOT NULL AND qr_url <> ''
         THEN coalesce({XML_PROTOCOL_SQL.format(c='pac_response')}, '')
       ELSE '' END AS auth_protocol
FROM invoices
"""


STALE_AFTER_DAYS = 30
STALE_AS_OF = "2026-07-01 00:00:00"


def stale_worklist_report(worklist: DataFrame, pages: DataFrame, as_of,
                          days: int = STALE_AFTER_DAYS,
                          base_url: str = K.LOOKUP_BASE_URL) -> DataFrame:
    """Worklist key texts still pending ``days`` or more after they were first listed,
    with the verdict of their latest lookup page: ``registered``, ``unregistered``,
    ``failed`` (status not 200) or ``absent`` (never fetched)."""
    ref = K.ntz_literal(as_of)
    pending = (pending_worklist(worklist)
               .groupBy("cufe").agg(F.min("listed_at").alias("first_listed_at"),
                                    F.count(F.lit(1)).alias("rows"))
               .withColumn("age_days", F.extract(F.lit("DAY"), ref - F.col("first_listed_at")))
               .filter((F.col("first_listed_at") <= ref) & (F.col("age_days") >= days)))
    from facturaflow.operators.verification import attach_page, latest_pages
    with_url = pending.withColumn("url", K.lookup_url(K.bare_key("cufe"), base_url))
    joined = attach_page(with_url, latest_pages(pages, with_url.select("url")), "url", "lk")
    verdict = (F.when(F.col("lk_status").isNull(), F.lit("absent"))
               .when(F.col("lk_status") != 200, F.lit("failed"))
               .when(F.col("lk_basic"), F.lit("registered"))
               .otherwise(F.lit("unregistered")))
    return joined.select("cufe", "first_listed_at", "rows", F.col("age_days").cast("int"),
                         verdict.alias("last_verdict"))


def worklist_backlog_by_tenant(worklist: DataFrame, invoices: DataFrame) -> DataFrame:
    """Pending worklist rows per tenant of the invoice their key matches.

    A key text belongs to the tenant of its matching invoice (the greatest invoice_id
    among those holding its bare key, as reconciliation picks it); keys matching no
    invoice form the NULL tenant. Per tenant: pending rows, distinct key texts,
    distinct stored keys and the oldest listing time. The worklist is reduced to one
    row per stored key before the join, so the join and the final grouping see keys,
    not rows, and a tenant with most of the backlog is summed map-side.
    """
    per_key = (pending_worklist(worklist)
               .withColumn("bare_key", K.bare_key("cufe"))
               .groupBy("bare_key").agg(F.count(F.lit(1)).alias("_rows"),
                                        F.count_distinct("cufe").alias("_texts"),
                                        F.min("listed_at").alias("_first")))
    best = (best_invoice_per_key(invoices, per_key, columns=("invoice_id", "tenant_id"))
            .withColumnRenamed("cufe", "bare_key"))
    return (per_key.join(best, "bare_key", "left")
            .groupBy("tenant_id").agg(
                F.sum("_rows").alias("pending_rows"),
                F.sum("_texts").alias("pending_keys"),
                F.count(F.lit(1)).alias("stored_keys"),
                F.min("_first").alias("oldest_listed_at")))


def worklist_backlog_by_tenant_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return worklist_backlog_by_tenant(t.worklist, t.invoices)


def stale_worklist_report_query(spark: SparkSession, root: str, as_of: str = STALE_AS_OF,
                                days: int = STALE_AFTER_DAYS) -> DataFrame:
    t = Tables(spark, root)
    return stale_worklist_report(t.worklist, t.portal_pages, as_of, days)


STALE_WORKLIST_REPORT_SQL = f"""
WITH latest AS (
  SELECT url, status, body FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC,
                                 (status = 200) DESC, body DESC NULLS LAST) AS rn
    FROM portal_pages) WHERE rn = 1),
p AS (SELECT cufe, min(listed_at) AS first_listed_at, count(*) AS rows FROM worklist
      WHERE validated = false AND cufe IS NOT NULL GROUP BY cufe),
s AS (SELECT *, CAST(date_part('day', TIMESTAMP '2026-07-01 00:00:00' - first_listed_at)
                     AS INTEGER) AS age_days,
             'https://portal.example.invalid/consultas/FacturasPorCUFE?chFE=FE'
             || {BARE_SQL.format(c='cufe')} AS url
      FROM p WHERE first_listed_at <= TIMESTAMP '2026-07-01 00:00:00')
SELECT s.cufe, s.first_listed_at, s.rows, s.age_days,
       CASE WHEN l.status IS NULL THEN 'absent' WHEN l.status <> 200 THEN 'failed'
            WHEN coalesce(strpos(l.body, 'FACTURA') > 0 OR strpos(l.body, 'NOTA') > 0, false)
              THEN 'registered' ELSE 'unregistered' END AS last_verdict
FROM s LEFT JOIN latest l ON l.url = s.url
WHERE s.age_days >= 30
"""

WORKLIST_BACKLOG_BY_TENANT_SQL = f"""
WITH k AS (SELECT {BARE_SQL.format(c='cufe')} AS bare_key, count(*) AS n,
                  count(DISTINCT cufe) AS texts, min(listed_at) AS first_listed
           FROM worklist WHERE validated = false AND cufe IS NOT NULL GROUP BY 1),
b AS (SELECT cufe, tenant_id FROM (
        SELECT cufe, tenant_id,
               row_number() OVER (PARTITION BY cufe ORDER BY invoice_id DESC NULLS LAST) AS rn
        FROM invoices WHERE cufe IS NOT NULL) WHERE rn = 1)
SELECT b.tenant_id, sum(k.n) AS pending_rows, sum(k.texts) AS pending_keys,
       count(*) AS stored_keys, min(k.first_listed) AS oldest_listed_at
FROM k LEFT JOIN b ON b.cufe = k.bare_key
GROUP BY b.tenant_id
"""
