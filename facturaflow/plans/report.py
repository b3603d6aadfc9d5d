"""Reports across tenants and invoice-quality checks.

Every report aggregates first and joins the (much smaller) dimension tables after, so
the invoice table is read once, reduced map-side, and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.plans.reconcile import XML_PROTOCOL_SQL
from facturaflow.session import scratch_path
from facturaflow.sources import html
from facturaflow.sources.tables import Tables

GROUP = ["tenant_id", "company_id", "resolution", "response_code"]


def tenant_report(tenants: DataFrame, companies: DataFrame, invoices: DataFrame, since
                  ) -> DataFrame:
    """Active invoices since ``since`` per tenant, company, resolution and code.

    Backup catalogs (``BK`` in any case) and NULL catalogs drop. Counting happens
    before the joins (partial then final aggregation); the tenant list is bounded and
    broadcast, the company names are joined on the aggregated rows only. Each company
    appears once, whatever its certificates.
    """
    counts = R.count_by_outcome(R.filter_since(R.filter_state(invoices), since), GROUP)
    kept = R.exclude_backups(tenants).select("tenant_id", "tenant")
    names = companies.select("company_id", F.col("tenant_id").alias("_ctenant"), "company")
    return (counts.join(R.broadcast_if_small(kept), "tenant_id", "inner")
            .join(names, (counts["company_id"] == names["company_id"])
                  & (counts["tenant_id"] == names["_ctenant"]), "inner")
            .select("tenant_id", "tenant", counts["company_id"], "company", "resolution",
                    "response_code", "invoice_count"))


def sort_report(report: DataFrame) -> DataFrame:
    """By tenant name, then tenant id and the remaining columns, NULLs first."""
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in
                            ("tenant", "tenant_id", "company", "resolution", "response_code")])


REPORT_ORDER = ["tenant", "tenant_id", "company", "resolution", "response_code",
                "company_id"]
REPORT_HEADERS = ["Tenant", "Company", "Conteo", "Resolution", "Response_Code"]


def report_html_lines(report: DataFrame) -> DataFrame:
    """``(line, html)`` of the report as an HTML table, header first."""
    return html.html_lines(report, ["tenant", "company", "invoice_count", "resolution",
                                    "response_code"], REPORT_HEADERS, REPORT_ORDER)


# ---------------------------------------------------------------- invoice-quality reports

def duplicate_key_report(invoices: DataFrame) -> DataFrame:
    """Keys held by more than one active invoice."""
    act = R.filter_state(invoices).filter(F.col("cufe").isNotNull())
    return (act.groupBy("cufe").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_distinct("company_id").alias("companies"),
        F.min("invoice_id").alias("first_invoice_id"),
        F.max("invoice_id").alias("last_invoice_id"),
        F.min("created_at").alias("first_created_at"))
        .filter(F.col("invoices") >= 2))


def malformed_key_report(invoices: DataFrame) -> DataFrame:
    """Invoices whose key cannot be fully decoded, with one flag per reason."""
    flags = K.key_flags("cufe")
    out = invoices.filter(F.col("cufe").isNotNull()).select(
        "invoice_id", "cufe", *[v.alias(k) for k, v in flags.items()])
    any_flag = F.col(list(flags)[0])
    for k in list(flags)[1:]:
        any_flag = any_flag | F.col(k)
    return out.filter(any_flag)


def late_invoice_report(invoices: DataFrame) -> DataFrame:
    """Per company, invoices recorded at or after two days past their key's issue date."""
    dated = (invoices.select("company_id", "created_at", K.key_date("cufe").alias("kd"))
             .filter(F.col("kd").isNotNull()))
    late = F.col("created_at") >= F.date_add("kd", 2).cast("timestamp_ntz")
    days = F.datediff(F.to_date("created_at"), F.col("kd"))
    return (dated.groupBy("company_id").agg(
        F.count_if(late).alias("late_invoices"),
        F.count(F.lit(1)).alias("dated_invoices"),
        F.max(F.when(late, days)).cast("int").alias("max_days_late"))
        .filter(F.col("late_invoices") > 0))


def protocol_conflicts(invoices: DataFrame) -> DataFrame:
    """Invoices whose stored, XML and JSON protocols disagree (empty counts as NULL)."""
    def blank(c):
        return F.when(c != "", c)
    out = invoices.select("invoice_id",
                          blank(F.col("auth_protocol")).alias("stored"),
                          blank(docs.xml_protocol("pac_response")).alias("xml"),
                          blank(docs.json_protocol("response")).alias("json"))
    vals = F.array_compact(F.array("stored", "xml", "json"))
    return out.filter((F.size(vals) >= 2) & (F.size(F.array_distinct(vals)) > 1))


def orphan_invoices(invoices: DataFrame, companies: DataFrame, tenants: DataFrame) -> DataFrame:
    """Invoices with an unknown company, a company of another tenant, or an unknown tenant."""
    comp = companies.select("company_id", F.col("tenant_id").alias("_ctenant"),
                            F.lit(True).alias("_has_company"))
    ten = tenants.select("tenant_id", F.lit(True).alias("_has_tenant"))
    j = (invoices.select("invoice_id", "company_id", "tenant_id")
         .join(comp, "company_id", "left")
         .join(R.broadcast_if_small(ten), "tenant_id", "left"))
    reason = (F.when(F.col("_has_company").isNull(), F.lit("no_company"))
              .when(~F.col("tenant_id").eqNullSafe(F.col("_ctenant")), F.lit("tenant_mismatch"))
              .when(F.col("_has_tenant").isNull(), F.lit("no_tenant")))
    return (j.select("invoice_id", "company_id", "tenant_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def uncertified_issuers(invoices: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per company, invoices created when no certificate of the company was valid.

    A certificate covers ``t`` when ``valid_from <= t`` and ``valid_to`` is NULL or after
    ``t``. This is a range join, written as an equi-join on (company, month): each
    certificate is listed once per calendar month it spans, up to the last invoice month, and an invoice is kept by a left anti join when no certificate
    of its company and month covers its instant. No pairs are emitted, overlapping
    certificates need no merging, and a company's invoices spread over its months.
    """
    inv = invoices.select("company_id", "created_at",
                          F.trunc(F.to_date("created_at"), "month").alias("_month"))
    last = invoices.agg(F.max("created_at").alias("m")).first()["m"]
    if last is None:
        return inv.limit(0).groupBy("company_id").agg(
            F.count(F.lit(1)).alias("uncovered_invoices"),
            F.min("created_at").alias("first_uncovered_at"))
    end = F.least("valid_to", K.ntz_literal(last))  # the last invoice where valid_to is null
    months = F.sequence(F.trunc(F.to_date("valid_from"), "month"),
                        F.trunc(F.to_date(end), "month"), F.expr("INTERVAL 1 MONTH"))
    spans = (certificates.filter(F.col("valid_from").isNotNull())
             .filter(F.col("valid_from") <= end)
             .select(F.col("company_id").alias("_cid"), F.col("valid_from").alias("_from"),
                     F.col("valid_to").alias("_to"), F.explode(months).alias("_cmonth")))
    covers = ((inv["company_id"] == spans["_cid"]) & (inv["_month"] == spans["_cmonth"])
              & (spans["_from"] <= inv["created_at"])
              & (spans["_to"].isNull() | (inv["created_at"] < spans["_to"])))
    uncovered = inv.join(spans, covers, "left_anti")
    return uncovered.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("uncovered_invoices"),
        F.min("created_at").alias("first_uncovered_at"))


TOP_SALTS = 64


def top_rejecting_companies(invoices: DataFrame, companies: DataFrame, top: int = 20,
                            salts: int = TOP_SALTS) -> DataFrame:
    """Top companies by active rejected invoices, per tenant (rank 1..top).

    Counts are per (tenant, company). The ranking is two-step so that a tenant with a
    very large share of the companies is not ranked in one task: the top ``top`` of each
    (tenant, hash-of-company bucket) first, then the top ``top`` per tenant over at most
    ``salts * top`` candidates. The global top of a tenant is always among the bucket tops.
    """
    rejected = (R.filter_state(invoices)
                .filter(F.col("response_code").isNotNull()
                        & ~F.col("response_code").isin(docs.CODE_PROCESSED, docs.CODE_QUEUED))
                .groupBy("tenant_id", "company_id").agg(F.count(F.lit(1)).alias("rejected")))
    order = [F.col("rejected").desc(), F.col("company_id").asc()]
    salted = rejected.withColumn("_salt", F.pmod(F.xxhash64("company_id"), F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("tenant_id", "_salt").orderBy(*order)))
        .filter(F.col("_r") <= top))
    ranked = (local.withColumn("rank", F.row_number().over(
        Window.partitionBy("tenant_id").orderBy(*order)))
        .filter(F.col("rank") <= top))
    names = companies.select("company_id", "company").dropDuplicates(["company_id"])
    return (ranked.join(names, "company_id", "left")
            .select("tenant_id", F.col("rank").cast("int"), "company_id", "company",
                    "rejected"))


def certificate_expiry_report(certificates: DataFrame, invoices: DataFrame, as_of,
                              window_days: int = 30, horizon_days: int = 30) -> DataFrame:
    """Certificate standing at ``as_of`` of every company that invoiced in the
    ``window_days`` before it.

    A certificate is valid at ``as_of`` when ``valid_from <= as_of`` and ``valid_to`` is
    NULL (open) or later. ``status`` is ``none`` without a valid certificate, ``expiring``
    when every valid one ends within ``horizon_days`` after ``as_of``, else ``ok``;
    ``valid_until`` is the latest end among them (NULL when one is open or none is
    valid). Both sides are aggregated per company before the join, so a company with a
    large share of the invoices is reduced map-side and the join is one row to one.
    """
    ref = K.ntz_literal(as_of)
    since = ref - F.expr(f"INTERVAL {int(window_days)} DAYS")
    horizon = ref + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    recent = (invoices.filter((F.col("created_at") >= since) & (F.col("created_at") < ref)
                              & F.col("company_id").isNotNull())
              .groupBy("company_id").agg(F.count(F.lit(1)).alias("recent_invoices")))
    valid = (certificates.filter((F.col("valid_from") <= ref)
                                 & (F.col("valid_to").isNull() | (F.col("valid_to") > ref)))
             .groupBy("company_id").agg(
                 (F.count_if(F.col("valid_to").isNull()) > 0).alias("_open"),
                 F.max("valid_to").alias("_until")))
    j = recent.join(valid, "company_id", "left")
    status = (F.when(F.col("_open").isNull(), F.lit("none"))
              .when(F.col("_open"), F.lit("ok"))
              .when(F.col("_until") <= horizon, F.lit("expiring"))
              .otherwise(F.lit("ok")))
    return j.select("company_id", "recent_invoices",
                    F.when(~F.col("_open"), F.col("_until")).alias("valid_until"),
                    status.alias("status"))


def aging_by_tenant(invoices: DataFrame, as_of) -> DataFrame:
    """Invoices created at or before ``as_of`` per tenant and age band (0-1, 2-7, 8-30,
    31+ whole days), with their count and total amount."""
    ref = K.ntz_literal(as_of)
    q = invoices.filter(F.col("created_at") <= ref)
    # Whole days of the wall-clock difference; ntz subtraction ignores time zones.
    age = F.extract(F.lit("DAY"), ref - F.col("created_at"))
    band = (F.when(age < 2, F.lit("0-1")).when(age <= 7, F.lit("2-7"))
            .when(age <= 30, F.lit("8-30")).otherwise(F.lit("31+")))
    return (q.withColumn("band", band).groupBy("tenant_id", "band").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("amount").cast("decimal(28,2)").alias("amount")))


def queue_aging(invoices: DataFrame, as_of) -> DataFrame:
    """Queued invoices per tenant and age band at ``as_of``."""
    return aging_by_tenant(R.filter_state(invoices, codes=[docs.CODE_QUEUED]), as_of)


def receipt_backlog_aging(invoices: DataFrame, as_of) -> DataFrame:
    """Active processed invoices still lacking both receipt and notification, per tenant
    and age band at ``as_of``: the work waiting for the receipt requests, by how long it
    has waited."""
    return aging_by_tenant(R.filter_missing_receipt(invoices), as_of)


def amount_payload_mismatch(invoices: DataFrame) -> DataFrame:
    """Invoices whose stored amount differs from the payload's total."""
    out = invoices.select("invoice_id", "amount",
                          docs.payload_total("payload").alias("payload_total"))
    return out.filter(~F.col("amount").eqNullSafe(F.col("payload_total")))


def approx_distinct_keys(invoices: DataFrame) -> DataFrame:
    """Approximate distinct keys per tenant and creation month, in one pass.

    A theta sketch of 4,096 entries is exact while a group has fewer keys, and has a
    standard error of about 1.6% beyond. It passes over the empty text, which is a key of
    its own here; groups without any key have zero.
    """
    empty = F.coalesce(F.max((F.col("cufe") == "").cast("bigint")), F.lit(0))
    return (invoices.groupBy("tenant_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg((F.theta_sketch_estimate(F.theta_sketch_agg("cufe", 12)) + empty).alias("distinct_keys")))


def approx_amount_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of active invoice amounts per company,
    from mergeable per-partition sketches (rank error about 1/accuracy)."""
    act = R.filter_state(invoices).filter(F.col("amount").isNotNull())
    return act.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("amounts"),
        F.percentile_approx("amount", 0.5, accuracy).cast("decimal(18,2)").alias("p50"),
        F.percentile_approx("amount", 0.95, accuracy).cast("decimal(18,2)").alias("p95"))


# ---------------------------------------------------------------- queries over a folder

REPORT_SINCE = "2026-01-01 00:00:00"
AGING_AS_OF = "2026-07-01 00:00:00"


def tenant_report_query(spark: SparkSession, root: str, since: str = REPORT_SINCE) -> DataFrame:
    t = Tables(spark, root)
    return tenant_report(t.tenants, t.companies, t.invoices, since)


def export_report_html_query(spark: SparkSession, root: str, since: str = REPORT_SINCE,
                             out: str | None = None) -> DataFrame:
    """Write the tenant report as one HTML file into ``out`` and return its lines."""
    lines = report_html_lines(tenant_report_query(spark, root, since)).checkpoint()
    html.export_html(lines, out or scratch_path(spark, "report_html"))
    return lines


def count_by_outcome_query(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by_outcome(Tables(spark, root).invoices)


def duplicate_key_report_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_report(Tables(spark, root).invoices)


def malformed_key_report_query(spark: SparkSession, root: str) -> DataFrame:
    return malformed_key_report(Tables(spark, root).invoices)


def late_invoice_report_query(spark: SparkSession, root: str) -> DataFrame:
    return late_invoice_report(Tables(spark, root).invoices)


def protocol_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return protocol_conflicts(Tables(spark, root).invoices)


def orphan_invoices_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_invoices(t.invoices, t.companies, t.tenants)


def uncertified_issuers_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return uncertified_issuers(t.invoices, t.certificates)


def top_rejecting_companies_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_rejecting_companies(t.invoices, t.companies)


CERTIFICATE_AS_OF = "2026-06-01 00:00:00"


def certificate_expiry_report_query(spark: SparkSession, root: str,
                                    as_of: str = CERTIFICATE_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return certificate_expiry_report(t.certificates, t.invoices, as_of)


def receipt_backlog_aging_query(spark: SparkSession, root: str, as_of: str = AGING_AS_OF
                                ) -> DataFrame:
    return receipt_backlog_aging(Tables(spark, root).invoices, as_of)


def queue_aging_query(spark: SparkSession, root: str, as_of: str = AGING_AS_OF) -> DataFrame:
    return queue_aging(Tables(spark, root).invoices, as_of)


def amount_payload_mismatch_query(spark: SparkSession, root: str) -> DataFrame:
    return amount_payload_mismatch(Tables(spark, root).invoices)


def approx_distinct_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_keys(Tables(spark, root).invoices)


def approx_amount_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(Tables(spark, root).invoices)


# ---------------------------------------------------------------- reference SQL (DuckDB)

KEY_DATE_SQL = ("CASE WHEN regexp_full_match(substr({c}, 31, 8), '[0-9]{{8}}') "
                "THEN CAST(try_strptime(substr({c}, 31, 8), '%Y%m%d') AS DATE) END")

TENANT_REPORT_SQL = """
SELECT i.tenant_id, t.tenant, i.company_id, c.company, i.resolution, i.response_code,
       count(*) AS invoice_count
FROM invoices i
JOIN tenants t ON t.tenant_id = i.tenant_id
JOIN companies c ON c.company_id = i.company_id AND c.tenant_id = i.tenant_id
WHERE i.active AND i.created_at >= TIMESTAMP '2026-01-01 00:00:00'
  AND t.catalog IS NOT NULL AND upper(t.catalog) NOT LIKE '%BK%'
GROUP BY i.tenant_id, t.tenant, i.company_id, c.company, i.resolution, i.response_code
"""

COUNT_BY_OUTCOME_SQL = """
SELECT tenant_id, company_id, resolution, response_code, count(*) AS invoice_count
FROM invoices GROUP BY tenant_id, company_id, resolution, response_code
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT cufe, count(*) AS invoices, count(DISTINCT company_id) AS companies,
       min(invoice_id) AS first_invoice_id, max(invoice_id) AS last_invoice_id,
       min(created_at) AS first_created_at
FROM invoices WHERE active AND cufe IS NOT NULL GROUP BY cufe HAVING count(*) >= 2
"""

MALFORMED_KEY_REPORT_SQL = f"""
SELECT * FROM (
  SELECT invoice_id, cufe, length(cufe) <> 64 AS bad_length,
         regexp_full_match(substr(cufe, 4, 20), '0{{20}}') AS zero_ruc,
         ({KEY_DATE_SQL.format(c='cufe')}) IS NULL AS bad_date,
         NOT regexp_full_match(substr(cufe, 54, 1), '[0-9]') AS bad_environment
  FROM invoices WHERE cufe IS NOT NULL)
WHERE bad_length OR zero_ruc OR bad_date OR bad_environment
"""

LATE_INVOICE_REPORT_SQL = f"""
WITH d AS (SELECT company_id, created_at, {KEY_DATE_SQL.format(c='cufe')} AS kd
           FROM invoices)
SELECT company_id,
       count(*) FILTER (WHERE created_at >= CAST(kd + 2 AS TIMESTAMP)) AS late_invoices,
       count(*) AS dated_invoices,
       CAST(max(CASE WHEN created_at >= CAST(kd + 2 AS TIMESTAMP)
                     THEN CAST(created_at AS DATE) - kd END) AS INTEGER) AS max_days_late
FROM d WHERE kd IS NOT NULL GROUP BY company_id
HAVING count(*) FILTER (WHERE created_at >= CAST(kd + 2 AS TIMESTAMP)) > 0
"""

ORPHAN_INVOICES_SQL = """
SELECT * FROM (
  SELECT i.invoice_id, i.company_id, i.tenant_id,
         CASE WHEN c.company_id IS NULL THEN 'no_company'
              WHEN i.tenant_id IS DISTINCT FROM c.tenant_id THEN 'tenant_mismatch'
              WHEN t.tenant_id IS NULL THEN 'no_tenant' END AS reason
  FROM invoices i LEFT JOIN companies c ON c.company_id = i.company_id
  LEFT JOIN tenants t ON t.tenant_id = i.tenant_id)
WHERE reason IS NOT NULL
"""

UNCERTIFIED_ISSUERS_SQL = """
SELECT i.company_id, count(*) AS uncovered_invoices, min(i.created_at) AS first_uncovered_at
FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM certificates c WHERE c.company_id = i.company_id
                  AND c.valid_from <= i.created_at
                  AND (c.valid_to IS NULL OR i.created_at < c.valid_to))
GROUP BY i.company_id
"""

TOP_REJECTING_COMPANIES_SQL = """
WITH r AS (SELECT tenant_id, company_id, count(*) AS rejected FROM invoices
           WHERE active AND response_code IS NOT NULL
             AND response_code NOT IN ('0920', '0260')
           GROUP BY tenant_id, company_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id
                     ORDER BY rejected DESC, company_id) AS INTEGER) AS rank FROM r)
SELECT k.tenant_id, k.rank, k.company_id, c.company, k.rejected
FROM k LEFT JOIN companies c ON c.company_id = k.company_id WHERE k.rank <= 20
"""

def aging_sql(selection: str) -> str:
    """Rows of ``invoices`` matching ``selection`` per tenant and age band on 2026-07-01."""
    return f"""
WITH q AS (SELECT tenant_id, amount,
             floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_at))
                   / 86400000000.0) AS age
           FROM invoices WHERE {selection}
             AND created_at <= TIMESTAMP '2026-07-01 00:00:00')
SELECT tenant_id,
       CASE WHEN age < 2 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
            ELSE '31+' END AS band,
       count(*) AS invoices, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM q GROUP BY ALL
"""


QUEUE_AGING_SQL = aging_sql("active AND response_code = '0260'")

RECEIPT_BACKLOG_AGING_SQL = aging_sql(
    "active AND response_code = '0920' AND receipt IS NULL AND notification IS NULL")

AMOUNT_PAYLOAD_MISMATCH_SQL = """
SELECT * FROM (
  SELECT invoice_id, amount,
         TRY_CAST(CASE WHEN json_valid(payload)
                       THEN json_extract_string(payload, '$.gTot.dVTot') END
                  AS DECIMAL(18, 2)) AS payload_total
  FROM invoices)
WHERE amount IS DISTINCT FROM payload_total
"""

APPROX_DISTINCT_KEYS_EXACT_SQL = """
SELECT tenant_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(DISTINCT cufe) AS distinct_keys
FROM invoices WHERE cufe IS NOT NULL GROUP BY ALL
"""


def escape_sql(c: str) -> str:
    out = c
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                     ("''", "&#x27;")):
        out = f"replace({out}, '{raw}', '{ent}')"
    return f"coalesce({out}, '')"


EXPORT_REPORT_HTML_SQL = f"""
WITH r AS ({TENANT_REPORT_SQL})
SELECT CAST(0 AS BIGINT) AS line,
       '<tr><th>Tenant</th><th>Company</th><th>Conteo</th><th>Resolution</th>'
       || '<th>Response_Code</th></tr>' AS html
UNION ALL
SELECT row_number() OVER (ORDER BY tenant NULLS FIRST, tenant_id NULLS FIRST,
                          company NULLS FIRST, resolution NULLS FIRST,
                          response_code NULLS FIRST, company_id NULLS FIRST) AS line,
       '<tr><td>' || {escape_sql('tenant')} || '</td><td>' || {escape_sql('company')}
       || '</td><td>' || CAST(invoice_count AS VARCHAR) || '</td><td>'
       || {escape_sql('resolution')} || '</td><td>' || {escape_sql('response_code')}
       || '</td></tr>' AS html
FROM r
"""

PROTOCOL_CONFLICTS_SQL = f"""
SELECT invoice_id, stored, xml, json FROM (
  SELECT invoice_id,
         nullif(auth_protocol, '') AS stored,
         nullif({XML_PROTOCOL_SQL.format(c='pac_response')}, '') AS xml,
         nullif(CASE WHEN json_valid(response) THEN json_extract_string(
                  response, '$.xProtFe[0].rProtFe.gInfProt.dProtAut') END, '') AS json
  FROM invoices)
WHERE len(list_filter([stored, xml, json], lambda v: v IS NOT NULL)) >= 2
  AND len(list_distinct(list_filter([stored, xml, json], lambda v: v IS NOT NULL))) > 1
"""

CERTIFICATE_EXPIRY_REPORT_SQL = """
WITH r AS (SELECT company_id, count(*) AS recent_invoices FROM invoices
           WHERE created_at >= TIMESTAMP '2026-05-02' AND created_at < TIMESTAMP '2026-06-01'
             AND company_id IS NOT NULL
           GROUP BY company_id),
c AS (SELECT company_id, bool_or(valid_to IS NULL) AS open, max(valid_to) AS until
      FROM certificates
      WHERE valid_from <= TIMESTAMP '2026-06-01'
        AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-06-01')
      GROUP BY company_id)
SELECT r.company_id, r.recent_invoices,
       CASE WHEN NOT c.open THEN c.until END AS valid_until,
       CASE WHEN c.company_id IS NULL THEN 'none'
            WHEN c.open THEN 'ok'
            WHEN c.until <= TIMESTAMP '2026-07-01' THEN 'expiring'
            ELSE 'ok' END AS status
FROM r LEFT JOIN c ON c.company_id = r.company_id
"""
