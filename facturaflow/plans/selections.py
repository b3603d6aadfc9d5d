"""Selections, joins and counts over the invoicing tables, as queries over a folder.

These are the building blocks of the jobs, exposed on their own so a data team can run
and check each one: the filters used to pick work, the joins that attach companies,
certificates and keys, and the counts that size a backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.sources import files
from facturaflow.sources.tables import Tables

STATE_CODES = (docs.CODE_PROCESSED, docs.CODE_QUEUED)
RANGE_FIRST, RANGE_LAST = "2025-03-01", "2025-03-31"
MONTH_YEAR, MONTH = 2025, 6
SPLIT_ROWS = 499


def filter_state_query(spark: SparkSession, root: str, codes=STATE_CODES,
                       queue_state: int | None = None, company_id: str | None = None
                       ) -> DataFrame:
    inv = Tables(spark, root).invoices
    return R.filter_state(inv, list(codes) if codes is not None else None, queue_state,
                          company_id).select("invoice_id", "company_id", "response_code",
                                             "queue_state")


def filter_missing_receipt_query(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_missing_receipt(Tables(spark, root).invoices).select(
        "invoice_id", "company_id", "cufe")


def filter_date_range_query(spark: SparkSession, root: str, first: str = RANGE_FIRST,
                            last: str = RANGE_LAST) -> DataFrame:
    return R.filter_date_range(Tables(spark, root).invoices, first, last).select(
        "invoice_id", "created_at")


def filter_month_query(spark: SparkSession, root: str, year: int = MONTH_YEAR,
                       month: int = MONTH) -> DataFrame:
    return R.filter_month(Tables(spark, root).invoices, year, month).select(
        "invoice_id", "created_at")


def exclude_backup_tenants_query(spark: SparkSession, root: str) -> DataFrame:
    return (R.exclude_backups(Tables(spark, root).tenants)
            .select("tenant_id", "tenant", "catalog").orderBy("tenant_id"))


def join_company_codes_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.join_company(t.invoices.select("invoice_id", "company_id"), t.companies).select(
        "invoice_id", "company_id", "company_code")


def lookup_keys_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keys = t.worklist.select(K.bare_key("cufe").alias("bare_key"))
    inv = t.invoices.select(F.col("cufe").alias("_icufe"), "invoice_id")
    return (keys.filter(F.col("bare_key").isNotNull())
            .join(inv, F.col("bare_key") == F.col("_icufe"), "inner")
            .select(F.col("bare_key").alias("cufe"), "invoice_id"))


def company_certificates_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.join_certificates(t.companies.select("company_id", "company"),
                               t.certificates.select("company_id", "cert_id", "serial")
                               ).select("company_id", "company", "cert_id", "serial")


def tenant_active_keys_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.join_tenant_keys(t.tenants.select("tenant_id"), t.api_keys).select(
        "tenant_id", "key_id", "api_key")


def count_pending_query(spark: SparkSession, root: str) -> DataFrame:
    return R.count_pending(Tables(spark, root).worklist)


def count_by_key_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.count_by_key(t.worklist.select("cufe"), t.invoices)


def dedupe_rejected_by_key_query(spark: SparkSession, root: str) -> DataFrame:
    inv = Tables(spark, root).invoices
    rows = (R.filter_state(inv, codes=[docs.CODE_UNEXPECTED_ENVIRONMENT])
            .filter(F.col("cufe").isNotNull())
            .select("cufe", "invoice_id", "company_id", "created_at", "payload"))
    return R.dedupe_by_key(rows, "cufe", ["invoice_id"])


def assign_batches_query(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    comp = Tables(spark, root).companies.select("company_id", "ruc")
    return R.assign_batches(comp, size, ["ruc", "company_id"]).select(
        "company_id", "ruc", "position", "batch")


def normalize_keys_query(spark: SparkSession, root: str) -> DataFrame:
    wl = Tables(spark, root).worklist
    bare = K.bare_key("cufe")
    return wl.select("cufe", bare.alias("bare_key"), K.prefixed_key(bare).alias("prefixed_key"))


def split_key_file_query(spark: SparkSession, root: str, rows_per_chunk: int = SPLIT_ROWS,
                         path: str | None = None) -> DataFrame:
    """Write the worklist as ordered chunks of ``rows_per_chunk`` rows and return the
    numbering that was written."""
    from facturaflow.session import scratch_path
    wl = Tables(spark, root).worklist
    order = ["listed_at", "cufe"] + [c for c in wl.columns if c not in ("listed_at", "cufe")]
    out = files.split_csv(wl, path or scratch_path(spark, "split_key_file"), rows_per_chunk,
                          order)
    return out.select("chunk", "position", "cufe", "listed_at")


def write_routed_ledgers_query(spark: SparkSession, root: str, path: str | None = None
                               ) -> DataFrame:
    """Route worklist keys by their lookup page, append both ledgers in one pass and read
    them back."""
    from facturaflow.plans.verify import verify_key_file
    from facturaflow.session import scratch_path
    t = Tables(spark, root)
    verdicts, _ = verify_key_file(t.worklist.select("cufe"), t.portal_pages)
    target = path or scratch_path(spark, "routed_ledgers")
    files.write_routed(verdicts, target)
    return files.read_routed(spark, target)



# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states the same result over views named like the tables; the test
# suite compares it with the Spark query above.

BARE_KEY_SQL = ("regexp_replace(regexp_replace(regexp_replace({c}, '\\s+', '', 'g'), "
                "'^Cufe', ''), '^FE', '')")

FILTER_STATE_SQL = """
SELECT invoice_id, company_id, response_code, queue_state FROM invoices
WHERE active AND response_code IN ('0920', '0260')
"""

FILTER_MISSING_RECEIPT_SQL = """
SELECT invoice_id, company_id, cufe FROM invoices
WHERE active AND response_code = '0920' AND receipt IS NULL AND notification IS NULL
"""

FILTER_DATE_RANGE_SQL = """
SELECT invoice_id, created_at FROM invoices
WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""

FILTER_MONTH_SQL = """
SELECT invoice_id, created_at FROM invoices
WHERE created_at >= TIMESTAMP '2025-06-01' AND created_at < TIMESTAMP '2025-07-01'
"""

EXCLUDE_BACKUP_TENANTS_SQL = """
SELECT tenant_id, tenant, catalog FROM tenants
WHERE catalog IS NOT NULL AND upper(catalog) NOT LIKE '%BK%'
"""

JOIN_COMPANY_CODES_SQL = """
SELECT i.invoice_id, i.company_id, c.company_code
FROM invoices i JOIN companies c ON c.company_id = i.company_id
"""

LOOKUP_KEYS_SQL = f"""
WITH k AS (SELECT {BARE_KEY_SQL.format(c='cufe')} AS bare FROM worklist)
SELECT k.bare AS cufe, i.invoice_id FROM k JOIN invoices i ON i.cufe = k.bare
"""

COMPANY_CERTIFICATES_SQL = """
SELECT c.company_id, c.company, x.cert_id, x.serial
FROM companies c LEFT JOIN certificates x ON x.company_id = c.company_id
"""

TENANT_ACTIVE_KEYS_SQL = """
SELECT t.tenant_id, k.key_id, k.api_key
FROM tenants t JOIN api_keys k ON k.tenant_id = t.tenant_id WHERE k.active
"""

COUNT_PENDING_SQL = """
SELECT count(*) AS pending FROM worklist WHERE validated = false AND cufe IS NOT NULL
"""

COUNT_BY_KEY_SQL = """
SELECT w.cufe, count(*) AS key_count
FROM worklist w JOIN invoices i ON i.cufe = w.cufe GROUP BY w.cufe
"""

DEDUPE_REJECTED_BY_KEY_SQL = """
SELECT cufe, invoice_id, company_id, created_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY cufe ORDER BY invoice_id) AS rn
  FROM invoices WHERE active AND response_code = '0141' AND cufe IS NOT NULL)
WHERE rn = 1
"""

ASSIGN_BATCHES_SQL = """
SELECT company_id, ruc, p AS position, p // 50 AS batch FROM (
  SELECT company_id, ruc,
         row_number() OVER (ORDER BY ruc NULLS FIRST, company_id NULLS FIRST) - 1 AS p
  FROM companies)
"""

NORMALIZE_KEYS_SQL = f"""
SELECT cufe, {BARE_KEY_SQL.format(c='cufe')} AS bare_key,
       'FE' || {BARE_KEY_SQL.format(c='cufe')} AS prefixed_key
FROM worklist
"""

SPLIT_KEY_FILE_SQL = """
SELECT p // 499 + 1 AS chunk, p AS position, cufe, listed_at FROM (
  SELECT cufe, listed_at,
         row_number() OVER (ORDER BY listed_at NULLS FIRST, cufe NULLS FIRST,
                            key_count NULLS FIRST, validated NULLS FIRST, url NULLS FIRST,
                            registered NULLS FIRST, qr_used NULLS FIRST,
                            resolution NULLS FIRST, response_code NULLS FIRST,
                            auth_protocol NULLS FIRST, in_ledger NULLS FIRST,
                            amount NULLS FIRST) - 1 AS p
  FROM worklist)
"""
