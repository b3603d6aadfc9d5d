"""Keep stored invoices, and a report on them, up to date from the tenants' change feed.

The feed has complete states of invoices, late, repeated and in any order. What counts is
the time a state was made: the latest one wins, and the stored row if none is later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow import schemas
from facturaflow.operators import relational as R
from facturaflow.session import scratch_path
from facturaflow.sources import stored
from facturaflow.sources.tables import Tables


def newer_states(invoices: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """The latest state of each invoice that is new or later than the stored row.

    Gives ``columns`` (with invoice_id and modified_at) and the ``action``: updated or
    inserted. Only ids and times of the stored invoices are read, and while the feed is small
    it goes to them, so that they aren't shuffled.
    """
    latest = R.last_write_wins(changes.select("change_id", *columns), "invoice_id", ["modified_at", "change_id"])
    ids = changes.select("invoice_id").distinct()
    known = (invoices.select("invoice_id", F.col("modified_at").alias("_stored"))
             .join(ids, "invoice_id", "left_semi"))
    return (latest.join(known, "invoice_id", "left").filter("_stored is null or modified_at > _stored")
            .select(*columns, F.when(F.col("_stored").isNull(), "inserted").otherwise("updated").alias("action")))


def current_invoices(invoices: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every invoice in its latest state from both tables."""
    newer = newer_states(invoices, changes, columns).drop("action").checkpoint()
    return invoices.select(*columns).join(newer.select("invoice_id"), "invoice_id", "left_anti").unionByName(newer)


# ---------------------------------------------------------------- the invoice table

def apply_invoice_changes(spark: SparkSession, table: str, changes: DataFrame, out: str) -> DataFrame:
    """Write the newer states in ``changes`` to the stored invoice table at ``table``.

    The table has a folder for each month (see :mod:`facturaflow.sources.stored`); only
    months with a change are rewritten. ``out`` takes the written states, which are
    returned with their ``action``. A stopped run is completed by a call with the same
    ``out``; a new run over the same feed writes nothing.
    """
    invoices = stored.read_partitioned(spark, table, schemas.INVOICES, stored.MONTH)
    columns = [c for c in invoices.columns if c != stored.MONTH]
    states, complete = stored.attempt(spark, f"{out}/changes")
    if not complete:
        newer = newer_states(invoices, changes, columns)
        places = invoices.select("invoice_id", stored.MONTH).join(
            changes.select("invoice_id").distinct(), "invoice_id", "left_semi")
        (newer.join(places, "invoice_id", "left")
         .withColumn(stored.MONTH, F.coalesce(stored.MONTH, stored.month())).write.parquet(states))
    written = spark.read.schema(f"{schemas.INVOICES}, action string, {stored.MONTH} string").parquet(states)
    stored.replace_rows(invoices, table, written.drop("action"), ["invoice_id"], stored.MONTH, f"{out}/months")
    return written


def apply_invoice_changes_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lay the invoices out by month and bring them up to date from the feed."""
    t = Tables(spark, root)
    out = out or scratch_path(spark, "invoice_changes")
    stored.create_partitioned(t.invoices.withColumn(stored.MONTH, stored.month()), f"{out}/invoices", stored.MONTH)
    return apply_invoice_changes(spark, f"{out}/invoices", t.invoice_changes, f"{out}/run").select(
        "invoice_id", "action", "modified_at", "tenant_id", "company_id", "cufe", "created_at", "amount", "active",
        "response_code")


# ---------------------------------------------------------------- the outcome report

LINE = ["tenant_id", "day", "response_code"]
OUTCOME_REPORT = "tenant_id int, day date, response_code string, invoices bigint, amount decimal(28,2)"
_REPORTED = ["invoice_id", "modified_at", "created_at", "tenant_id", "response_code", "active", "amount"]


def store_outcome_report(report: DataFrame, path: str) -> None:
    """Store a report with a folder for each month of its days."""
    stored.create_partitioned(report.withColumn(stored.MONTH, stored.month("day")), path, stored.MONTH)


def outcome_report(invoices: DataFrame) -> DataFrame:
    """Active invoices and their amount for each tenant, day of creation and response code."""
    lines = invoices.filter("active").groupBy("tenant_id", F.to_date("created_at").alias("day"), "response_code")
    return lines.agg(F.count(F.lit(1)).alias("invoices"),
                     F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("amount"))


def report_changes(report: DataFrame, invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """The lines of ``report`` that change, with their numbers before and after.

    The report covers ``invoices``. What the newer states in ``changes`` add to a line and
    what their predecessors take away is added to the stored numbers, so no line is counted
    again.
    """
    newer = newer_states(invoices, changes, _REPORTED).drop("action").checkpoint()
    older = invoices.select(*_REPORTED).join(newer.select("invoice_id"), "invoice_id", "left_semi")
    taken = outcome_report(older).withColumns({"invoices": -F.col("invoices"), "amount": -F.col("amount")})
    moved = (outcome_report(newer).unionByName(taken)
             .groupBy(*LINE).agg(F.sum("invoices").alias("_n"), F.sum("amount").alias("_sum"))
             .filter("_n <> 0 or _sum <> 0"))
    before = report.select(*[F.col(c).alias(f"_{c}") for c in LINE], "invoices", "amount")
    same = ((F.col("tenant_id") == F.col("_tenant_id")) & (F.col("day") == F.col("_day"))
            & F.col("response_code").eqNullSafe(F.col("_response_code")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    money = lambda c: c.cast("decimal(28,2)")
    return moved.join(before, same, "left").select(
        *LINE, zero("invoices").alias("invoices_before"), (zero("invoices") + F.col("_n")).alias("invoices_after"),
        money(zero("amount")).alias("amount_before"), money(zero("amount") + F.col("_sum")).alias("amount_after"))


def read_outcome_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report; lines that have lost all their invoices are left out."""
    return stored.read_partitioned(spark, path, OUTCOME_REPORT, stored.MONTH).filter("invoices > 0").drop(stored.MONTH)


def refresh_outcome_report(spark: SparkSession, path: str, invoices: DataFrame, changes: DataFrame,
                           out: str) -> DataFrame:
    """Bring the report stored at ``path`` up to date and return the lines that changed.

    Only months with such a line are rewritten. The lines are stored under ``out`` first; a
    stopped run is completed by a call with the same ``out``.
    """
    found, complete = stored.attempt(spark, f"{out}/lines")
    if not complete:
        report_changes(read_outcome_report(spark, path), invoices, changes).write.parquet(found)
    lines = spark.read.parquet(found)
    # lines without invoices stay in the table, as a month can't be replaced by nothing
    new = lines.select(*LINE, F.col("invoices_after").alias("invoices"), F.col("amount_after").alias("amount"),
                       stored.month("day"))
    table = stored.read_partitioned(spark, path, OUTCOME_REPORT, stored.MONTH)
    stored.replace_rows(table, path, new, LINE, stored.MONTH, f"{out}/months")
    return lines


def refresh_outcome_report_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the report on the invoices and restate the lines that the feed affects."""
    t = Tables(spark, root)
    out = out or scratch_path(spark, "outcome_report")
    store_outcome_report(outcome_report(t.invoices), f"{out}/report")
    return refresh_outcome_report(spark, f"{out}/report", t.invoices, t.invoice_changes, f"{out}/run")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_STATES_SQL = """
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY modified_at DESC, stored DESC, change_id DESC) AS rn
  FROM (SELECT *, 0 AS stored FROM invoice_changes
        UNION ALL BY NAME SELECT *, NULL::BIGINT AS change_id, 1 AS stored FROM invoices)) WHERE rn = 1)
"""

APPLY_INVOICE_CHANGES_SQL = f"""
WITH {LATEST_STATES_SQL}
SELECT invoice_id, CASE WHEN invoice_id IN (SELECT invoice_id FROM invoices) THEN 'updated' ELSE 'inserted' END AS action,
       modified_at, tenant_id, company_id, cufe, created_at, amount, active, response_code
FROM latest WHERE stored = 0
"""

REFRESH_OUTCOME_REPORT_SQL = f"""
WITH {LATEST_STATES_SQL},
a AS (SELECT tenant_id, created_at::DATE AS day, response_code, count(*) AS n, sum(coalesce(amount, 0)) AS s
      FROM invoices WHERE active GROUP BY ALL),
b AS (SELECT tenant_id, created_at::DATE AS day, response_code, count(*) AS n, sum(coalesce(amount, 0)) AS s
      FROM latest WHERE active GROUP BY ALL)
SELECT coalesce(a.tenant_id, b.tenant_id) AS tenant_id, coalesce(a.day, b.day) AS day,
       coalesce(a.response_code, b.response_code) AS response_code,
       coalesce(a.n, 0) AS invoices_before, coalesce(b.n, 0) AS invoices_after,
       coalesce(a.s, 0)::DECIMAL(28,2) AS amount_before, coalesce(b.s, 0)::DECIMAL(28,2) AS amount_after
FROM a FULL JOIN b ON a.tenant_id = b.tenant_id AND a.day = b.day AND a.response_code IS NOT DISTINCT FROM b.response_code
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0) OR coalesce(a.s, 0) <> coalesce(b.s, 0)
"""
