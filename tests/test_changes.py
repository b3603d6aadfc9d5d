"""The invoice table and its report take what is new in the change feed, and nothing else."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facturaflow import schemas
from facturaflow.plans import changes as job

DAY = dt.datetime(2026, 1, 1)


def invoice(spark, rows, extra=""):
    """Invoices or changes of (id, modified, created, amount, active, code); other columns are null."""
    short = spark.createDataFrame(rows, f"{extra}invoice_id string, modified_at timestamp_ntz, created_at timestamp_ntz, "
                                        "amount decimal(18,2), active boolean, response_code string")
    full = spark.createDataFrame([], schemas.INVOICES).schema
    return short.select(*(["change_id"] if extra else []), *[
        F.lit(1).alias(f.name) if f.name == "tenant_id" else F.col(f.name) if f.name in short.columns
        else F.lit(None).cast(f.dataType).alias(f.name) for f in full])


def made_up(spark, seed=1):
    rng = random.Random(seed)
    row = lambda i, late: (f"I{i}", DAY + dt.timedelta(hours=rng.randrange(50) + late), DAY + dt.timedelta(days=rng.randrange(400)),
                           rng.choice([None, Decimal(-1), Decimal(2), Decimal(3)]), rng.random() < 0.8, rng.choice([None, "a", "b"]))
    rows = [row(i, 0) for i in range(60)]
    feed = [(n, *row(rng.choice([3, 4, 5, 70, 71]), rng.choice([0, 99]))) for n in range(30)]
    return rows, feed + feed[:9]


def latest(rows, feed):
    state = {r[0]: (r[1], 1, 0, r) for r in rows}
    for n, *r in feed:
        state[r[0]] = max(state.get(r[0], (dt.datetime.min,)), (r[1], 0, n, tuple(r)), key=lambda s: s[:3])
    return {i: s[3] for i, s in state.items()}


def test_refreshed_report_equals_a_full_count(spark, tmp_path):
    rows, feed = made_up(spark, 3)
    report, invoices = f"{tmp_path}/report", invoice(spark, rows)
    job.store_outcome_report(job.outcome_report(invoices), report)
    lines = job.refresh_outcome_report(spark, report, invoices, invoice(spark, feed, "change_id long, "), f"{tmp_path}/run")
    full = lambda df: sorted(df.select(*job.LINE, "invoices", "amount").collect(), key=str)
    now = invoice(spark, list(latest(rows, feed).values()))
    assert full(job.read_outcome_report(spark, report)) == full(job.outcome_report(now))
    assert 0 < lines.count() < job.outcome_report(now).count()
    assert lines.filter("invoices_before = invoices_after and amount_before = amount_after").count() == 0
    assert job.report_changes(job.read_outcome_report(spark, report), now, invoice(spark, feed, "change_id long, ")).count() == 0
