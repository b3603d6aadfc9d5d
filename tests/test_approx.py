"""Approximate queries against exact answers computed by DuckDB."""

import math
import os

import pytest

import compare as C
from facturaflow.plans import report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_within_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.tenant_id, r.month): r.distinct_keys
           for r in report.approx_distinct_keys_query(spark, root).collect()}
    exact = {(t, m): n for t, m, n in C.duck(root).execute(
        report.APPROX_DISTINCT_KEYS_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_distinct_keys_large_group_is_close(spark):
    from pyspark.sql import functions as F
    df = spark.range(200_000).select(
        F.lit(1).alias("tenant_id"), F.lit("2026-01-05 00:00:00").cast("timestamp_ntz")
        .alias("created_at"), (F.col("id") % 150_000).cast("string").alias("cufe"))
    n = report.approx_distinct_keys(df).collect()[0].distinct_keys
    assert abs(n - 150_000) <= 0.05 * 150_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantile_ranks(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.company_id: r for r in report.approx_amount_quantiles_query(spark, root).collect()}
    rows = C.duck(root).execute("""SELECT company_id, list(amount ORDER BY amount)
                                   FROM invoices WHERE active AND amount IS NOT NULL
                                   GROUP BY company_id""").fetchall()
    assert set(got) == {c for c, _ in rows}
    for company, amounts in rows:
        n = len(amounts)
        r = got[company]
        assert r.amounts == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            lo = sum(1 for a in amounts if a < value) + 1
            hi = sum(1 for a in amounts if a <= value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (company, q)
