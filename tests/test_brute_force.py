"""Queries and operators checked against plain-Python versions of their rules: over
whole tables, on generated key text, and on small hand-built rows."""

import datetime as dt
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from facturaflow.functions import keys as K
from facturaflow.operators import relational as R
from facturaflow.plans import repair
from facturaflow.sources.tables import Tables


def key_date(cufe):
    if cufe is None:
        return None
    raw = cufe[30:38]
    if not re.fullmatch(r"[0-9]{8}", raw):
        return None
    try:
        return dt.datetime.strptime(raw, "%Y%m%d").date()
    except ValueError:
        return None


def issue_time(date_issue, cufe, created_at):
    if date_issue is not None:
        try:
            parsed = dt.datetime.fromisoformat(date_issue.strip(" "))
        except ValueError:
            parsed = None
        if parsed is not None:
            parsed = parsed.replace(tzinfo=None)
            if parsed.microsecond >= 500_000:
                parsed += dt.timedelta(seconds=1)
            return parsed.replace(microsecond=0)
    d = key_date(cufe)
    if d is not None:
        return dt.datetime(d.year, d.month, d.day)
    return created_at


def ruc(cufe):
    if cufe is None:
        return None
    return cufe[3:23].lstrip("0") or None


def environment(cufe):
    if cufe is None:
        return None
    c = cufe[53:54]
    return int(c) if re.fullmatch(r"[0-9]", c) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_issue_time_over_whole_table(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    inv = Tables(spark, root).invoices.select("invoice_id", "date_issue", "cufe", "created_at")
    want = {r.invoice_id: issue_time(r.date_issue, r.cufe, r.created_at) for r in inv.collect()}
    got = {r.invoice_id: r.issued_at
           for r in repair.resolve_issue_time_query(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_over_whole_table(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    inv = Tables(spark, root).invoices.collect()
    want = {}
    for r in inv:
        incomplete = r.date_issue is not None and (
            r.issued_at is None or r.issuer_ruc is None or r.environment is None)
        if incomplete:
            want[r.invoice_id] = (issue_time(r.date_issue, r.cufe, r.created_at), ruc(r.cufe),
                                  environment(r.cufe),
                                  None if r.cufe is None else r.cufe[51:53])
    got = {r.invoice_id: (r.issued_at, r.issuer_ruc, r.environment, r.issuing_type)
           for r in repair.backfill_key_fields_query(spark, root).collect()}
    assert got == want


def bare(key):
    if key is None:
        return None
    s = re.sub(r"\s+", "", key)
    s = re.sub(r"^Cufe", "", s)
    return re.sub(r"^FE", "", s)


TEXT = st.one_of(st.none(), st.text(alphabet=" \tFEfeCuf0129-X", max_size=30))


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_bare_key_matches_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.b for r in df.select(K.bare_key("k").alias("b")).collect()]
    assert got == [bare(k) for k in keys]


DIGITS = st.text(alphabet="0123456789-X", min_size=0, max_size=70)


@settings(max_examples=1, deadline=None)
@given(st.lists(DIGITS, min_size=50, max_size=200))
def test_key_decoding_matches_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(K.key_ruc("k").alias("r"), K.key_date("k").alias("d"),
                    K.key_environment("k").alias("e")).collect()
    assert [(r.r, r.d, r.e) for r in got] == [(ruc(k), key_date(k), environment(k))
                                              for k in keys]


def test_first_valid_picks_lowest_valid_row_per_group(spark):
    rows = [(1, 5, True), (1, 3, False), (1, 4, None), (1, 7, True),
            (2, 9, False), (None, 2, True), (None, 1, True), (3, 6, True), (3, 6, True)]
    df = spark.createDataFrame(rows, "g int, k int, ok boolean")
    got = sorted((tuple(r) for r in R.first_valid(df, "g", F.col("ok"), ["k"]).collect()),
                 key=lambda t: (t[0] is not None, t[0] or 0))
    want = {}
    for g, k, ok in rows:
        if ok and (g not in want or k < want[g][1]):
            want[g] = (g, k, ok)
    assert got == sorted(want.values(), key=lambda t: (t[0] is not None, t[0] or 0))
    assert 2 not in {r[0] for r in got}


def test_size_check_holds_exactly_at_the_bound(spark):
    df = spark.range(10).repartition(3)
    assert R.is_small(df, 10) and not R.is_small(df, 9)
    assert R.is_small(df.limit(0), 0)
    hinted = R.broadcast_if_small(df.withColumnRenamed("id", "k"), 10)
    joined = spark.range(20).join(hinted, F.col("id") == F.col("k"), "left_semi")
    assert sorted(r.id for r in joined.collect()) == list(range(10))
