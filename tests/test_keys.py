"""Document-key normalisation, decoding and issue-time resolution.

The keys below are made up for the test; positions follow the 64-character layout.
"""

import datetime as dt

from pyspark.sql import functions as F

from facturaflow.functions import keys as K

# 64 characters: '012' + RUC(20) + 7 filler + date(8) + 13 filler + type(2) + env(1) + 10.
GOOD = "012" + "0000000155-1-2020AB".rjust(20, "0") + "X" * 7 + "20250131" + "Y" * 13 + \
    "02" + "1" + "Z" * 10


def test_layout_of_made_up_key():
    assert len(GOOD) == 64


def test_bare_key(spark):
    rows = [(" FE" + GOOD + " ", GOOD), ("Cufe FE" + GOOD, GOOD), ("fe" + GOOD, "fe" + GOOD),
            ("FEFE" + GOOD, "FE" + GOOD), (GOOD, GOOD), ("12FE34", "12FE34"), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "c string")
    got = [r.b for r in df.select(K.bare_key("c").alias("b")).collect()]
    assert got == [r[1] for r in rows]


def test_decode(spark):
    zero = GOOD[:3] + "0" * 20 + GOOD[23:]
    bad_month = GOOD[:30] + "20251301" + GOOD[38:]
    letter_env = GOOD[:53] + "X" + GOOD[54:]
    rows = [GOOD, zero, bad_month, letter_env, "short", None]
    df = spark.createDataFrame([(r,) for r in rows], "c string")
    got = df.select(K.key_ruc("c").alias("ruc"), K.key_date("c").alias("d"),
                    K.key_issuing_type("c").alias("t"),
                    K.key_environment("c").alias("e")).collect()
    assert tuple(got[0]) == ("155-1-2020AB", dt.date(2025, 1, 31), "02", 1)
    assert got[1].ruc is None
    assert got[2].d is None
    assert got[3].e is None
    # Shorter keys decode by the same positions.
    assert (got[4].ruc, got[4].d, got[4].e) == ("rt", None, None)
    assert tuple(got[5]) == (None, None, None, None)


def test_issue_time(spark):
    created = dt.datetime(2025, 2, 1, 8, 0, 0)
    rows = [("2024-04-01T23:59:59.6", GOOD, dt.datetime(2024, 4, 2, 0, 0, 0)),
            ("2024-04-01T10:00:00.4", GOOD, dt.datetime(2024, 4, 1, 10, 0, 0)),
            ("2025-06-02T15:40:00-05:00", GOOD, dt.datetime(2025, 6, 2, 15, 40, 0)),
            (" 2025-01-14 15:34 ", GOOD, dt.datetime(2025, 1, 14, 15, 34, 0)),
            ("sin fecha", GOOD, dt.datetime(2025, 1, 31, 0, 0, 0)),
            ("sin fecha", GOOD[:30] + "20251301" + GOOD[38:], created),
            ("", None, created)]
    df = spark.createDataFrame([(a, b, created) for a, b, _ in rows],
                               "date_issue string, cufe string, created_at timestamp_ntz")
    got = [r.t for r in df.select(K.resolve_issue_time().alias("t")).collect()]
    assert got == [r[2] for r in rows]


def test_lookup_url_and_label(spark):
    df = spark.createDataFrame([("FE" + GOOD, "DB_ACME"), (None, None)], "c string, cat string")
    got = df.select(K.lookup_url(K.bare_key("c")).alias("u"),
                    K.tenant_label("cat").alias("l")).collect()
    assert got[0].u == K.LOOKUP_BASE_URL + "FE" + GOOD and got[0].l == "ACME"
    assert got[1].u is None and got[1].l is None


def test_key_flags(spark):
    df = spark.createDataFrame([(GOOD,), (GOOD + "9",)], "c string")
    flags = K.key_flags("c")
    got = df.select(*[v.alias(k) for k, v in flags.items()]).collect()
    assert tuple(got[0]) == (False, False, False, False)
    assert got[1].bad_length is True


def test_results_do_not_depend_on_the_session_zone(spark):
    from facturaflow.operators import relational as R
    # 02:30 on 2025-03-09 does not exist in New York; the wall clock must survive anyway.
    df = spark.createDataFrame([("2025-03-09T02:30:00.7", None, dt.datetime(2025, 3, 9, 2, 30)),
                                ("2025-06-30T23:59:59.5-05:00", None, dt.datetime(2025, 6, 30))],
                               "date_issue string, cufe string, created_at timestamp_ntz")

    def run():
        times = [r.t for r in df.select(K.resolve_issue_time().alias("t")).collect()]
        month = R.filter_month(df, 2025, 3).count()
        return times, month

    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == ([dt.datetime(2025, 3, 9, 2, 30, 1), dt.datetime(2025, 7, 1)], 1)


def test_queue_age_does_not_depend_on_the_session_zone(spark):
    from facturaflow.plans import report
    # Made-up queued invoices straddling the 2026-03-08 clock change in New York.
    inv = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 7, 12, 0), True, "0260", 1.0),
         (1, dt.datetime(2026, 3, 7, 23, 30), True, "0260", 2.0)],
        "tenant_id int, created_at timestamp_ntz, active boolean, response_code string, "
        "amount double").withColumn("amount", F.col("amount").cast("decimal(18,2)"))

    def bands():
        return sorted((r.band, r.invoices) for r in
                      report.queue_aging(inv, "2026-03-09 12:00:00").collect())

    before = bands()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = bands()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == [("0-1", 1), ("2-7", 1)]
