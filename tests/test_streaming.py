"""Streamed runs end with the batch result, also across restarts."""

import os

import pytest
from pyspark.sql import functions as F

import compare as C
from facturaflow.plans.reconcile import reconcile_worklist
from facturaflow.plans.repair import backfill_key_fields
from facturaflow.sources.tables import Tables, read_table, stream_table
from facturaflow.streaming import jobs


def split_table(spark, src_root, name, dst_root, parts):
    df = Tables(spark, src_root).__getattr__(name)
    df.repartition(parts).write.parquet(os.path.join(dst_root, f"{name}.parquet"))


def rows(df):
    return C.spark_rows(df)[1]


def test_drain_worklist_equals_batch_after_restart(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, src)
    arriving = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = t.worklist.filter(F.hash("cufe", "listed_at") % 2 == 0)
    second = t.worklist.exceptAll(first)
    first.repartition(2).write.parquet(os.path.join(arriving, "worklist.parquet"))
    jobs.drain_worklist(spark, stream_table(spark, arriving, "worklist", 1), t.invoices,
                        t.portal_pages, out, ckpt)
    second.repartition(2).write.mode("append").parquet(os.path.join(arriving, "worklist.parquet"))
    got = jobs.drain_worklist(spark, stream_table(spark, arriving, "worklist", 1), t.invoices,
                              t.portal_pages, out, ckpt)
    assert rows(got) == rows(reconcile_worklist(t.worklist, t.invoices, t.portal_pages))


def test_backfill_stream_equals_batch_and_restart_adds_nothing(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    split_table(spark, src, "invoices", str(tmp_path), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = stream_table(spark, str(tmp_path), "invoices", 1)
    jobs.backfill(stream, out, ckpt)
    again = jobs.backfill(stream_table(spark, str(tmp_path), "invoices", 1), out, ckpt)
    assert rows(again) == rows(backfill_key_fields(Tables(spark, src).invoices))


def test_backfill_twice_changes_nothing(spark, data_dir):
    from facturaflow.plans.repair import apply_backfill
    inv = Tables(spark, os.path.join(data_dir, "odd")).invoices
    once = apply_backfill(inv, backfill_key_fields(inv))
    twice = apply_backfill(once, backfill_key_fields(once))
    assert rows(once) == rows(twice)
    assert once.count() == inv.count()


def test_latest_per_key_streams(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    split_table(spark, src, "service_responses", str(tmp_path), 3)
    got = jobs.dedupe_responses(spark, stream_table(spark, str(tmp_path), "service_responses",
                                                    1), str(tmp_path / "o"), str(tmp_path / "c"))
    want = C.duck_rows(C.duck(src), """
        SELECT request_kind, request_key, response_id, status, body FROM (
          SELECT *, row_number() OVER (PARTITION BY request_kind, request_key
                                       ORDER BY received_at DESC, response_id DESC) rn
          FROM service_responses) WHERE rn = 1""", got.columns)
    assert rows(got) == want


def test_daily_outcomes_stream(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    split_table(spark, src, "invoices", str(tmp_path), 4)
    got = jobs.daily_outcomes(spark, stream_table(spark, str(tmp_path), "invoices", 1),
                              str(tmp_path / "o"), str(tmp_path / "c"))
    want = C.duck_rows(C.duck(src), """
        SELECT tenant_id, CAST(created_at AS DATE) AS day, response_code, count(*) AS invoices,
               count(*) FILTER (WHERE active) AS active_invoices
        FROM invoices GROUP BY ALL""", got.columns)
    assert rows(got) == want


def test_portal_verdict_and_outcome_streams(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    split_table(spark, src, "portal_pages", str(tmp_path), 3)
    split_table(spark, src, "service_responses", str(tmp_path), 3)
    verdicts = jobs.portal_verdicts(spark, stream_table(spark, str(tmp_path), "portal_pages", 1),
                                    str(tmp_path / "v"), str(tmp_path / "vc"))
    want = C.duck_rows(C.duck(src), """
        WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY
                     fetched_at DESC, (status = 200) DESC, body DESC NULLS LAST) rn
                   FROM portal_pages) WHERE rn = 1)
        SELECT CAST(fetched_at AS DATE) AS day,
               CASE WHEN status <> 200 THEN 'failed'
                    WHEN coalesce(strpos(body, 'FACTURA') > 0 OR strpos(body, 'NOTA') > 0, false)
                     AND NOT coalesce(strpos(body, 'CUFE, digestValue o Ambiente inexistente.')
                                      > 0, false) THEN 'registered'
                    ELSE 'unregistered' END AS verdict, count(*) AS urls
        FROM l GROUP BY ALL""", verdicts.columns)
    assert rows(verdicts) == want
    from facturaflow.plans.submit import outcome_sql
    outcomes = jobs.submission_outcomes(
        spark, stream_table(spark, str(tmp_path), "service_responses", 1),
        str(tmp_path / "s"), str(tmp_path / "sc"))
    want = C.duck_rows(C.duck(src), f"""
        WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                     ORDER BY received_at DESC, response_id DESC) rn
                   FROM service_responses WHERE request_kind = 'submission') WHERE rn = 1)
        SELECT {outcome_sql('body')} AS outcome, count(*) AS requests FROM l GROUP BY 1""",
                       outcomes.columns)
    assert rows(outcomes) == want


def test_replayed_batch_replaces_itself(spark, tmp_path):
    out = str(tmp_path / "o")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    jobs.write_batch(df, out, 0)
    jobs.write_batch(df, out, 1)
    jobs.write_batch(df.unionByName(df), out, 1)
    got = sorted(tuple(r) for r in jobs.read_batches(spark, out, "k string, v int").collect())
    assert got == [("a", 1, 0), ("a", 1, 1), ("a", 1, 1)]
    assert jobs.read_batches(spark, str(tmp_path / "none"), "k string").count() == 0


def test_keys_without_an_answer_are_tried_again_by_the_next_run(spark, tmp_path):
    keys = [("K1",), ("K2",)]
    (tmp_path / "in").mkdir()
    spark.createDataFrame(keys, "cufe string").coalesce(1).write.parquet(str(tmp_path / "in" / "a"))
    stream = lambda: spark.readStream.schema("cufe string").parquet(str(tmp_path / "in" / "*"))
    url = "https://portal.example.invalid/consultas/FacturasPorCUFE?chFE=FE"

    def run(second_status):
        pages = spark.createDataFrame(
            [(url + "K1", 200, "FECHA AUTORIZACIÓN"), (url + "K2", second_status, "FECHA AUTORIZACIÓN")],
            "url string, status int, body string").selectExpr("*", "timestamp_ntz '2026-01-01 00:00:00' as fetched_at")
        return sorted(r.cufe for r in jobs.verify_arriving_keys(
            spark, stream(), pages, str(tmp_path / "out"), str(tmp_path / "check")).collect())

    assert run(500) == ["K1"]
    assert run(200) == ["K1", "K2"]
    assert run(200) == ["K1", "K2"]


def test_late_page_withdraws_the_flag(spark, tmp_path):
    """Made-up invoices and pages that arrive over three runs with one checkpoint."""
    def add(name, n, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / str(n)))

    invoice = "invoice_id string, tenant_id int, cufe string, qr_url string, active boolean, created string"
    page = "url string, status int, body string, fetched string"
    add("i", 1, [("A", 1, "KA", "http://a", True, "2026-01-01"), ("B", 1, "KB", None, True, "2026-03-01")], invoice)
    add("p", 1, [("http://x", 500, None, "2026-02-15")], page)

    def run():
        def stream(name, schema, time, column):
            rows = spark.readStream.schema(schema).parquet(str(tmp_path / name / "*"))
            return rows.withColumn(column, F.col(time).cast("timestamp_ntz"))
        return sorted(r.invoice_id for r in jobs.unconfirmed_invoices(
            spark, stream("i", invoice, "created", "created_at"), stream("p", page, "fetched", "fetched_at"),
            str(tmp_path / "out"), str(tmp_path / "check")).collect())

    assert run() == ["A"]
    add("p", 2, [("http://a", 200, "FACTURA", "2026-01-05")], page)
    assert run() == []
    add("p", 3, [("http://x", 200, "", "2026-05-01")], page)
    assert run() == ["B"]
    assert run() == ["B"]


@pytest.mark.parametrize("query, table", [
    (jobs.stream_daily_outcomes_query, "invoices"), (jobs.stream_portal_verdicts_query, "portal_pages"),
    (jobs.stream_submission_outcomes_query, "service_responses"), (jobs.stream_dedupe_responses_query, "service_responses")])
def test_small_files_share_a_batch(spark, data_dir, tmp_path, monkeypatch, query, table):
    root = os.path.join(data_dir, "sf0.001")
    read_table(spark, root, table).repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    batches, write = [], jobs.write_batch
    monkeypatch.setattr(jobs, "write_batch", lambda df, out, n: (batches.append(n), write(df, out, n)))
    assert sorted(map(str, query(spark, str(tmp_path)).collect())) == sorted(map(str, query(spark, root).collect()))
    assert batches == [0, 0]
