"""No document goes out twice, whatever stopped the run before.

Requests, answers and pages are made up for the test; no network is used.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from facturaflow import schemas
from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K
from facturaflow.plans import sends

NOON = dt.datetime(2026, 1, 1, 12)


def make_post(folder, broken=()):
    def post(url, body):
        import uuid
        if body in broken:
            raise SystemExit("the executor is gone")  # takes the worker down, as a lost machine does
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(body)
        return 200, json.dumps({"Data": [{"gResProc": {"dCodRes": "0920"}}]})
    return post


@pytest.fixture
def place(spark, tmp_path):
    (tmp_path / "sent").mkdir()
    spark.createDataFrame([], schemas.SEND_LOG).write.parquet(f"{tmp_path}/log")
    spark.createDataFrame([], schemas.SERVICE_RESPONSES).write.parquet(f"{tmp_path}/answers")
    return tmp_path


def sent(place):
    return sorted(f.read_text() for f in (place / "sent").iterdir())


def tables(spark, place):
    return (spark.read.schema(schemas.SEND_LOG).parquet(f"{place}/log"),
            spark.read.schema(schemas.SERVICE_RESPONSES).parquet(f"{place}/answers"))


def test_a_run_that_dies_leaves_its_sends_in_doubt(spark, place):
    requests = spark.createDataFrame([(i, "submission", f"K{i}", f"body {i}") for i in range(12)],
                                     "request_id long, request_kind string, request_key string, body string")
    args = dict(url="http://svc.invalid", log_path=f"{place}/log", responses_path=f"{place}/answers", partitions=3)
    with pytest.raises(Exception):
        sends.send_logged(requests, transport=make_post(place / "sent", ["body 7"]), **args)
    log, answers = tables(spark, place)
    assert log.count() == 12 and "body 7" not in sent(place)
    doubt = sends.resolve_interrupted_sends(log, answers, spark.createDataFrame([], schemas.PORTAL_PAGES))
    assert {r.decision for r in doubt.collect()} == {sends.IN_DOUBT}
    assert sends.new_requests(requests, log).count() == 0
    # the portal has seen one since, and doesn't know another
    later = dt.datetime(2099, 1, 1)
    pages = spark.createDataFrame([(K.LOOKUP_BASE_URL + "FEK1", 200, "FACTURA", later),
                                   (K.LOOKUP_BASE_URL + "FEK7", 200, docs.NOT_FOUND_SENTENCE, later)], schemas.PORTAL_PAGES)
    invoices = spark.createDataFrame([("b", "K7", "late"), ("a", "K7", "body seven"), ("c", "K1", "no")],
                                     "invoice_id string, cufe string, payload string")
    before = sent(place)
    for _ in range(2):
        found = sends.finish_interrupted_run(spark, f"{place}/log", f"{place}/answers", pages, invoices, "http://svc.invalid",
                                             f"{place}/run", transport=make_post(place / "sent"), partitions=2)
        decisions = {r.request_key: r.decision for r in found.collect()}
        assert decisions.pop("K1") == sends.ARRIVED and decisions.pop("K7") == sends.SEND_AGAIN
        assert set(decisions.values()) <= {sends.IN_DOUBT}
        assert sent(place) == sorted(before + ["body seven"])
    log, answers = tables(spark, place)
    assert log.join(answers, ["response_id", "request_key"]).count() == answers.count()
    assert "K7" not in {r.request_key for r in sends.unanswered_requests(log, answers).collect()}


def test_decisions(spark):
    code = lambda c: json.dumps({"Data": [{"gResProc": {"dCodRes": c}}]})
    send = lambda i, kind, key, answer, hour=0: (100 + i, i % 20, kind, key, NOON + dt.timedelta(hours=hour), answer)
    log = spark.createDataFrame([
        send(1, "submission", "A", None), send(21, "submission", "A", 1, 2), send(2, "submission", "B", 2),
        send(3, "submission", "C", None), send(4, "receipt", "D", None), send(5, "submission", "E", None),
        send(6, "submission", "F", None), send(26, "submission", "F", None, 5), send(7, "submission", "G", 77)], schemas.SEND_LOG)
    answers = spark.createDataFrame([
        (1, "submission", "A", 200, "x", NOON), (2, "submission", "B", 503, "x", NOON), (3, "submission", "C", 500, code("0260"), NOON),
        (4, "receipt", "E", 200, code("0920"), NOON)], schemas.SERVICE_RESPONSES)
    page = lambda key, body, hour, status=200: (K.LOOKUP_BASE_URL + "FE" + key, status, body, NOON + dt.timedelta(hours=hour))
    pages = spark.createDataFrame([
        page("B", "FACTURA", 1), page("B", "factura", 2), page("B", None, 3), page("B", "NOTA", 4, 500), page("E", "NOTA", 0),
        page("F", "NOTA", 4), page("F", "FACTURA", 6), page("F", "FACTURA " + docs.NOT_FOUND_SENTENCE, 6)], schemas.PORTAL_PAGES)
    got = {r.request_key: (r.decision, r.sends) for r in sends.resolve_interrupted_sends(log, answers, pages).collect()}
    assert got == {"B": (sends.SEND_AGAIN, 1), "C": (sends.ARRIVED, 1), "D": (sends.IN_DOUBT, 1), "E": (sends.IN_DOUBT, 1),
                   "F": (sends.SEND_AGAIN, 2), "G": (sends.IN_DOUBT, 1)}


def test_rejected_documents_are_sent_once_a_run(spark, place):
    code = {"company_id": "CO", "active": True, "response_code": "0141", "created_at": dt.datetime(2025, 6, 3)}
    full = spark.createDataFrame([], schemas.INVOICES).schema
    rows = [code | {"invoice_id": i, "cufe": k, "payload": f"payload {i}"} for i, k in (("a", "K1"), ("b", "K1"), ("c", "K2"))]
    rows.append(rows[0] | {"invoice_id": "d", "cufe": "K3", "company_id": "other"})
    invoices = spark.createDataFrame([[r.get(f.name) for f in full] for r in rows], full)
    companies = spark.createDataFrame([("CO", 1, "0001")], "company_id string, tenant_id int, company_code string")
    where = ("http://svc.invalid", f"{place}/log", f"{place}/answers")
    options = dict(transport=make_post(place / "sent"), partitions=2)
    for run in ("monday", "monday", "tuesday"):
        got = sends.resubmit_month(invoices, "CO", 2025, 6, *where, run, **options).collect()
        assert {(r.invoice_id, r.outcome) for r in got} == {("a", "processed"), ("c", "processed")}
    assert sent(place) == sorted(["payload a", "payload c"] * 2)
    processed = invoices.withColumn("response_code", F.lit("0920"))
    got = sends.request_missing_receipts(processed, companies, *where, "monday", **options).collect()
    assert {(r.invoice_id, r.acknowledged) for r in got} == {("a", True), ("b", True), ("c", True)}
    assert len(sent(place)) == 6
