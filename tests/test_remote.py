"""Remote calls run through mapInPandas with an injected transport.

The hosts and answers are made up for the test; no network is used.
"""

import pytest

from facturaflow.operators.remote import fetch_pages, post_requests


def make_get():
    # Built inside a function so Spark ships it to its Python workers by value.
    def fake_get(url):
        if "boom" in url:
            raise ConnectionError("refused")
        if "busy" in url:
            return 503, "try later"
        return 200, "FACTURA " + url
    return fake_get


def make_post():
    def fake_post(url, body):
        return 200, '{"echo": %s}' % body
    return fake_post


def test_fetch_pages_records_failures_and_retries(spark):
    urls = spark.createDataFrame([("http://x.invalid/ok",), ("http://x.invalid/ok",),
                                  ("http://x.invalid/busy",), ("http://x.invalid/boom",),
                                  (None,)], "url string")
    got = {r.url: r for r in fetch_pages(urls, make_get(), partitions=2, attempts=3,
                                         delay=0.0).collect()}
    assert set(got) == {"http://x.invalid/ok", "http://x.invalid/busy", "http://x.invalid/boom"}
    assert (got["http://x.invalid/ok"].status, got["http://x.invalid/ok"].attempts) == (200, 1)
    assert (got["http://x.invalid/busy"].status, got["http://x.invalid/busy"].attempts) == (503, 3)
    boom = got["http://x.invalid/boom"]
    assert boom.status is None and "refused" in boom.error and boom.attempts == 3


def test_post_requests_keeps_every_answer(spark):
    reqs = spark.createDataFrame([("r1", '{"a":1}'), ("r2", '{"b":2}')],
                                 "request_id string, body string")
    got = {r.request_id: (r.status, r.body) for r in
           post_requests(reqs, "http://svc.invalid", make_post()).collect()}
    assert got == {"r1": (200, '{"echo": {"a":1}}'), "r2": (200, '{"echo": {"b":2}}')}


def test_deliver_sends_each_request_once(spark, tmp_path):
    from facturaflow.operators.remote import deliver
    path = str(tmp_path / "answers")
    reqs = spark.createDataFrame([("r1", "{}"), ("r2", "{}")], "request_id string, body string")
    first = deliver(reqs, "http://svc.invalid", path, make_post())
    more = reqs.unionByName(spark.createDataFrame([("r3", "{}")], reqs.schema))
    second = deliver(more, "http://svc.invalid", path, make_post())
    assert first.count() == 2
    assert sorted(r.request_id for r in second.collect()) == ["r1", "r2", "r3"]


def test_notes_go_from_request_to_new_state(spark, tmp_path):
    """Stored answers can be classified like recorded ones, and a stop costs no request twice."""
    from facturaflow.operators.remote import deliver
    from facturaflow.plans import submit
    notes = spark.createDataFrame([(i, f"K{i}", "{}", "NO", None) for i in range(6)],
                                  "note_id long, cufe string, payload string, state string, response string")
    requests = notes.selectExpr("concat('run/', cufe) request_id", "payload body",
                                "'submission' request_kind", "cufe request_key")
    log = tmp_path / "sent"
    log.mkdir()

    def post(allowed):
        def send(url, body):
            import os
            import uuid
            if len(os.listdir(log)) >= allowed:
                os._exit(1)  # the worker dies in the middle of the run
            (log / uuid.uuid4().hex).touch()
            return 200, '{"Data":[{"gResProc":{"dCodRes":"0920"},"xProtFe":[]}]}'
        return send

    path, options = str(tmp_path / "answers"), {"round_size": 1, "partitions": 1, "concurrency": 1}
    try:
        deliver(requests, "http://svc.invalid", path, post(3), **options)
    except Exception:
        pass
    answers = deliver(requests, "http://svc.invalid", path, post(100), **options)
    assert answers.count() == 6
    assert len(list(log.iterdir())) <= 8
    changes = submit.submit_credit_notes(notes, answers)
    assert {r.state for r in submit.apply_note_changes(notes, changes).collect()} == {"SI"}


@pytest.mark.parametrize("tasks", [1, 4])
def test_all_tasks_together_keep_to_the_rate(spark, tasks):
    def get(url):
        import time
        return 200, repr(time.time())

    urls = spark.range(45).selectExpr("concat('http://x.invalid/', id) as url")
    pages = fetch_pages(urls, get, partitions=tasks, per_second=15).collect()
    times = sorted(float(p.body) for p in pages)
    assert len(times) == 45 and all(b - a >= 1 for a, b in zip(times, times[15:]))
