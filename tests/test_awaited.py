"""Keys and pages that meet in the stream's state. Keys and pages are made up for the test."""

import datetime as dt
import time

import pytest
from pyspark.sql import Row

from facturaflow import schemas
from facturaflow.functions import keys as K
from facturaflow.streaming import awaited


@pytest.fixture
def feed(spark, tmp_path):
    for name in ("keys", "pages"):
        (tmp_path / name).mkdir()

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    return put


def test_failed_keys_are_asked_for_again_by_their_timer(spark, tmp_path, feed):
    page = lambda key, status, body: (f"{K.LOOKUP_BASE_URL}FE{key}", status, body, dt.datetime(2026, 1, 1))
    events = f"{tmp_path}/events"

    def run(until, seconds=60):
        keys = spark.readStream.schema("cufe string").parquet(f"{tmp_path}/keys")
        pages = spark.readStream.schema(schemas.PORTAL_PAGES).parquet(f"{tmp_path}/pages")
        out = awaited.await_verdicts(keys, pages, retry_after=1.0, tries=3)
        query = (out.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint")
                 .trigger(processingTime="200 milliseconds").start(events))
        try:
            end = time.time() + seconds
            while time.time() < end and not query.exception():
                got = sorted((r.cufe, r.step, r.tries) for r in spark.read.schema(awaited.EVENTS).parquet(events).collect()) \
                    if (tmp_path / "events/_spark_metadata/0").exists() else []
                if until(got):
                    return got
                time.sleep(0.3)
            raise AssertionError(query.exception() or got)
        finally:
            query.stop()

    feed("keys", [("FEA",), ("Cufe A",), ("B",), ("C",), (None,)], "cufe string")
    feed("pages", [page("A", 200, "FACTURA"), page("B", 503, "FACTURA"), page("X", 200, "NOTA")], schemas.PORTAL_PAGES)
    got = run(lambda rows: ("C", "given_up", 3) in rows and ("B", "given_up", 3) in rows)
    assert got == [("A", "found", 0), *[(k, s, n) for k in "BC" for s, n in (("ask", 1), ("ask", 2), ("ask", 3), ("given_up", 3))]]
    # after a restart, what was answered stays so, and a late page answers the rest
    feed("keys", [("A",), ("X",)], "cufe string")
    feed("pages", [page("A", 200, "nothing"), page("B", 200, "nothing")], schemas.PORTAL_PAGES)
    again = run(lambda rows: len(rows) >= len(got) + 2)
    assert sorted(set(again) - set(got)) == [("B", "not_found", 3), ("X", "found", 0)] and len(again) == len(got) + 2


def test_keys_of_one_part_share_calls_for_state():
    calls = []

    class Store:
        value = None
        getValueState = lambda self, name, schema: self
        registerTimer = lambda self, at: calls.append(at)

        def get(self):
            calls.append("get")
            return self.value

        def update(self, value):
            calls.append("update")
            self.value = value

    class Clock:
        getCurrentProcessingTimeInMs = lambda self: self.now

    keys, clock = awaited.AwaitedKeys(retry_after=1.0, tries=2), Clock()
    keys.init(Store())
    steps = lambda rows: sorted((r.cufe, r.step, r.tries) for r in rows)
    row = lambda key, seen=None, shown=None: Row(cufe=key, seen=seen, registered=shown)
    clock.now = 1000
    assert steps(keys.handleInputRows((0,), [row("a"), row("b"), row("c"), row("b", 1.0, True)], clock)) == \
        [("a", "ask", 1), ("b", "found", 0), ("c", "ask", 1)]
    assert calls == ["get", 2000, "update"]
    clock.now = 1500
    assert steps(keys.handleInputRows((0,), [row("a"), row("d")], clock)) == [("d", "ask", 1)]
    clock.now = 2100  # d is not due yet
    assert steps(keys.handleExpiredTimer((0,), clock, None)) == [("a", "ask", 2), ("c", "ask", 2)]
    assert [c for c in calls if isinstance(c, int)] == [2000, 2500]
