"""Partition-parallel calls to remote services: portal GETs and service POSTs.

Remote work is split into three steps: a request table, a response table and a
classification of the responses in Catalyst. Only the middle step runs Python on the
executors, through ``mapInPandas`` (Arrow batches); each task keeps one HTTP session
and a bounded thread pool, so the global concurrency is partitions x threads.

Because a ``mapInPandas`` result is recomputed by every action that uses it, callers
must write the response table before reading it (see :func:`materialize`). A task that
runs again resends its requests, so delivery is at-least-once: :func:`deliver` stores the
answers round by round and skips requests that have one.

A *transport* is a picklable callable. For GET it takes a url and returns
``(status, body)``; for POST it takes ``(url, body)`` and returns ``(status, body)``.
It may raise; the exception text is recorded and the row counts as failed.
"""

from __future__ import annotations

import datetime as _dt
import math
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = ("url string, status int, body string, error string, attempts int, "
               "fetched_at timestamp_ntz")
RESPONSE_SCHEMA = ("response_id bigint, request_id string, request_kind string, "
                   "request_key string, status int, body string, error string, "
                   "received_at timestamp_ntz")


def http_get(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """Default GET transport (standard library only)."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def http_post_json(url: str, body: str, timeout: float = 60.0,
                   headers: dict[str, str] | None = None) -> tuple[int, str]:
    """Default POST transport sending a JSON body."""
    import urllib.error
    import urllib.request
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/json",
                                          **(headers or {})})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class Pace:
    """Keeps the calls of all tasks of a job together within ``per_second``.

    Time is cut into slots of one call each, and the slots are dealt to the tasks in turn. A
    task knows its slots from the clock alone, so tasks need not talk to each other; the
    machines' clocks should agree.
    """

    def __init__(self, per_second: float, tasks: int, number: int):
        self.slot = 1.02 / per_second  # a little longer, as calls start late by some milliseconds
        self.tasks, self.number = tasks, number % tasks
        self.last, self.lock = -1, threading.Lock()

    def wait(self) -> None:
        """Return at the start of the task's next free slot."""
        with self.lock:
            first = max(math.ceil(time.time() / self.slot), self.last + 1)
            self.last = first + (self.number - first) % self.tasks
            due = self.last * self.slot
        while (left := due - time.time()) > 0:
            time.sleep(left)


def paced(transport: Callable, per_second: float | None, tasks: int) -> Callable:
    """``transport`` with its calls kept within this task's share of ``per_second``."""
    if per_second is None:
        return transport
    pace = Pace(per_second, tasks, TaskContext.get().partitionId())

    def call(*args):
        pace.wait()
        return transport(*args)

    return call


def _get_with_retries(transport, url, attempts, delay, retry_statuses):
    last_error, status, body = None, None, None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(url)
            last_error = None
            if status not in retry_statuses:
                return status, body, None, attempt
        except Exception as e:  # the failure is data: it is recorded, not raised
            last_error = f"{type(e).__name__}: {e}"
            status, body = None, None
        if attempt < attempts:
            time.sleep(delay)
    return status, body, last_error, attempts


def fetch_pages(urls: DataFrame, transport: Callable[[str], tuple[int, str]] = http_get,
                partitions: int | None = None, concurrency: int = 8, attempts: int = 3,
                delay: float = 1.0, retry_statuses: tuple[int, ...] = (500, 502, 503, 504),
                per_second: float | None = None) -> DataFrame:
    """GET every distinct url once, retrying failed rows, as a page table.

    With ``per_second`` all tasks together make no more calls than that, retries included.

    Output: ``url, status, body, error, attempts, fetched_at``. A transport error gives
    NULL status and the error text, so the verdict stays NULL and the key pending.
    """
    distinct = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    if per_second is not None:
        partitions = partitions or urls.sparkSession.sparkContext.defaultParallelism
    if partitions:
        distinct = distinct.repartition(partitions, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = paced(transport, per_second, partitions)
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in parts(batches):
                got = list(pool.map(
                    lambda u: _get_with_retries(get, u, attempts, delay,
                                                retry_statuses), pdf["url"]))
                yield pd.DataFrame({
                    "url": pdf["url"],
                    "status": pd.array([g[0] for g in got], dtype="Int32"),
                    "body": [g[1] for g in got],
                    "error": [g[2] for g in got],
                    "attempts": pd.array([g[3] for g in got], dtype="Int32"),
                    "fetched_at": [_now()] * len(got),
                })

    return distinct.mapInPandas(run, PAGE_SCHEMA)


def post_requests(requests: DataFrame, url: str,
                  transport: Callable[[str, str], tuple[int, str]] = http_post_json,
                  partitions: int | None = None, concurrency: int = 4, once: bool = False) -> DataFrame:
    """POST one ``body`` per ``request_id``, as it is, and keep the answer.

    The answers have the columns of the table of service answers and can be used in its
    place; ``request_kind`` and ``request_key`` come from the requests (without a key the
    id is the key). Requests may bring the ``response_id`` of their answer. No automatic
    retry: a resubmission is not harmless, so failures are recorded for the caller to decide.
    With ``once``, a task that Spark runs again sends nothing and gives no answers, as its
    first run may have sent the requests; they must then be read without a shuffle."""
    optional = {"request_kind": F.lit(None).cast("string"), "request_key": F.col("request_id"),
                "response_id": F.lit(None).cast("bigint")}
    reqs = requests.select("request_id", "body", *[
        F.col(c) if c in requests.columns else v.alias(c) for c, v in optional.items()])
    if partitions:
        reqs = reqs.repartition(partitions, "request_id")

    def send(body: str):
        try:
            status, answer = transport(url, body)
            return status, answer, None
        except Exception as e:  # recorded as data
            return None, None, f"{type(e).__name__}: {e}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if once and TaskContext.get().attemptNumber():
            return
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in parts(batches):
                got = list(pool.map(send, pdf["body"]))
                yield pd.DataFrame({
                    "response_id": pdf["response_id"].astype("Int64"),
                    "request_id": pdf["request_id"],
                    "request_kind": pdf["request_kind"],
                    "request_key": pdf["request_key"],
                    "status": pd.array([g[0] for g in got], dtype="Int32"),
                    "body": [g[1] for g in got],
                    "error": [g[2] for g in got],
                    "received_at": [_now()] * len(got),
                })

    return reqs.mapInPandas(run, RESPONSE_SCHEMA).withColumn(
        "response_id", F.coalesce("response_id", F.xxhash64("request_id", "received_at")))


def parts(batches: Iterator[pd.DataFrame], rows: int = 200) -> Iterator[pd.DataFrame]:
    """Smaller pieces of the batches, so that few answers are held at a time."""
    for pdf in batches:
        for start in range(0, len(pdf), rows):
            yield pdf.iloc[start:start + rows].reset_index(drop=True)


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a response table once and read it back, so later actions never resend."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def deliver(requests: DataFrame, url: str, responses_path: str,
            transport: Callable[[str, str], tuple[int, str]] = http_post_json,
            partitions: int | None = None, concurrency: int = 4, round_size: int = 5000
            ) -> DataFrame:
    """Send each request whose ``request_id`` has no stored answer yet, append the answers
    to the response table at ``responses_path`` and return the whole table.

    Requests go out in rounds of about ``round_size``, and each round's answers are stored
    before the next begins. A rerun after a stop sends only what has no stored answer, so
    at most one round is sent twice."""
    from pyspark.errors import AnalysisException
    spark = requests.sparkSession
    try:
        answered = spark.read.schema(RESPONSE_SCHEMA).parquet(responses_path).select(
            "request_id")
    except AnalysisException:
        answered = spark.createDataFrame([], "request_id string")
    todo = requests.join(answered, "request_id", "left_anti").checkpoint()
    rounds = max(1, -(-todo.count() // round_size))
    for number in range(rounds):
        now = todo.filter(F.pmod(F.xxhash64("request_id"), F.lit(rounds)) == number)
        post_requests(now, url, transport, partitions, concurrency).write.mode("append").parquet(
            responses_path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(responses_path)
