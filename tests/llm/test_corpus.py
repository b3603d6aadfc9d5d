"""Classifier, mixing, packing, archives, vector search, URL lists and the pipeline."""

import datetime as dt
import gzip
import hashlib
import os
import random
import sys
import zlib

import numpy as np
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
import rows as R
from facturaflow.llm import mixing, nearest, packing, quality, url_lists, warc
from facturaflow.session import scratch_path


def test_classifier_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    scores = quality.score_quality_query(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    right = scores.filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right[0] > 0.97 and right[1] > 500


def test_classifier_on_odd_documents(spark):
    docs = R.documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(docs, none)
    assert [r.score for r in scored.collect()] == [0.5] * docs.count()
    some = spark.createDataFrame([(0, 1), (3, 0), (6, 1), (None, 1), (9, None), (12, 7)], "doc_id long, quality int")
    rows = quality.score_quality(docs, some).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_scores_do_not_depend_on_the_batch():
    w = quality.new_weights()
    texts = [b"", b"abc", b"some text " * 50, os.urandom(0), b"z" * 133, b"q" * 5000]
    together = quality.score_bytes(w, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    alone = [quality.score_bytes(w, np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    np.testing.assert_allclose(together, alone, rtol=1e-4)


def test_mix_reaches_target_weights(spark):
    docs = spark.range(30000).selectExpr(
        "id as doc_id", "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' end as source",
        "repeat('x', int(id % 50) + 20) as text", "id as steps")
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 2, None: 1})
    assert mixed.columns == [*docs.columns, *mixing.COPY]
    share = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = sum(share.values())
    assert abs(total / docs.agg(F.sum(F.length("text"))).first()[0] - 1) < 0.03
    assert abs(share["b"] / total - 0.5) < 0.02 and abs(share[None] / total - 0.25) < 0.02
    # the number of copies follows the Poisson distribution
    rare = mixed.filter("source = 'a'").groupBy("doc_id").count().groupBy("count").count().collect()
    mean = mixed.filter("source = 'a'").first().repetition
    n = {r["count"]: r[1] for r in rare}
    assert abs(n[1] / 21000 - mean * np.exp(-mean)) < 0.015
    again = mixing.mix_sources(docs.repartition(7), {"a": 1, "b": 2, None: 1})
    assert sorted(r.shuffle_key for r in again.collect()) == sorted(r.shuffle_key for r in mixed.collect())


def test_mix_odd_documents(spark):
    docs = R.documents(spark)
    assert set(mixing.mix_sources(docs).columns) >= set(docs.columns)
    assert mixing.mix_sources(docs).count() > 0
    assert mixing.mix_sources(docs.filter("doc_id < 0")).count() == 0


def test_poisson_steps_of_large_means(spark):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(900.0)).alias("s")).first().s
    assert abs(steps[-1] - 1) < 1e-9 and abs(steps[900] - 0.5) < 0.02


def test_packing_keeps_every_character_and_the_rules(spark):
    docs = R.documents(spark)
    packed = packing.pack_documents(docs, capacity=700).collect()
    whole = {}
    for r in docs.collect():
        whole.setdefault(r.doc_id, []).append(r.text or "")
    held = {}
    for r in packed:
        held.setdefault(r.doc_id, []).append(r)
    assert held.keys() == whole.keys()
    for doc_id, parts in held.items():
        joined = "".join(p.text or "" for p in sorted(parts, key=lambda p: (p.start, p.sequence)))
        assert sorted(joined) == sorted("".join(whole[doc_id]))
    bins = {}
    for r in packed:
        bins.setdefault(r.sequence, []).append(r)
    for rows in bins.values():
        assert sum(r.length for r in rows) <= 700
        assert len({r.source for r in rows}) == len(rows)
        assert sorted(r.position for r in rows) == list(range(len(rows)))


def test_best_fit_takes_the_tightest_fitting_sequence():
    rng = random.Random(2)
    sizes = sorted((rng.randrange(1, 60) for _ in range(300)), reverse=True)
    sources, clusters = ([rng.randrange(n) for _ in sizes] for n in (6, 90))
    room, held, want = [], [], []
    for size, s, c in zip(sizes, sources, clusters):
        fit = [(room[b], b) for b in range(len(room)) if room[b] >= size
               and all(s != x and c != y for x, y in held[b])]
        at = min(fit)[1] if fit else len(room)
        if not fit:
            room.append(100)
            held.append([])
        want.append((at, len(held[at])))
        room[at] -= size
        held[at].append((s, c))
    assert packing.best_fit(sizes, sources, clusters, 100) == want


def test_archives_round_trip(spark):
    page = "<p>" + "body " * 60
    rows = [(5, "http://a/1", page), (2, "http://a/2\r\nX: y", page), (7, None, page), (1, "u", None), (3, "u", ""),
            (4, "u", "short"), (6, "u", "short"), (8, "ü", "é" * 9000), (None, "u", "no id " * 40), (9, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(pages, "file://" + scratch_path(spark, "warc").removeprefix("file://"))
    for size in (1 << 20, 97):
        got = {r.page_id: r for r in warc.read_archives(files, size).collect()}
        assert len(got) == len(rows)
        for page_id, _, html in rows:
            data, r = (html or "").encode(), got[page_id]
            later = html == page and page_id != 2
            assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 2) if later else ("response", None))
            assert bytes(r.payload) == (b"" if later else data)
    # any gzip reader can open the files
    path = files.first().path.removeprefix("file://")
    assert gzip.open(path).read().startswith(b"WARC/1.1")
    assert warc.read_archives(files.filter("size < 0")).count() == 0


def test_reader_passes_over_false_magic(tmp_path):
    records = [warc.encode_record(i, "u", data, hashlib.sha256(data).hexdigest(), None) for i, data in enumerate(
        [b"one", warc.GZIP_MAGIC * 50, os.urandom(300_000) + warc.GZIP_MAGIC])]
    noise = warc.GZIP_MAGIC + b"noise" + zlib.compress(b"x")
    (tmp_path / "a").write_bytes(noise + b"".join(records) + noise)
    file, size = pafs.LocalFileSystem().open_input_file(str(tmp_path / "a")), (tmp_path / "a").stat().st_size
    for step in (101, 100_000, size):
        found = [r for at in range(0, size, step) for r in warc.read_range(file, size, at, min(size, at + step))]
        assert [warc.parse_record(r)["page_id"] for r in found] == [0, 1, 2]


def test_damaged_payloads_are_refused():
    for data, digest, told in [(b"body", b"body", 4), (b"body", b"bodY", 4), (b"body", b"body", 5)]:
        record = gzip.decompress(warc.encode_record(1, "u", data, hashlib.sha256(digest).hexdigest(), None))
        record = record.replace(b"X-Payload-Length: 4", b"X-Payload-Length: %d" % told)
        if (digest, told) == (data, 4):
            assert warc.parse_record(record)["payload_bytes"] == 4
        else:
            with pytest.raises(ValueError, match="damaged"):
                warc.parse_record(record)


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(3)
    base = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(900)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] * 6),
           (904, [0.5] * 3), (None, [1.0] * 6), (950, base[100][1]), (950, base[100][1]), (950, base[7][1])]
    vectors = nearest.integer_vectors(spark.createDataFrame(base + odd, "vec_id long, embedding array<double>"))
    got = sorted(tuple(r) for r in nearest.top_products(vectors, vectors.filter("vec_id % 50 = 0")).collect())
    # rows that repeat an id are queries of their own, and candidates for each other
    kept = [(i, np.floor(np.array(v) * 1024)) for i, v in base + odd[6:]]
    want = []
    for at, (q, v) in enumerate(kept):
        if q % 50 == 0:
            best = sorted((-int(v @ w), i) for other, (i, w) in enumerate(kept) if other != at)[:10]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert nearest.top_products(vectors.filter("vec_id < 0"), vectors).count() == 0


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = spark.createDataFrame([
        ("bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("bad.example", "block", day(20)),
        ("good.bad.example", "allow", day(6)), ("bad.example/free", "allow", day(7)), (None, "block", day(1)),
        ("tie.example", "allow", day(1)), ("tie.example", "block", day(1)), ("late.example", "block", None),
    ], "pattern string, action string, listed_at timestamp")
    cases = [("http://bad.example/x", 4, True), ("http://bad.example/x", 5, False), ("http://BAD.example", 9, False),
             ("https://u:p@www.bad.example:80/x?y", 9, False), ("http://bad.example/x", 10, True),
             ("http://bad.example/x", 25, False), ("http://a.bad.example/", 6, False),
             ("http://good.bad.example/", 6, True), ("http://bad.example/free/1", 8, True),
             ("http://bad.example/freedom", 8, False), ("http://notbad.example/", 8, True), ("no url", 8, True),
             (None, 8, True), ("http://tie.example/", 2, False), ("http://late.example/", 9, True)]
    rows = [(i, u, day(d), ok) for i, (u, d, ok) in enumerate(cases)] + [(99, "http://bad.example/x", None, True)]
    captures = spark.createDataFrame(rows + rows[:3], "n int, url string, fetched_at timestamp, entry boolean")
    got = url_lists.judge_captures(captures, entries)
    assert [r.n for r in got.collect() if r.allowed != r.entry] == []
    assert got.count() == len(rows) + 3
    assert url_lists.judge_captures(captures, entries.limit(0)).filter("not allowed").count() == 0
