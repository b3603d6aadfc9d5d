"""Operators on the wording of documents, against plain versions over few rows."""

import hashlib
import re
import sys
import os

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(__file__))
import rows as R
from facturaflow.llm import blocks, fingerprints, repeats, similar, words

WORD = re.compile(r"(?:[a-z0-9]|[^\x00-\x7f])+")


def order(doc_id):
    return (doc_id is None, doc_id or 0)


def test_repeated_passages_match_brute_force(spark):
    docs = R.documents(spark)
    seen, want = set(), []
    groups = {}
    for r in docs.collect():
        groups.setdefault(order(r.doc_id), []).append((r.doc_id, (r.text or "").encode()))
    for _, members in sorted(groups.items()):
        own = set()
        for doc_id, data in members:
            strings = [data[p:p + 50] for p in range(len(data) - 49)]
            gone = bytearray(len(data) + 1)
            for p, s in enumerate(strings):
                if s in seen:
                    gone[p:p + 50] = b"\1" * 50
            own.update(strings)
            kept = bytes(b for b, g in zip(data, gone) if not g)
            want.append((doc_id, len(data), len(data) - len(kept), len(re.findall(b"\1+", bytes(gone))), kept))
        seen |= own
    got = R.by_id(repeats.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept")
    assert [(*r[:4], bytes(r[4])) for r in got] == sorted(want, key=lambda r: tuple((x is None, x) for x in r))
    assert any(0 < r[2] < r[1] for r in want)


def test_longest_previous_against_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(50):
        owner, common = rng.integers(0, 5, 30), rng.integers(0, 9, 30)
        want = [max([min(common[min(i, j) + 1:max(i, j) + 1]) for j in range(30) if owner[j] < owner[i]] or [0])
                for i in range(30)]
        assert repeats.longest_previous(owner, common, 3).tolist() == [w if w >= 3 else 0 for w in want]


def shingles(text):
    w = WORD.findall((text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similar_documents_match_brute_force(spark):
    docs = R.documents(spark)
    rows = docs.collect()
    texts = sorted({r.text or "" for r in rows})
    sets = [shingles(t) for t in texts]
    linked = {t: [u for u, b in zip(texts, sets) if u != t and a and len(a & b) >= 0.8 * len(a | b)]
              for t, a in zip(texts, sets)}

    def reach(text):
        found, todo = {text}, [text]
        while todo:
            new = set(linked[todo.pop()]) - found
            found |= new
            todo += new
        return found

    want = []
    for r in rows:
        members = reach(r.text or "")
        ids = [x.doc_id for x in rows if (x.text or "") in members and x.doc_id is not None]
        want.append((r.doc_id, min(ids, default=None), len(linked[r.text or ""])))
    key = lambda r: tuple((x is None, x) for x in r)
    assert R.by_id(similar.similar_documents(docs), "class_id", "n_links") == sorted(want, key=key)
    assert any(w[2] for w in want)
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({frozenset(reach(t)) for t in texts})


def chain(n):
    """Texts of 60 words, each with one word replaced since the one before: near ones are similar."""
    w = [f"w{i}" for i in range(60)]
    out = []
    for i in range(n):
        w[i * 7 % 60] = f"new{i}"
        out.append(" ".join(w))
    return out


@pytest.mark.parametrize("size", [4, 500])
def test_a_group_larger_than_a_block_keeps_all_links(spark, monkeypatch, size):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", size)
    texts = chain(30)
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [shingles(t) for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert min(links) > 0 and max(links) < 29
    got = R.by_id(similar.similar_documents(docs), "class_id", "n_links")
    assert got == sorted((100 - i, 71, n) for i, n in enumerate(links))


def test_words_of_scripts_without_spaces():
    count = lambda text: int(words.word_hashes(pa.array([text]))[1][-1])
    for text, n in [("今日は、晴れ。", 5), ("ab今c", 3), ("don’t “stop”", 3), ("Ünï çödé", 2), ("", 0), ("。", 0),
                    ("𠀀𠀁", 2), ("한국 말", 2), ("ไทย", 3), ("Ａ，Ｂ", 2), ("😀x", 1)]:
        assert count(text) == n, text
    one, two = (words.word_hashes(pa.array([t]))[0] for t in ("今日", "日　今"))
    assert set(one) == set(two)


def test_search_reaches_its_recall_at_the_bound():
    """Pairs of signatures that agree in the wanted share of places meet in some run."""
    rng = np.random.default_rng(0)
    met, pairs, places = 0, 3000, similar.PLACES
    a = rng.integers(0, 1 << 62, (pairs, places)).astype(np.uint64)
    b = np.where(rng.random(a.shape) < similar.SIMILARITY, a, a + np.uint64(1))
    tokens = np.concatenate([a, b])
    for pair in range(0, pairs, 1):
        t, hit = tokens[[pair, pair + pairs]], False
        for run in range(similar.runs_needed(similar.SIMILARITY, similar.RECALL)):
            # every pair gets runs of its own, since one run's choices hold for all
            paths, rows = np.full(2, words.mix(np.array([run + 100 * pair], np.uint64))[0]), np.arange(2)
            for _ in range(similar.LEVELS):
                paths, rows = similar.split(paths, rows, t, similar.SIMILARITY)
            hit |= bool(set(paths[rows == 0].tolist()) & set(paths[rows == 1].tolist()))
        met += hit
    assert met / pairs > 0.99


def test_large_buckets_keep_their_recall(monkeypatch):
    """Pairs in a bucket that is split many times are still found with the wanted probability."""
    monkeypatch.setattr(similar, "BUCKET", 8)
    rng = np.random.default_rng(1)
    pairs, places, found, rounds = 400, similar.PLACES, 0, 10
    for path in range(rounds):
        # few different tokens, so that splits part the rows slowly
        a = rng.integers(0, 4, (pairs, places)).astype(np.uint8)
        b = a.copy()
        for row in b:
            row[rng.permutation(places)[:places // 5]] += 4
        links = similar.search_bucket(np.uint64(path), np.arange(2 * pairs), np.concatenate([a, b]),
                                      similar.SIMILARITY, 0.7 * places)
        met = {(min(x), max(x)) for k, o in links for x in zip(k.tolist(), o.tolist())}
        found += sum((i, i + pairs) in met for i in range(pairs))
    assert found / (rounds * pairs) > similar.WITHIN - 0.02


def test_fingerprints_of_documents_and_edits(spark):
    docs = R.documents(spark).filter("doc_id is not null and not (doc_id = 9 and lang = 'de')").distinct()
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in fingerprints.edit_report(docs).collect()}
    assert len(got) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        following, half = rows[(i + 1) % len(rows)][1], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprints.encode_fingerprint(fingerprints.chunk_lengths(text))
        assert row.edited_fingerprint == fingerprints.encode_fingerprint(fingerprints.chunk_lengths(edited))
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    added = fingerprints.fingerprint(docs)
    assert {r.doc_id: r.fingerprint for r in added.collect()} == {k: r.fingerprint for k, r in got.items()}


def test_fingerprint_survives_an_insertion():
    import random
    text = R.sentence(random.Random(8), 2000)
    moved = text[:300] + "inserted words " + text[300:]
    a, b = (fingerprints.chunk_lengths(t) for t in (text, moved))
    assert fingerprints.containment(a, b) > 0.95
    assert fingerprints.containment(a, a) == 1
    assert fingerprints.decode_fingerprint(fingerprints.encode_fingerprint(a)) == a
