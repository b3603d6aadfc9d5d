"""Vector codes equal those of measuring every distance in every round."""

import numpy as np
import pytest

from facturaflow.llm import codes


def plain(vectors, parts, entries, rounds):
    """Codes and errors from all distances; ``vectors`` in order of their ids."""
    cuts = np.array_split(np.arange(vectors.shape[1]), parts)
    books = [vectors[:entries][:, c].copy() for c in cuts]
    for turn in range(rounds + 1):
        away = [((vectors[:, c][:, None] - b) ** 2).sum(2) for c, b in zip(cuts, books)]
        code = [a.argmin(1) for a in away]
        if turn < rounds:
            for c, b, k in zip(cuts, books, code):
                for entry in np.unique(k):
                    own = vectors[k == entry][:, c]
                    b[entry] = own.sum(0) // len(own)
    return ["".join(f"{k[i]:02x}" for k in code) for i in range(len(vectors))], sum(a.min(1) for a in away), books


@pytest.mark.parametrize("entries,spread", [(40, 300), (3, 5), (256, 2_000_000)])
def test_codes_match_all_distances(spark, entries, spread):
    rng = np.random.default_rng(entries)
    vectors = np.rint(rng.normal(size=(700, 10)) * spread).astype(np.int64)
    vectors[50:90] = vectors[3]  # copies, and so ties
    odd = [(900, None), (901, [1, None] + [0] * 8), (902, [1 << 40] * 10), (903, [5] * 3)]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + odd
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("*", "vec_id as code", "-vec_id as used")
    coded, books = codes.compress(df.repartition(3), parts=4, entries=entries, rounds=3)
    got = sorted(coded.collect(), key=lambda r: r.vec_id)
    code, error, want = plain(vectors, 4, entries, 3)
    assert [(r.vec_id, r.code, r.error, r.used) for r in got] == [
        (i, c, e, -i) for i, (c, e) in enumerate(zip(code, error.tolist()))]
    assert all((a == b).all() for a, b in zip(books, want))


def test_lists_may_shrink_and_grow():
    rng = np.random.default_rng(1)
    vectors, entries = rng.integers(-500, 500, (400, 6)), rng.integers(-500, 500, (60, 6))
    state, _ = codes.measure_all(vectors, entries, 12)
    for listed in (5, 20, 4, 9, 32):
        moves = rng.integers(-30, 30, entries.shape)
        entries = entries + moves
        moved = np.ceil(np.sqrt((moves ** 2).sum(1))).astype(np.int64)
        state, distance = codes.reassign(vectors, entries, moved, state, listed)
        away = ((vectors[:, None] - entries) ** 2).sum(2)
        assert (state["entry"] == away.argmin(1)).all() and (distance == away.min(1)).all()


def test_no_vectors_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, [0.5, -0.25]), (1, [0.5, -0.25]), (None, [0.1, 0.1]), (2, [float("nan"), 0.0]), (3, None)],
                               "vec_id long, embedding array<float>")
    whole = codes.whole_vectors(df)
    assert [r.vector for r in whole.orderBy("vec_id").collect()] == [[102, 102], [512, -256], [512, -256]]
    assert codes.compress(whole, parts=2)[0].selectExpr("count(1)", "sum(error)").first() == (3, 0)
    assert codes.compress(whole.filter("vec_id > 5"))[0].count() == 0
