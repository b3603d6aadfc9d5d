"""Duplicate documents and mistyped keys match plain Python on made-up rows."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from facturaflow.operators.groups import linked_groups
from facturaflow.plans import duplicates, typed_keys

START = dt.datetime(2026, 3, 28, 22)


def grouped(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("seed,companies,amounts,hours", [(1, 3, 4, 30), (2, 1, 1, 6), (3, 2, 2, 100)])
def test_duplicate_groups_match_all_pairs(spark, seed, companies, amounts, hours):
    rng = random.Random(seed)
    rows = [(f"{i:04}", rng.choice("ABC"[:companies]), rng.choice(["k", f"k{i}", f"k{i % 7}"]), rng.randrange(amounts),
             START + dt.timedelta(minutes=10 * rng.randrange(6 * hours))) for i in range(250)]
    df = (spark.createDataFrame(rows, "invoice_id string, company_id string, cufe string, cents int, created_at timestamp_ntz")
          .withColumn("amount", (F.col("cents") / 100).cast("decimal(18,2)")).withColumn("active", F.lit(True)))
    odd = df.limit(3).withColumns({"invoice_id": F.concat(F.lit("X"), "invoice_id"), "cufe": F.lit(None).cast("string")})
    links = [(x[0], y[0]) for x, y in itertools.combinations(rows, 2) if x[1] == y[1] and x[2] != y[2]
             and abs(x[3] - y[3]) <= 1 and abs(x[4] - y[4]) <= dt.timedelta(minutes=60)]
    root = grouped([r[0] for r in rows], links)
    linked = {n for link in links for n in link}
    sizes = {g: sum(root[n] == g for n in linked) for g in root.values()}
    got = duplicates.find_duplicate_documents(df.unionByName(odd)).collect()
    assert {(r.invoice_id, r.group_id, r.documents) for r in got} == {(n, root[n], sizes[root[n]]) for n in linked}


def test_links_grow_with_the_documents(spark):
    """Equal amounts at one time, as of a shop with one price, don't link all with all."""
    count = lambda n: duplicates.likely_duplicates(spark.range(n).selectExpr(
        "string(id) as invoice_id", "'A' as company_id", "string(id) as cufe", "decimal(1) as amount",
        "timestamp_ntz'2026-01-01 10:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 3600) as created_at")).count()
    assert count(4000) <= 4.2 * count(1000) and count(4000) < 5 * 4000


def test_chains_and_hubs_are_one_group(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    odd = [(5000, 5000), (None, 3), (3, None), (300, 299)]
    df = spark.createDataFrame(chain + hub + odd, "a long, b long")
    got = {tuple(r) for r in linked_groups(df).collect()}
    assert got == {(i, 0) for i in range(301)} | {(1000 + i, 1000) for i in range(200)}
    assert linked_groups(df.limit(0)).count() == 0


def edits(text, alphabet):
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {text}


def test_typed_keys_match_all_single_edits(spark):
    rng = random.Random(5)
    text = lambda: "".join(rng.choice("aab1") for _ in range(rng.randrange(1, 8)))
    known, notes = {text() for _ in range(40)}, {text() for _ in range(10)}
    typed = [text() for _ in range(300)] + [None, "", "  ", "FE", "Cufe FE" + min(known), "é" + min(known)]
    keys = lambda values: spark.createDataFrame([(k,) for k in sorted(values) + ["", None]], "cufe string")
    df = spark.createDataFrame(list(enumerate(typed)), "entry_id long, typed string")
    got = {r.entry_id: r for r in typed_keys.correct_mistyped_keys(df, keys(known), keys(notes)).collect()}
    for i, t in enumerate(typed):
        bare = "".join((t or "").split()).removeprefix("Cufe").removeprefix("FE")
        near = {k for k in known | notes if k in edits(bare, "ab1é")} if bare else set()
        want = ("exact", bare, 0) if bare in known | notes else ("unknown", None, 0) if not near else \
            ("corrected", min(near), 1) if len(near) == 1 else ("ambiguous", None, len(near))
        assert (got[i].verdict, got[i].cufe, got[i].candidates) == want, t
    assert len(got) == len(typed)
