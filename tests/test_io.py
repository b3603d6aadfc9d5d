"""Round trips of the file sinks and sources."""

import glob
import os

from pyspark.sql import functions as F

from facturaflow.operators import relational as R
from facturaflow.plans.copy import PRODUCT_CODE_COLUMNS, copy_table
from facturaflow.sources import html
from facturaflow.sources.tables import Tables


def test_assign_batches_positions_are_a_permutation(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), "id").repartition(5)
    out = R.assign_batches(df, 64, ["v", "id"], partitions=4).collect()
    assert sorted(r.position for r in out) == list(range(1000))
    for r in out:
        assert r.batch == r.position // 64
        assert r.position == r.v


def test_html_export(spark, tmp_path):
    df = spark.createDataFrame([("T<1>", "A & B", 3, None, "0920")],
                               "tenant string, company string, invoice_count long, "
                               "resolution string, response_code string")
    lines = html.html_lines(df, ["tenant", "company", "invoice_count", "resolution",
                                 "response_code"], ["Tenant", "Company", "Conteo",
                                                    "Resolution", "Response_Code"],
                            ["tenant", "company"])
    got = {r.line: r.html for r in lines.collect()}
    assert got[0].startswith("<tr><th>Tenant</th>")
    assert got[1] == ("<tr><td>T&lt;1&gt;</td><td>A &amp; B</td><td>3</td><td></td>"
                      "<td>0920</td></tr>")
    html.export_html(lines, str(tmp_path / "report"))
    text = open(glob.glob(str(tmp_path / "report" / "*.txt"))[0], encoding="utf-8").read()
    assert text.splitlines()[1].startswith("<tr><th>") and text.rstrip().endswith("</html>")


def test_export_html_parts_concatenate_to_the_single_file(spark, tmp_path):
    rows = [(f"T{i % 7}", f"C{i:04d}", i, None if i % 5 == 0 else "ok & <b>", "0920")
            for i in range(500)]
    df = spark.createDataFrame(rows, "tenant string, company string, invoice_count long, "
                                     "resolution string, response_code string")
    lines = html.html_lines(df, ["tenant", "company", "invoice_count", "resolution",
                                 "response_code"], ["T", "C", "N", "R", "Code"],
                            ["tenant", "company"])
    html.export_html(lines, str(tmp_path / "one"))
    # Small input: keep adaptive execution from merging the ranges into one task.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        html.export_html(lines.repartition(5), str(tmp_path / "parts"), single_file=False)
    finally:
        spark.conf.set(key, before)
    one = open(glob.glob(str(tmp_path / "one" / "*.txt"))[0], encoding="utf-8").read()
    parts = sorted(glob.glob(str(tmp_path / "parts" / "part-*.txt")))
    assert len(parts) > 1
    joined = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert joined == one and len(one.splitlines()) == 503


def test_copy_table_appends_everything(spark, data_dir, tmp_path):
    src = Tables(spark, os.path.join(data_dir, "odd")).product_codes
    target = str(tmp_path / "copy")
    copy_table(src, target, PRODUCT_CODE_COLUMNS)
    copy_table(src, target, PRODUCT_CODE_COLUMNS)
    back = spark.read.parquet(target)
    assert back.columns == PRODUCT_CODE_COLUMNS
    assert back.exceptAll(src.unionByName(src)).count() == 0
    assert src.unionByName(src).exceptAll(back).count() == 0


def test_update_by_key_keeps_rows_and_sets_nulls(spark):
    target = spark.createDataFrame([(1, "k", "a"), (2, "k", "b"), (3, "z", "c"), (3, "z", "c")],
                                   "id int, key string, v string")
    changes = spark.createDataFrame([("k", None, 1), ("k", "new", 2), ("none", "x", 3)],
                                    "key string, v string, seq int")
    out = R.update_by_key(target, changes, "key", ["v"], order_by=["seq"])
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "k", "new"), (2, "k", "new"), (3, "z", "c"), (3, "z", "c")]
    nulls = R.update_by_key(target, changes.filter("seq = 1"), "key", ["v"])
    assert sorted(tuple(r) for r in nulls.collect())[:2] == [(1, "k", None), (2, "k", None)]


def test_key_column_helpers(spark):
    df = spark.createDataFrame([(" FE12 ", "DB_X"), (None, None)], "cufe string, catalog string")
    out = R.add_tenant_label(R.add_lookup_url(R.normalize_keys(df), "http://p.invalid/?k="))
    got = [tuple(r) for r in R.sort_by_key(out, "cufe").select(
        "bare_key", "prefixed_key", "url", "tenant_label").collect()]
    assert got == [(None, None, None, None), ("12", "FE12", "http://p.invalid/?k=FE12", "X")]
    assert R.union_tenants([df, df]).count() == 4
