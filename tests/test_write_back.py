"""Jobs store their changes and the new table, and a second run finds nothing left to do."""

import os

import pytest
from pyspark.sql import functions as F
from facturaflow.functions import documents as docs
from facturaflow.operators import relational as R
from facturaflow.plans import reconcile, recovery, submit
from facturaflow.sources.tables import Tables


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def files(table):
    """The data files of each partition."""
    return {p.name: sorted(f.name for f in p.glob("part-*")) for p in table.glob("month=*")}


def run(spark, data_dir, query, tmp_path):
    out = str(tmp_path / "out")
    changes = query(spark, os.path.join(data_dir, "sf0.001"), out=out)
    return changes, spark.read.parquet(f"{out}/table")


def test_reconciled_keys_are_not_pending_any_more(spark, data_dir, tables, tmp_path):
    changes, table = run(spark, data_dir, reconcile.reconcile_worklist_query, tmp_path)
    assert changes.count() > 0 and table.count() == tables.worklist.count()
    assert reconcile.reconcile_worklist(table, tables.invoices, tables.portal_pages).count() == 0


def test_audit_sets_the_flags(spark, data_dir, tables, tmp_path):
    changes, table = run(spark, data_dir, reconcile.audit_period_query, tmp_path)
    assert table.filter("validated").count() == changes.count() > 0
    assert reconcile.audit_period(table, tables.portal_pages).count() == 0


def test_notes_take_their_new_state(spark, data_dir, tables, tmp_path):
    changes, table = run(spark, data_dir, submit.submit_credit_notes_query, tmp_path)
    settled = changes.filter(F.col("state") != "NO").select("note_id")
    assert table.join(settled, "note_id").filter("state = 'NO'").count() == 0
    assert table.count() == tables.credit_notes.count()


def test_unknown_column_is_refused(tables):
    with pytest.raises(ValueError):
        R.update_by_key(tables.invoices, tables.invoices.withColumn("x", F.lit(1)), "invoice_id", ["x"])


def test_missing_pages_are_fetched_once(spark, tmp_path):
    invoices = spark.createDataFrame([("1", "A", None), ("2", "B", "http://qr/b"), ("3", "C", "http://qr/c")],
                                     "invoice_id string, cufe string, qr_url string").withColumn("active", F.lit(True))
    pages, log = str(tmp_path / "pages"), tmp_path / "log"
    log.mkdir()
    spark.createDataFrame([], "url string, status int, body string, fetched_at timestamp_ntz").write.parquet(pages)

    def get(url):
        import uuid
        (log / uuid.uuid4().hex).write_text(url)
        return 200, docs.NOT_FOUND_SENTENCE if url.endswith("/c") else "FACTURA"

    recovery.fetch_missing_pages(spark, invoices, pages, get, delay=0.0)
    assert sorted(p.read_text().rpartition("/")[2][-4:] for p in log.iterdir()) == ["=FEA", "=FEC", "b", "c"]
    assert recovery.missing_pages(invoices, spark.read.parquet(pages)).count() == 0
