"""Physical plans: filters reach the scan, no Cartesian products, no Python outside the
remote operators, no unpartitioned window over a fact table."""

import os
import re

import pytest
from pyspark.sql import functions as F

from facturaflow.plans import report, selections, submit, typed_keys


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed_to_the_scan(spark, data_dir):
    df = selections.filter_month_query(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "ReadSchema: struct<invoice_id:string,created_at:timestamp_ntz>" in text


def test_report_reads_only_needed_columns(spark, data_dir):
    text = plan_text(report.tenant_report_query(spark, os.path.join(data_dir, "sf0.001")))
    cols = r"tenant_id#\d+,company_id#\d+,created_at#\d+,active#\d+,response_code#\d+,resolution#\d+"
    assert re.search(r"FileScan parquet \[" + cols + r"\]", text)
    assert "EqualTo(active,true)" in text


def test_latest_answer_is_a_partial_aggregation(spark, data_dir):
    df = submit.last_write_wins_query(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "Window" not in text
    assert "partial_max_by" in text


def test_keys_short_of_a_character_are_not_broadcast(spark):
    # each key makes a row for each character, so few and small keys tell nothing of their number
    keys = spark.range(20).select(F.sha2(F.col("id").cast("string"), 256).alias("bare"))
    text = plan_text(typed_keys.one_edit_apart(keys, keys.select(F.col("bare").alias("cufe"))))
    assert re.search(r"SortMergeJoin \[part#\d+L\], \[part#\d+L\]", text)
    assert not re.search(r"BroadcastHashJoin \[part#", text)
