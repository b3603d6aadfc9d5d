"""Parquet tables of the invoicing service, read with their explicit schemas."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from facturaflow import schemas
from facturaflow.session import scratch_path


#: Bytes of files that a stream takes in one batch. Every batch runs a task for each part of the
#: state, however little arrives, so a backlog of many files should not take a batch for each.
TRIGGER_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of arriving Parquet files.

    ``root`` may hold other tables; only files named like the table are picked up:
    ``<name>.parquet`` itself, or files inside a ``<name>.parquet`` folder. A batch takes
    ``max_files_per_trigger`` files, by default as many as make ``TRIGGER_BYTES``.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(TRIGGER_BYTES))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table path is a folder of files rather than one file, as the file
    system reports it (works for local, HDFS and object-store paths)."""
    files = spark.read.format("binaryFile").load(path).inputFiles()
    target = path.rstrip("/")
    return not (len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1]))


def write_back(target: DataFrame, changes: DataFrame,
               apply: Callable[[DataFrame, DataFrame], DataFrame], out: str | None = None
               ) -> DataFrame:
    """Store a job's ``changes``, then the new snapshot of ``target`` that they make.

    Both go under ``out``, by default a new scratch folder, as ``changes`` and ``table``.
    The snapshot is made from the stored changes, so the job runs once and both agree.
    Returns the stored changes.
    """
    spark = target.sparkSession
    out = out or scratch_path(spark, "write_back")
    changes.write.parquet(f"{out}/changes")
    stored = spark.read.schema(changes.schema).parquet(f"{out}/changes")
    apply(target, stored).write.parquet(f"{out}/table")
    return stored


class Tables:
    """Attribute access to the tables under one folder: ``Tables(spark, root).invoices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
