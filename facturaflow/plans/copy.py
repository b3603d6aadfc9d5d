"""Copy a table to another store unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from facturaflow.session import scratch_path
from facturaflow.sources import jdbc
from facturaflow.sources.tables import Tables

PRODUCT_CODE_COLUMNS = ["link_id", "product_id", "external_code", "external_system",
                        "integrated_system_id", "description", "created_at", "modified_at",
                        "created_by", "modified_by", "active"]


def copy_table(source: DataFrame, target: str, columns: Sequence[str],
               fmt: str = "parquet", options: Mapping[str, str] | None = None,
               batch_size: int = 1000) -> None:
    """Append ``columns`` of every source row, repeats included, to ``target``: a
    Parquet folder, or a JDBC table (``fmt='jdbc'``, ``options`` with ``url``) written
    in batches of ``batch_size`` rows."""
    rows = source.select(*columns)
    if fmt == "jdbc":
        opts = dict(options or {})
        url = opts.pop("url")
        jdbc.append_rows(rows, url, target, opts, batch_size=batch_size)
    else:
        rows.write.mode("append").format(fmt).options(**(options or {})).save(target)


def copy_product_codes_query(spark: SparkSession, root: str) -> DataFrame:
    """Copy the product-code table into a new, empty target and read the target back."""
    target = scratch_path(spark, "product_codes_copy")
    copy_table(Tables(spark, root).product_codes, target, PRODUCT_CODE_COLUMNS)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

COPY_PRODUCT_CODES_SQL = f"SELECT {', '.join(PRODUCT_CODE_COLUMNS)} FROM product_codes"
