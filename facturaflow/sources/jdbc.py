"""Relational databases over JDBC: partitioned scans, per-tenant federation, appends.

Connection options (url, user, password, driver) are arguments; nothing is read from
files or the environment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturaflow.operators.relational import union_all


def scan_sql(spark: SparkSession, url: str, table_or_query: str,
             options: Mapping[str, str] | None = None, partition_column: str | None = None,
             lower_bound=None, upper_bound=None, num_partitions: int | None = None,
             ) -> DataFrame:
    """Read a table or a query result. With a numeric or date ``partition_column`` and
    bounds, the read is split into ``num_partitions`` parallel range queries; filters
    and column pruning applied afterwards are pushed into the SQL sent."""
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        # as a table of its own, a query can be read in ranges like any other
        table_or_query = f"({table_or_query.strip().rstrip(';')}) q"
    reader = reader.option("dbtable", table_or_query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def scan_evenly(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                options: Mapping[str, str] | None = None, sample: float = 1.0) -> DataFrame:
    """Read a table in ranges of a numeric ``column`` that hold about equally many rows each.

    Ranges of equal width, as :func:`scan_sql` reads them, are uneven where values are
    skewed. Here their bounds are quantiles of the column, which is read alone first, or of a
    ``sample`` of it. Rows that share a value stay together, so a very common value still
    makes one large range. Rows without a value are in the first range.
    """
    values = scan_sql(spark, url, f"SELECT {column} FROM {table}", options).toDF("value")
    if sample < 1:
        values = values.sample(sample, seed=1)
    shares = [i / num_partitions for i in range(1, num_partitions)]
    found = values.agg(F.percentile_approx("value", shares, 100_000)).first()[0] if shares else None
    bounds = sorted(set(found or []))
    if not bounds:
        return scan_sql(spark, url, table, options)
    ranges = [f"{column} < {bounds[0]} OR {column} IS NULL",
              *[f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])],
              f"{column} >= {bounds[-1]}"]
    return spark.read.jdbc(url, table, predicates=ranges, properties=dict(options or {}))


def scan_tenants(spark: SparkSession, sources: Sequence[Mapping], table: str,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """The same table from every tenant database, tagged with ``tenant_id``.

    ``sources`` holds one mapping per tenant with ``tenant_id`` and ``url`` (and any
    per-tenant options). Each read is its own set of partitions; the union keeps rows
    of all tenants, repeats included.
    """
    frames = []
    for src in sources:
        opts = {**(options or {}), **{k: v for k, v in src.items()
                                      if k not in ("tenant_id", "url")}}
        frames.append(scan_sql(spark, src["url"], table, opts)
                      .withColumn("tenant_id", F.lit(src["tenant_id"]).cast("int")))
    return union_all(frames)


def append_rows(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Insert rows into a database table in batches of ``batch_size`` per statement."""
    w = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
         .option("batchsize", str(batch_size)))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
