"""JDBC sources and sinks against an in-memory Derby database inside the test's own JVM
(embedded driver, no server and no port)."""

import uuid

from pyspark.sql import functions as F

from facturaflow.sources import jdbc

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_append_then_partitioned_scan(spark):
    u = url()
    rows = spark.range(1, 101).select(F.col("id").cast("int").alias("ID"),
                                      F.format_string("%04d", "id").alias("CODE"))
    jdbc.append_rows(rows, u, "CODES", {**DRIVER, "createTableColumnTypes": "CODE VARCHAR(8)"},
                     batch_size=7)
    jdbc.append_rows(rows.filter("ID <= 3"), u, "CODES", DRIVER)
    back = jdbc.scan_sql(spark, u, "CODES", DRIVER, partition_column="ID", lower_bound=1,
                         upper_bound=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 103
    assert back.filter(F.col("CODE") == "0002").count() == 2
    assert back.filter(F.col("CODE") == "0007").count() == 1


def test_query_and_tenant_federation(spark):
    sources = []
    for tenant in (3, 9):
        u = url()
        spark.range(tenant).select(F.col("id").cast("int").alias("N")).write.format(
            "jdbc").option("url", u).option("dbtable", "T").options(**DRIVER).save()
        sources.append({"tenant_id": tenant, "url": u})
    df = jdbc.scan_tenants(spark, sources, "T", DRIVER)
    got = {r.tenant_id: r["count"] for r in df.groupBy("tenant_id").count().collect()}
    assert got == {3: 3, 9: 9}
    q = jdbc.scan_sql(spark, sources[1]["url"], "SELECT N FROM T WHERE N > 5", DRIVER)
    assert sorted(r.N for r in q.collect()) == [6, 7, 8]


def test_even_ranges_of_a_skewed_column(spark):
    u = url()
    rows = spark.range(4000).selectExpr("int(pow(id / 400.0, 5)) as N")
    jdbc.append_rows(rows.union(spark.sql("select int(null)")), u, "SKEWED", DRIVER)
    sizes = lambda df: sorted(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
    even = sizes(jdbc.scan_evenly(spark, u, "SKEWED", "N", 8, DRIVER))
    assert sum(even) == 4001 and len(even) >= 6 and even[-1] < 2 * even[len(even) // 2]
    assert sizes(jdbc.scan_sql(spark, u, "SKEWED", DRIVER, "N", 0, 100_000, 8))[-1] > 2000
    assert jdbc.scan_evenly(spark, u, "SKEWED", "N", 1, DRIVER).count() == 4001
