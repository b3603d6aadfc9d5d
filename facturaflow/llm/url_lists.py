"""Filter captured pages by dated block and allow lists.

Lists change over time, and a page has to be judged by the entries that held when it was
fetched. Each dated entry becomes an interval that ends when the next entry for the same
pattern begins; captures join the intervals that hold at their time. A pattern is a host,
which covers its subdomains, or a host with a path, which covers what lies below it. The
most specific active entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("block", "allow")


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a url: its host and parent domains, its path prefixes.

    Scheme, user, port, query, fragment, a leading ``www.`` and letter case of the host
    don't matter. Null for text that is no url.
    """
    parts = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:[wW]{3}\.)?([^/:?#\s]+)(?::\d*)?([^?#\s]*)"
    host = F.lower(F.regexp_extract(url, parts, 1))
    labels = F.split(F.rtrim(host, F.lit(".")), r"\.")
    steps = F.filter(F.split(F.regexp_extract(url, parts, 2), "/"), lambda x: x != "")
    name = F.array_join(labels, ".")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(steps, lambda x, i: F.concat_ws(
        "/", name, F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (pattern, action, listed_at) into intervals [valid_from, valid_to).

    An entry holds until the next one for its pattern; the last one holds on. Any action
    other than block or allow, such as ``remove``, only ends the entry before. Of entries
    with the same time, block wins. Entries without pattern or time are left out.
    """
    rank = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    dated = (entries.filter("pattern is not null and listed_at is not null")
             .groupBy(F.lower("pattern").alias("pattern"), F.col("listed_at").alias("valid_from"))
             .agg(F.max_by("action", rank).alias("action")))
    following = Window.partitionBy("pattern").orderBy("valid_from")
    return (dated.withColumn("valid_to", F.lead("valid_from").over(following))
            .filter(F.col("action").isin(*ACTIONS)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``allowed``, and the ``pattern`` and ``listed_at`` of the entry that decided.

    Captures have ``url`` and ``fetched_at``; equal pairs are judged once. Without an
    active entry a capture is allowed, and so are captures without url or time.
    """
    captures = captures.drop("allowed", "pattern", "listed_at")
    asked = captures.select("url", "fetched_at").distinct()
    hits = (asked.withColumn("pattern", F.explode(F.transform(url_patterns(F.col("url")), F.lower)))
            .join(validity_intervals(entries), "pattern")
            .filter((F.col("fetched_at") >= F.col("valid_from"))
                    & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))))
    # paths are more specific than hosts, and longer patterns than shorter ones
    deciding = F.struct(F.contains("pattern", F.lit("/")).alias("path"), F.length("pattern").alias("size"),
                        "pattern", "action", F.col("valid_from").alias("listed_at"))
    verdicts = hits.groupBy("url", "fetched_at").agg(F.max(deciding).alias("entry"))
    entry = verdicts["entry"]
    return (captures.join(verdicts, ["url", "fetched_at"], "left")
            .select(*[captures[c] for c in captures.columns],
                    F.coalesce(entry["action"] == "allow", F.lit(True)).alias("allowed"),
                    entry["pattern"].alias("pattern"), entry["listed_at"].alias("listed_at")))
