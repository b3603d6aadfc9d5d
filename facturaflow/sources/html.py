"""HTML table export of a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturaflow.operators import relational as R


def escape_html(c: Column) -> Column:
    """Escape ``& < > " '`` as Python's ``html.escape`` does; NULL becomes ''."""
    out = F.replace(c.cast("string"), F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return F.coalesce(out, F.lit(""))


def html_lines(df: DataFrame, columns: Sequence[str], headers: Sequence[str],
               order_by: Sequence[str | Column]) -> DataFrame:
    """``(line, html)``: line 0 is the header row of ``<th>`` cells, then one ``<tr>`` of
    escaped ``<td>`` cells per row at ``1 + position`` in ``order_by`` order."""
    spark = df.sparkSession
    header = "<tr>" + "".join(f"<th>{h}</th>" for h in headers) + "</tr>"
    cells = [F.concat(F.lit("<td>"), escape_html(F.col(c)), F.lit("</td>")) for c in columns]
    numbered = R.assign_positions(df, order_by)
    body = numbered.select((F.col("position") + 1).alias("line"),
                           F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("html"))
    head = spark.range(1).select(F.lit(0).cast("bigint").alias("line"),
                                 F.lit(header).alias("html"))
    return head.unionByName(body)


def export_html(lines: DataFrame, path: str, mode: str = "overwrite",
                single_file: bool = True) -> None:
    """Write the lines, in order, as a document wrapped in a ``<table>``.

    The sort is range-partitioned on ``line`` either way. With ``single_file`` the
    sorted ranges are streamed, in order, into one text file by one writer; this suits
    a report, whose rows are already aggregated. Otherwise every range is written by
    its own task as one part file, and the part files taken in name order form the
    document, so the write scales with the number of rows.
    """
    spark = lines.sparkSession
    wrapped = (lines.select("line", "html")
               .unionByName(spark.createDataFrame(
                   [(-1, "<html><body><table>"), (1 << 62, "</table></body></html>")],
                   "line bigint, html string")))
    ordered = wrapped.orderBy("line")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select("html").write.mode(mode).text(path)
