"""Relational building blocks: filters, joins, aggregations, ranking and keyed updates.

Design rules that hold for every function here:

* Filters are plain predicates on stored columns, so Catalyst pushes them into the
  Parquet or JDBC scan. Date and month filters are written as half-open timestamp
  ranges, which push down; ``year()``/``month()`` on a column would not.
* "First/last row per key" is an aggregation (``min_by``/``max_by`` over an ordering
  struct), not a window: it combines map-side, so a key holding a third of the rows
  is reduced before the shuffle instead of landing whole in one task.
* Joins of two growing tables are left to the planner (sort-merge, or broadcast when
  adaptive execution measures one side as small); an explicit broadcast is used only
  after ``broadcast_if_small`` has checked the row count.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturaflow.functions import documents as docs
from facturaflow.functions import keys as K

# Dimension tables at or under this many rows may be broadcast.
BROADCAST_ROW_LIMIT = 100_000


def _cols(cs: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The check takes at most ``max_rows + 1`` one-column rows, scanning partitions a few
    at a time and stopping as soon as it has them, so it stays cheap on a big table.
    """
    return len(df.select(F.lit(1).alias("_one")).take(max_rows + 1)) <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` if it has at most ``max_rows`` rows, else ``df`` as is.

    Beyond the limit the join stays a shuffle join, which adaptive execution can still
    turn into a broadcast or split where a key is skewed.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


# ---------------------------------------------------------------- projections, filters

def project_defaults(df: DataFrame, columns: dict[str, str],
                     text_defaults: Sequence[str] = ()) -> DataFrame:
    """Select and rename ``{source: alias}``; NULL text in ``text_defaults`` becomes ''."""
    out = []
    for src, alias in columns.items():
        c = F.col(src)
        if alias in text_defaults or src in text_defaults:
            c = F.coalesce(c, F.lit(""))
        out.append(c.alias(alias))
    return df.select(*out)


def filter_state(df: DataFrame, codes: Sequence[str] | None = None,
                 queue_state: int | None = None, company_id: str | None = None) -> DataFrame:
    """Active invoices, optionally by response codes, queue state and company.

    A test is applied only when its parameter is given; NULL never matches."""
    cond = F.col("active") == F.lit(True)
    if codes is not None:
        cond = cond & F.col("response_code").isin(list(codes))
    if queue_state is not None:
        cond = cond & (F.col("queue_state") == F.lit(queue_state))
    if company_id is not None:
        cond = cond & (F.col("company_id") == F.lit(company_id))
    return df.filter(cond)


def filter_pending(df: DataFrame, flag: str, value, null_is_pending: bool = False,
                   require_key: str | None = None) -> DataFrame:
    """Rows still to process: ``flag == value`` (or NULL when ``null_is_pending``),
    with a non-NULL ``require_key`` when given."""
    cond = F.col(flag) == F.lit(value)
    if null_is_pending:
        cond = cond | F.col(flag).isNull()
    if require_key:
        cond = cond & F.col(require_key).isNotNull()
    return df.filter(cond)


def filter_missing_receipt(df: DataFrame) -> DataFrame:
    """Active processed invoices whose receipt and notification are both NULL."""
    return (filter_state(df, codes=[docs.CODE_PROCESSED])
            .filter(F.col("receipt").isNull() & F.col("notification").isNull()))


def incomplete_condition() -> Column:
    return (F.col("date_issue").isNotNull()
            & (F.col("issued_at").isNull() | F.col("issuer_ruc").isNull()
               | F.col("environment").isNull()))


def filter_incomplete(df: DataFrame) -> DataFrame:
    """Raw issue date present, and issue time, RUC or environment missing."""
    return df.filter(incomplete_condition())


def _day_start(d) -> _dt.datetime:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return _dt.datetime(d.year, d.month, d.day)


def filter_date_range(df: DataFrame, first, last, column: str = "created_at") -> DataFrame:
    """Rows whose ``column`` falls on a day from ``first`` to ``last``, both whole."""
    lo = _day_start(first)
    hi = _day_start(last) + _dt.timedelta(days=1)
    return df.filter((F.col(column) >= K.ntz_literal(lo))
                     & (F.col(column) < K.ntz_literal(hi)))


def month_bounds(year: int, month: int) -> tuple[_dt.datetime, _dt.datetime]:
    lo = _dt.datetime(year, month, 1)
    hi = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return lo, hi


def filter_month(df: DataFrame, year: int, month: int, column: str = "created_at") -> DataFrame:
    """Rows created in one calendar month, as a pushed-down half-open range."""
    lo, hi = month_bounds(year, month)
    return df.filter((F.col(column) >= K.ntz_literal(lo))
                     & (F.col(column) < K.ntz_literal(hi)))


def filter_since(df: DataFrame, cutoff, column: str = "created_at") -> DataFrame:
    """Rows at or after a cutoff instant (inclusive)."""
    return df.filter(F.col(column) >= K.ntz_literal(cutoff))


def exclude_backups(tenants: DataFrame, pattern: str = "BK") -> DataFrame:
    """Drop tenants whose catalog holds ``pattern`` in any case; NULL catalogs drop too."""
    return tenants.filter(F.col("catalog").isNotNull()
                          & ~F.col("catalog").ilike(f"%{pattern}%"))


# ---------------------------------------------------------------- joins

def join_company(invoices: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_code``; invoices of unknown companies drop."""
    codes = companies.select("company_id", "company_code")
    return invoices.join(broadcast_if_small(codes), "company_id", "inner")


def lookup_keys(keys: DataFrame, invoices: DataFrame, key: str = "bare_key") -> DataFrame:
    """Every invoice for every listed key; repeats on either side multiply.

    A key that is hot on both sides makes a large output by definition; adaptive
    execution splits such a skewed partition of the sort-merge join."""
    return keys.filter(F.col(key).isNotNull()).join(
        invoices, keys[key] == invoices["cufe"], "inner")


def join_certificates(companies: DataFrame, certificates: DataFrame) -> DataFrame:
    """Every company, once per certificate; a company with none gives one row of NULLs."""
    return companies.join(certificates, "company_id", "left")


def logs_for_codes(codes: DataFrame, product_codes: DataFrame, price_log: DataFrame,
                   code: str = "external_code") -> DataFrame:
    """Distinct price-load ids holding a product whose external code is listed.

    Two semi joins (``IN`` hops), so repeats in the list or the product table do not
    multiply rows."""
    listed = codes.select(F.col(code).alias("external_code")).filter(
        F.col("external_code").isNotNull())
    products = (product_codes.join(listed, "external_code", "left_semi")
                .select("product_id"))
    return price_log.join(products, "product_id", "left_semi").select("log_id").distinct()


def skip_done(df: DataFrame, done: DataFrame, key: str = "cufe") -> DataFrame:
    """Drop rows whose key, compared verbatim, is in a ledger; repeats among the rest stay."""
    return df.join(done.select(key).filter(F.col(key).isNotNull()), key, "left_anti")


def join_tenant_keys(tenants: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Active API keys per tenant; tenants with none are absent."""
    return tenants.join(api_keys.filter(F.col("active") == F.lit(True)), "tenant_id", "inner")


# ---------------------------------------------------------------- aggregations

def count_pending(worklist: DataFrame) -> DataFrame:
    """Size of the backlog as exactly one row, even when it is 0."""
    return (filter_pending(worklist, "validated", False, require_key="cufe")
            .agg(F.count(F.lit(1)).alias("pending")))


def count_by_key(keys: DataFrame, invoices: DataFrame, key: str = "cufe") -> DataFrame:
    """Joined (listed row, invoice) pairs per key, without materialising the pairs:
    both sides are counted per key first and the counts multiplied."""
    listed = (keys.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("cufe"))
              .agg(F.count(F.lit(1)).alias("_listed")))
    held = (invoices.filter(F.col("cufe").isNotNull()).groupBy("cufe")
            .agg(F.count(F.lit(1)).alias("_held")))
    return (listed.join(held, "cufe", "inner")
            .select("cufe", (F.col("_listed") * F.col("_held")).alias("key_count")))


def count_by_outcome(invoices: DataFrame,
                     by: Sequence[str] = ("tenant_id", "company_id", "resolution",
                                          "response_code")) -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return invoices.groupBy(*by).agg(F.count(F.lit(1)).alias("invoice_count"))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def first_per_key(df: DataFrame, key: Sequence[str] | str, order_by: Sequence[str | Column],
                  last: bool = False) -> DataFrame:
    """The whole first (or last) row per key by ``order_by``, as an aggregation.

    ``order_by`` should end with a unique column so the pick is deterministic."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    pick = F.max_by if last else F.min_by
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*_cols(order_by))
    return (df.groupBy(*keys).agg(pick(row, order).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def first_valid(df: DataFrame, group: Sequence[str] | str, valid: Column,
                order_by: Sequence[str | Column]) -> DataFrame:
    """Per group, the first row by ``order_by`` among rows where ``valid`` is true; groups
    without a valid row are absent. A NULL ``valid`` counts as not valid."""
    return first_per_key(df.filter(F.coalesce(valid, F.lit(False))), group, order_by)


def dedupe_by_key(df: DataFrame, key: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first whole row per key."""
    return first_per_key(df, key, order_by)


def last_write_wins(df: DataFrame, key: Sequence[str] | str,
                    order_by: Sequence[str | Column]) -> DataFrame:
    """Of several rows per key, keep the last by ``order_by``."""
    return first_per_key(df, key, order_by, last=True)


def latest_answers(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Latest service answer per (request_kind, request_key): latest received_at,
    ties to the greatest response_id."""
    if kind is not None:
        responses = responses.filter(F.col("request_kind") == F.lit(kind))
    return last_write_wins(responses, ["request_kind", "request_key"],
                           ["received_at", "response_id"])


# ---------------------------------------------------------------- ranking and batches

def assign_positions(df: DataFrame, order_by: Sequence[str], partitions: int | None = None,
                     position: str = "position") -> DataFrame:
    """Zero-based position of every row in a total order, without a one-task window.

    Rows are range-partitioned on the order, sorted and numbered within each range, and
    shifted by the number of rows in the ranges before. The numbered rows are checkpointed
    once, so counts and numbers come from the same split even when a task is retried.
    ``order_by`` should end with a unique column.
    """
    spark = df.sparkSession
    from facturaflow.session import checkpoint_root
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [o.asc_nulls_first() for o in _cols(order_by)]
    # the generated id is the partition's number above 33 bits of the row's number in it
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True))
    part = F.shiftright("_id", 33).alias("_part")
    counts = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: a bounded table, safe to order in one task.
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(position, F.col("_offset") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_id", "_offset"))


def assign_batches(df: DataFrame, size: int, order_by: Sequence[str],
                   batch: str = "batch", position: str = "position",
                   first_batch: int = 0, partitions: int | None = None) -> DataFrame:
    """Consecutive fixed-size batches in the given order; only the last is short."""
    if size < 1:
        raise ValueError("batch size must be positive")
    return (assign_positions(df, order_by, partitions=partitions, position=position)
            .withColumn(batch, (F.floor(F.col(position) / F.lit(size)) + first_batch)
                        .cast("bigint")))


def take_pending(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """First ``n`` rows in order; runs as a distributed top-k, not a full sort."""
    return df.orderBy(*order_by).limit(n)


# ---------------------------------------------------------------- set operations

def done_keys(ledgers: Sequence[DataFrame], key: str = "cufe") -> DataFrame:
    """Set union of the keys of several ledgers."""
    out = None
    for ledger in ledgers:
        part = ledger.select(key)
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col(key).isNotNull()).distinct()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames of one schema, keeping repeats (e.g. per-tenant reads)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- keyed updates

def update_by_key(target: DataFrame, changes: DataFrame, on: Sequence[str] | str,
                  columns: Sequence[str], order_by: Sequence[str | Column] | None = None
                  ) -> DataFrame:
    """Set ``columns`` on every target row matching a change's key; never insert.

    Changes are first made key-unique (the last by ``order_by`` wins, or else the one with the
    greatest values), so the left join keeps the target's row count. Matched rows take the change's values, NULL included.
    A column that the target lacks is an error.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if unknown := set(columns) - set(target.columns):
        raise ValueError(f"the target has no column {', '.join(sorted(unknown))}")
    order_by = columns if order_by is None else order_by
    ch = last_write_wins(changes.select(*keys, *columns, *[
        c for c in order_by if isinstance(c, str) and c not in keys and c not in columns]),
        keys, order_by).select(*keys, *columns)
    renamed = ch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                        F.lit(True).alias("_hit"))
    joined = target.join(renamed, keys, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# ---------------------------------------------------------------- key columns and ordering

def normalize_keys(df: DataFrame, column: str = "cufe") -> DataFrame:
    """Adds ``bare_key`` (stored form) and ``prefixed_key`` (``FE`` + stored form)."""
    bare = K.bare_key(column)
    return df.withColumn("bare_key", bare).withColumn("prefixed_key", K.prefixed_key(bare))


def add_lookup_url(df: DataFrame, base_url: str | None = None, key: str = "bare_key",
                   column: str = "url") -> DataFrame:
    """Adds the portal lookup url of a stored key: base followed by the prefixed key."""
    return df.withColumn(column, K.lookup_url(key, base_url or K.LOOKUP_BASE_URL))


def add_tenant_label(df: DataFrame, catalog: str = "catalog") -> DataFrame:
    """Adds ``tenant_label``: the catalog name without ``DB_``."""
    return df.withColumn("tenant_label", K.tenant_label(catalog))


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Ascending by document key or tenant id (a range-partitioned distributed sort)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def union_tenants(frames: Sequence[DataFrame]) -> DataFrame:
    """Per-tenant rows of one schema, concatenated with repeats kept."""
    return union_all(frames)
