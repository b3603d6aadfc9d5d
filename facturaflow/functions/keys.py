"""Column expressions over fiscal document keys (CUFE).

A stored key has 64 characters; files and requests carry it with an ``FE`` prefix.
Positions below are 1-based on the unprefixed key:

* 4-23  issuer taxpayer number (RUC), zero-padded on the left; hyphens are part of it
* 31-38 issue date, ``yyyyMMdd``
* 52-53 issuing type
* 54    environment, one digit
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PREFIX = "FE"
# Default portal addresses; the host is a parameter of every job that fetches.
LOOKUP_BASE_URL = "https://portal.example.invalid/consultas/FacturasPorCUFE?chFE="
KEY_LENGTH = 64


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bare_key(c: str | Column) -> Column:
    """Key as typed -> stored key: drop all white space, then a leading ``Cufe`` label,
    then one leading ``FE`` (upper case only; an ``FE`` inside the key stays)."""
    no_space = F.regexp_replace(_col(c), r"\s+", "")
    no_label = F.regexp_replace(no_space, "^Cufe", "")
    return F.regexp_replace(no_label, "^FE", "")


def prefixed_key(c: str | Column) -> Column:
    """Stored key -> key as sent in files and requests."""
    return F.concat(F.lit(KEY_PREFIX), _col(c))


def lookup_url(stored_key: str | Column, base_url: str = LOOKUP_BASE_URL) -> Column:
    """Portal lookup page of a stored key: base followed by the prefixed key."""
    return F.concat(F.lit(base_url), prefixed_key(stored_key))


def key_ruc(c: str | Column) -> Column:
    """Issuer RUC: chars 4-23 without leading zeros; NULL if nothing remains."""
    stripped = F.regexp_replace(F.substring(_col(c), 4, 20), "^0+", "")
    return F.when(stripped != "", stripped)


def key_date(c: str | Column) -> Column:
    """Issue date: chars 31-38 as ``yyyyMMdd``; NULL when that is not a real date."""
    raw = F.substring(_col(c), 31, 8)
    return F.when(raw.rlike("^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))


def key_issuing_type(c: str | Column) -> Column:
    """Issuing type: chars 52-53 as text."""
    return F.substring(_col(c), 52, 2)


def key_environment(c: str | Column) -> Column:
    """Environment: char 54 as a number, NULL when it is not a digit."""
    raw = F.substring(_col(c), 54, 1)
    return F.when(raw.rlike("^[0-9]$"), raw.cast("tinyint"))


def key_flags(c: str | Column) -> dict[str, Column]:
    """Reasons a key cannot be fully decoded (for a non-NULL key)."""
    k = _col(c)
    raw_date = F.substring(k, 31, 8)
    return {
        "bad_length": F.length(k) != KEY_LENGTH,
        "zero_ruc": F.substring(k, 4, 20).rlike("^0{20}$"),
        "bad_date": F.coalesce(
            F.when(raw_date.rlike("^[0-9]{8}$"),
                   F.try_to_date(raw_date, "yyyyMMdd").isNull()),
            F.lit(True)),
        "bad_environment": ~F.substring(k, 54, 1).rlike("^[0-9]$"),
    }


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a datetime or ISO text, independent of the session
    and driver time zones."""
    import datetime as _dt
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def round_to_second(ts: Column) -> Column:
    """Round a wall-clock timestamp half up to whole seconds. Only interval arithmetic on
    ``timestamp_ntz`` is used, which does not go through any time zone."""
    seconds = F.extract(F.lit("SECOND"), ts)
    fraction = seconds - F.floor(seconds)
    truncated = ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)
    return F.when(fraction >= 0.5, truncated + F.expr("INTERVAL 1 SECOND")).otherwise(truncated)


def parse_issue_time(c: str | Column) -> Column:
    """Raw ISO 8601 date-time -> wall-clock timestamp rounded half up to whole seconds.

    Surrounding spaces are ignored, a space may stand for ``T`` and an offset is dropped
    without shifting the clock. Unparsable text gives NULL.
    """
    parsed = F.trim(_col(c)).try_cast("timestamp_ntz")
    return round_to_second(parsed)


def resolve_issue_time(date_issue: str | Column = "date_issue", cufe: str | Column = "cufe",
                       created_at: str | Column = "created_at") -> Column:
    """Issue time: the parsed raw date, else the key's date at midnight, else creation time."""
    return F.coalesce(parse_issue_time(date_issue),
                      key_date(cufe).cast("timestamp_ntz"),
                      _col(created_at))


def tenant_label(catalog: str | Column = "catalog") -> Column:
    """Catalog name without ``DB_``, used to name per-tenant outputs."""
    return F.replace(_col(catalog), F.lit("DB_"), F.lit(""))
