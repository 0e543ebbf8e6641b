"""Column functions for comment creation times.

Archives hold the creation time as epoch seconds in a *string* column.  All
times here are ``TIMESTAMP_NTZ`` (wall-clock values with no zone), so results
never depend on the session time zone.
"""

from __future__ import annotations

import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of
# years a timestamp may hold.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_EPOCH_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_OFFSET_ZONE = re.compile(r"^(UTC|GMT)?[+-]\d{1,2}(:?\d{2})?(:?\d{2})?$|^Z$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds parsed from text: optional sign then digits, white space
    around allowed.  Null for anything else, for 64-bit overflow, and for
    values outside years 1 to 9999."""
    t = _col(text)
    n = F.when(t.rlike(_EPOCH_TEXT), F.regexp_replace(t, r"^\s+|\s+$", "").try_cast("long"))
    return F.when((n >= MIN_EPOCH_SECOND) & (n <= MAX_EPOCH_SECOND), n)


def epoch_to_time(text: Column | str) -> Column:
    """1970-01-01 00:00:00 plus the parsed seconds, as ``TIMESTAMP_NTZ``."""
    n = epoch_seconds(text)
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), n
    )


def check_time_zone(tz: str) -> str:
    """Return ``tz`` if it is an IANA zone id or a fixed offset, else raise."""
    if not isinstance(tz, str) or not tz:
        raise ValueError(f"invalid time zone: {tz!r}")
    if _OFFSET_ZONE.match(tz):
        return tz
    try:
        ZoneInfo(tz)
    except Exception as exc:
        raise ValueError(f"invalid time zone: {tz!r}") from exc
    return tz


def to_local_time(utc_time: Column | str, tz: str = "UTC") -> Column:
    """The wall clock in ``tz`` at the instant a UTC ``TIMESTAMP_NTZ`` names,
    daylight saving applied."""
    check_time_zone(tz)
    ts = _col(utc_time)
    if tz == "UTC":
        return ts
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def year_month(local_time: Column | str) -> tuple[Column, Column]:
    """Calendar year and month of a local time, both null when it is null."""
    ts = _col(local_time)
    return F.year(ts), F.month(ts)
