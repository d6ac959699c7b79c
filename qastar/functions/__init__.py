"""Scalar column expressions, all built from JVM-side Spark functions.

Calendar rules are taken in UTC; ``qastar.session.configure`` pins the session
zone, and instants that bound ranges are built from epoch microseconds so that
they do not depend on it.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The 25 Unicode White_Space characters: U+0009-000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(value: datetime | date | str) -> Column:
    """A timestamp literal for an instant given in UTC (naive values are UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_year(ts: ColumnOrName) -> Column:
    """Calendar year of an instant, in UTC, as int."""
    return F.year(_col(ts))


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def in_range(ts: ColumnOrName, start, end) -> Column:
    """Half-open ``start <= ts < end``; NULL instants are outside.

    Written as two comparisons with literals so that Parquet scans push it down.
    """
    c = _col(ts)
    return (c >= utc_instant(start)) & (c < utc_instant(end))


def in_years(ts: ColumnOrName, first_year: int, last_year: int) -> Column:
    """Instants whose UTC year lies in ``first_year..last_year``."""
    return in_range(ts, date(first_year, 1, 1), date(last_year + 1, 1, 1))


def split_literal(s: ColumnOrName, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty pieces."""
    return F.split(_col(s), re.escape(sep), -1)


def trim_whitespace(s: ColumnOrName) -> Column:
    """Remove Unicode White_Space from both ends."""
    return F.btrim(_col(s), F.lit(WHITESPACE))


def micros_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def elapsed_days(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    23:00 to 01:00 the next day is 0; minus 36 hours is -1; NULL if either is.
    """
    return truncated_div(micros_between(end, start), MICROS_PER_DAY)


def truncated_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward zero, exact for 64-bit numerators.

    ``%`` keeps the sign of the numerator, so ``n - n % d`` is the multiple of
    ``d`` nearest zero and the division by ``d`` is exact.
    """
    d = F.lit(denominator).cast("long")
    return ((numerator - numerator % d) / d).cast("long")


def hours_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Hours from ``start`` to ``end`` as a double; negative when end is earlier."""
    return micros_between(end, start).cast("double") / F.lit(float(MICROS_PER_HOUR))


def presence_flag(c: ColumnOrName) -> Column:
    """True when a value is present, false otherwise; never NULL."""
    return _col(c).isNotNull()
