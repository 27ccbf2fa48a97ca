"""Strict parsing of stored interval times and UTC calendar arithmetic.

Stored times are text written ``YYYY-MM-DDTHH:MM:SS.sssZ``. Only that exact
shape denoting a real instant is accepted: empty strings, ``n/a``, month 13,
hour 25, day 31 of a 30-day month or other layouts give null.

Hour of day, clock hour and day are derived from epoch seconds, so they are
UTC whatever ``spark.sql.session.timeZone`` says (``hour()``, ``to_date()``
and ``date_trunc()`` follow the session zone and would shift them).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of a stored instant, as a regular expression, as
# the matching Spark datetime pattern (X accepts the trailing Z as UTC) and
# as the shape of the whole text, without a line end behind it, that the check below uses.
INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
INSTANT_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Timestamp written in ``text``, or null when it is not a strict instant.

    One match of the whole text settles its shape, as the cast would also take
    blanks, other layouts or zone names; the cast then rejects impossible dates
    and times. Together they equal ``INSTANT_REGEX`` plus ``try_to_timestamp``
    with ``INSTANT_PATTERN`` at a fraction of the cost.
    """
    t = _col(text)
    return F.when(t.rlike(INSTANT_SHAPE), t.try_cast("timestamp"))


def hour_index(ts: Column | str) -> Column:
    """Whole hours since the epoch (UTC), as a bigint."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23, independent of the session time zone."""
    return F.pmod(hour_index(ts), F.lit(24)).cast("int")


def clock_hour(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(hour_index(ts) * SECONDS_PER_HOUR)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of the instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def hour_of_week(ts: Column | str) -> Column:
    """UTC hour of the week: 0 is Monday 00:00-00:59, 167 is Sunday 23:00-23:59.

    Day 0 of the epoch (1970-01-01) was a Thursday, three days after a Monday.
    """
    day_index = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)
    weekday = F.pmod(day_index + 3, F.lit(7))
    return (weekday * 24 + utc_hour(ts)).cast("int")


def to_instant(value) -> datetime | None:
    """A bound given as ISO text or ``datetime`` as an aware UTC ``datetime``.

    Text may end in ``Z`` or carry an offset; naive values are taken as UTC.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def check_period(a, b) -> tuple[datetime | None, datetime | None]:
    """Both bounds as instants; reversed bounds raise ``ValueError``."""
    lo, hi = to_instant(a), to_instant(b)
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"period start {lo.isoformat()} is after its end {hi.isoformat()}")
    return lo, hi


def in_period(ts: Column | str, a, b) -> Column:
    """``a <= ts <= b`` with either bound optional (both inclusive)."""
    lo, hi = check_period(a, b)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (_col(ts) >= F.lit(lo))
    if hi is not None:
        cond = cond & (_col(ts) <= F.lit(hi))
    return cond
