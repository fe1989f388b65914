"""Dates: the event date taken from timestamp text, UTC arrival days, and run dates.

Everything here is independent of the session time zone: event dates are read from
the text as written, and UTC days are computed from epoch microseconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Strict shape of the date prefix: four, two and two ASCII digits with hyphens.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# What follows the date: a separator and a time of day; and the digits of its fraction, if any.
_TIME_OF_DAY = r"^[0-9-]{10}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION = r"^[0-9-]{10}[T ][0-9:]{8}\.([0-9]+)"


def event_date(timestamp_text: Column | str) -> Column:
    """Calendar date of a ride, from the first ten characters of its timestamp text.

    The prefix must be ``yyyy-MM-dd`` in ASCII digits and name a real date; anything
    after it (time, ``Z``, offsets, junk) is ignored, so no zone conversion happens.
    Null, empty, slashed, space-led, full-width and impossible dates give null.
    Year 0000 is not a calendar year and also gives null.
    """
    ts = F.col(timestamp_text) if isinstance(timestamp_text, str) else timestamp_text
    head = F.substring(ts, 1, 10)
    well_formed = head.rlike(_DATE_PREFIX) & (F.substring(ts, 1, 4) != F.lit("0000"))
    return F.when(well_formed, F.try_to_date(head, "yyyy-MM-dd"))


def event_time(timestamp_text: Column | str) -> Column:
    """Instant of a ride, from its timestamp text as written and taken as UTC, to the microsecond.

    Needs a valid event date, ``T`` or one space, and a real ``HH:mm:ss``; a fraction may follow.
    What comes after that is ignored, zones included. Other texts give null.
    """
    ts = F.col(timestamp_text) if isinstance(timestamp_text, str) else timestamp_text
    day = F.unix_date(event_date(ts)).cast("long") * F.lit(_MICROS_PER_DAY)

    def number(first: int) -> Column:
        return F.substring(ts, first, 2).cast("long")

    seconds = (number(12) * 60 + number(15)) * 60 + number(18)
    fraction = F.rpad(F.substring(F.regexp_extract(ts, _FRACTION, 1), 1, 6), 6, "0").cast("long")
    return F.when(ts.rlike(_TIME_OF_DAY), F.timestamp_micros(day + seconds * 1_000_000 + fraction))


def with_event_date(rides, source: str = "event_timestamp"):
    """Add ``event_date`` unless the frame already carries it (a stored fact table does).

    Reusing a stored ``event_date`` partition column lets a date filter prune files.
    """
    if "event_date" in rides.columns:
        return rides
    return rides.withColumn("event_date", event_date(source))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_text(ts: Column | str) -> Column:
    """UTC calendar day of a TIMESTAMP written ``yyyyMMdd``, the archive folder name."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def scheduled_run_time(day: Column | str, hour_utc: int = 2) -> Column:
    """Instant of the daily run that covers ``day``: ``hour_utc`` o'clock UTC on the next day."""
    col = F.col(day) if isinstance(day, str) else day
    micros = (F.unix_date(col).cast("long") + F.lit(1)) * F.lit(_MICROS_PER_DAY) + F.lit(hour_utc * _MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def run_date(day: dt.date | str) -> Column:
    """The run parameter as a typed DATE literal (never interpolated into SQL text)."""
    return F.lit(as_date(day)).cast("date")


def as_date(day: dt.date | str) -> dt.date:
    """Accept a ``datetime.date`` or ISO ``yyyy-MM-dd`` text."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def date_range(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Every date from ``first`` to ``last``, both included."""
    start, end = as_date(first), as_date(last)
    if end < start:
        raise ValueError(f"empty date range {start}..{end}")
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
