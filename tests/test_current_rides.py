"""Event times, the latest status of a ride, and the messages and rejects that intake jobs leave behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.functions.dates import event_time

NOON = dt.datetime(2026, 3, 1, 12)


@pytest.mark.parametrize(
    ("text", "after_noon_us"),
    [
        ("2026-03-01T12:00:01", 1_000_000),
        ("2026-03-01 12:00:00.5", 500_000),
        ("2026-03-01T12:00:00.1234569+02:00", 123_456),
        ("2026-03-01T12:00:00. junk", 0),
        ("2026-03-01", None),
        ("2026-03-01  12:00:00", None),
        ("2026-03-01T24:00:00", None),
        ("2026-03-01T12:00:60", None),
        ("2026-02-30T12:00:00", None),
        ("", None),
        (None, None),
    ],
)
def test_event_time(spark, text, after_noon_us):
    row = spark.createDataFrame([(text,)], "t string").select(F.unix_micros(event_time("t"))).first()
    noon = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row[0] == (None if after_noon_us is None else noon + after_noon_us)
