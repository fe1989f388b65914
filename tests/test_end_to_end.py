"""From posted bodies to the mart: intake, topic folder, ingest stream, daily job."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ridelake.operators.parsing import parse_and_clean
from ridelake.plans import daily
from ridelake.sources.topic import from_kafka_columns

DAY = dt.date(2026, 3, 27)

# Made-up ride events for the test: the cases of one day, with edge rows around it.
EVENTS = [
    ("a", 1, 1, "completed", 10.10, "2026-03-27T00:00:00"),
    ("b", 1, 1, "completed", 19.99, "2026-03-27T23:59:59.999999"),
    ("b", 1, 1, "completed", 19.99, "2026-03-27T23:59:59.999999"),
    ("c", 1, 1, "completed", 50.00, "2026-03-28T00:00:00"),
    ("d", 2, 1, "cancelled", 30.00, "2026-03-27T12:00:00"),
    ("e", 2, 1, "Completed", 30.00, "2026-03-27T12:00:00"),
    ("f", 3, 1, "completed", 0.00, "2026-03-27T12:00:00"),
    ("g", 4, 1, "completed", 7.25, "2026-03-27T23:30:00-05:00"),
    ("h", 5, 1, "completed", 9.00, "junk"),
]
FIELDS = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp"]


def _bodies(events):
    return [json.dumps(dict(zip(FIELDS, e))) for e in events] + ['{"ride_id": "x", "driver_id": 4.5}']


def test_kafka_columns_map_to_message_columns(spark):
    kafka = spark.createDataFrame(
        [(None, b'{"ride_id": "k", "fare_amount": 3.5}', "realtime_rides", 2, 41, dt.datetime(2026, 3, 27), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    messages = from_kafka_columns(kafka)
    assert messages.columns == ["msg_partition", "msg_offset", "msg_ts", "msg_key", "value"]
    row = parse_and_clean(messages, keep=["msg_partition", "msg_offset"]).first()
    assert (row.msg_partition, row.msg_offset, row.ride_id, row.fare_amount) == (2, 41, "k", 3.5)
