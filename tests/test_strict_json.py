"""Texts that look like one JSON value and are not, and values of the wrong kind. All are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridelake.functions.codec import json_decode_schemaless
from ridelake.operators.parsing import parse_events

GOOD = '{"ride_id":"r","driver_id":5,"client_id":6,"status":"s","fare_amount":1.5,"event_timestamp":"t"}'


def body(**changed: str) -> str:
    fields = {"ride_id": '"r"', "driver_id": "5", "client_id": "6", "status": '"s"', "fare_amount": "1.5", "event_timestamp": '"t"'}
    return "{" + ",".join(f'"{k}":{v}' for k, v in (fields | changed).items()) + "}"


@pytest.mark.parametrize("text, field, value", [
    (GOOD + " x", "ride_id", None),
    (GOOD + GOOD, "ride_id", None),
    (body(fare_amount='"NaN"'), "fare_amount", None),
    (body(fare_amount='"Infinity"'), "fare_amount", None),
    (body(fare_amount="NaN"), "fare_amount", math.nan),
    (body(ride_id="true"), "ride_id", None),
    (body(status='{"a":1}'), "status", None),
    (body(event_timestamp="[1]"), "event_timestamp", None),
    (body(ride_id="7"), "ride_id", "7"),
    (body(ride_id="1.50"), "ride_id", "1.50"),
    (body(status=" -1e5 "), "status", "-1e5"),
    (body(event_timestamp="1" * 50), "event_timestamp", "1" * 50),
    (body(ride_id="1.50").replace('"', "'"), "ride_id", "1.50"),
    (body(ride_id="01"), "ride_id", None),
    (body(status='"\\"ride_id\\": 1.50, "'), "status", '"ride_id": 1.50, '),
    (GOOD + "," + GOOD, "ride_id", None),
    (GOOD[:-1] + ',"driver_id":"x"}', "driver_id", None),
    (GOOD[:-1] + ',"driver_id":9}', "driver_id", 9),
    (body(driver_id="4.0"), "driver_id", None),
    (body(driver_id="3000000000"), "driver_id", None),
])
def test_stream_parser_takes_only_fitting_values(spark, text, field, value):
    got = parse_events(spark.createDataFrame([(text,)], "value string")).first()[field]
    assert got == value or (isinstance(value, float) and math.isnan(got))


@pytest.mark.parametrize("text, kind, keys", [
    ('{"a":1,"a":2}', "object", ["a"]),
    ("1]", None, None),
    ('{"a":1}] junk', None, None),
    ("+Infinity", None, None),
    ("-INF", None, None),
    ("-Infinity", "number", None),
    ("NaN", "number", None),
    (" null ", "null", None),
])
def test_archived_lines_are_one_value(spark, text, kind, keys):
    got = spark.createDataFrame([(text,)], "line string").select(F.inline(F.array(json_decode_schemaless("line")))).first()
    assert (got["json_type"], got["keys"]) == (kind, keys)
