from __future__ import annotations

import json
import math
import struct

import brute
import pytest
from oracle import plan_text
from pyspark.sql import functions as F

from ridelake.functions.codec import decode_payload, is_valid_utf8, json_encode, parsed_object
from ridelake.functions.dates import event_date
from ridelake.functions.schema import RIDE_FIELDS, RIDE_SCHEMA
from ridelake.operators.parsing import decode_rides, filter_positive_fare, parse_and_clean, parse_events

GOOD = '"ride_id": "a", "driver_id": 1, "client_id": 2, "status": "completed", "event_timestamp": "2026-03-27T10:00:00"'


def _messages(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, value {kind}")


def test_positive_fare_kept_negative_dropped(spark):
    values = [
        json.dumps({"ride_id": "1", "driver_id": 10, "client_id": 100, "status": "completed",
                    "fare_amount": 25.5, "event_timestamp": "2026-03-27T10:00:00"}),
        json.dumps({"ride_id": "2", "driver_id": 11, "client_id": 101, "status": "cancelled",
                    "fare_amount": -10.0, "event_timestamp": "2026-03-27T10:01:00"}),
    ]
    rows = parse_and_clean(_messages(spark, values)).collect()
    assert [(r.ride_id, r.fare_amount) for r in rows] == [("1", 25.5)]
    assert parse_and_clean(_messages(spark, values)).columns == RIDE_FIELDS


# Made-up message values for the test, many deliberately malformed or truncated.
PERMISSIVE = [
    ("{" + GOOD + ', "fare_amount": 2.5}', ("a", 1, 2, "completed", 2.5, "2026-03-27T10:00:00"), True),
    ('{"ride_id": "tr', (None,) * 6, False),
    ("", (None,) * 6, False),
    ("null", (None,) * 6, False),
    ("[{" + GOOD + ', "fare_amount": 2.5}]', (None,) * 6, False),
    ("﻿{" + GOOD + ', "fare_amount": 2.5}', (None,) * 6, False),
    ("{" + GOOD + ', "fare_amount": "2.5"}', ("a", 1, 2, "completed", None, "2026-03-27T10:00:00"), False),
    ("{" + GOOD + ', "fare_amount": 1e-50}', ("a", 1, 2, "completed", 0.0, "2026-03-27T10:00:00"), False),
    ("{" + GOOD + ', "fare_amount": 1e39}', ("a", 1, 2, "completed", math.inf, "2026-03-27T10:00:00"), True),
    ('{"ride_id": 7, "driver_id": "42", "client_id": 4.0, "fare_amount": 3}', ("7", None, None, None, 3.0, None), True),
    ('{"driver_id": true, "client_id": 3000000000, "fare_amount": 3}', (None, None, None, None, 3.0, None), True),
    ('{"Driver_Id": 5, "driver_id": 1, "driver_id": 2, "fare_amount": 3, "x": 1}', (None, 2, None, None, 3.0, None), True),
    ("{'ride_id': 'q', 'fare_amount': 4}", ("q", None, None, None, 4.0, None), True),
    ('{"ride_id": "\\u00e9\\n ", "fare_amount": 0}', ("é\n ", None, None, None, 0.0, None), False),
]


def test_permissive_parsing(spark):
    rows = {r.i: r for r in parse_events(_messages(spark, [v for v, _, _ in PERMISSIVE]), keep=["i"]).collect()}
    kept = {r.i for r in parse_and_clean(_messages(spark, [v for v, _, _ in PERMISSIVE]), keep=["i"]).collect()}
    for i, (value, expected, passes) in enumerate(PERMISSIVE):
        got = tuple(getattr(rows[i], f) for f in RIDE_FIELDS)
        assert got == expected, (value, got)
        assert (i in kept) == passes, value


def test_usual_messages_are_parsed_straight(spark):
    # Messages made up for the test: the first three are usual ones, the others need the general parser.
    usual = ["{" + GOOD + "}", '{"driver_id": 7, "ride_id": "a,}b"}', '{"fare_amount": -5.5, "fare_amount": 16777219.5}']
    others = ['{"ride_id": 1.50}', '{"fare_amount": -0.0}', '{"ride_id": "a"}{}', '{"driver_id": 7.0}', '{"status": "a\\nb"}', "{}"]
    df = _messages(spark, usual + others).withColumn("parsed", parsed_object("value"))
    assert {r.value for r in df.where("parsed.usual is not null").collect()} == set(usual)
    rides = {r.value: r for r in parse_events(df, keep=["value"]).collect()}
    assert (rides[usual[1]].ride_id, rides[usual[1]].driver_id) == ("a,}b", 7)
    assert rides[usual[2]].fare_amount == 16777220.0
    assert [rides[v].ride_id for v in others] == ["1.50", None, None, None, None, None]
    assert rides[others[4]].status == "a\nb"


def test_nan_fare_passes_cleaning(spark):
    rows = parse_events(_messages(spark, ["{" + GOOD + ', "fare_amount": NaN}'])).collect()
    assert math.isnan(rows[0].fare_amount)
    assert parse_and_clean(_messages(spark, ["{" + GOOD + ', "fare_amount": NaN}'])).count() == 1


def test_binary_values_and_invalid_utf8(spark):
    # Made-up values with deliberately invalid UTF-8 bytes.
    values = [b'{"ride_id": "\xff\xfe", "fare_amount": 1}', None, b"\xff\xfe"]
    df = _messages(spark, values, "binary")
    texts = df.select("i", decode_payload("value").alias("t"), is_valid_utf8("value").alias("ok"))
    rows = texts.join(decode_rides(df, ["i"]), "i").orderBy("i").collect()
    assert rows[0].t == '{"ride_id": "��", "fare_amount": 1}' and rows[0].ok is False
    assert rows[0].ride.ride_id == "��"
    assert rows[1].t is None and rows[1].ok is None
    assert rows[1].ride is not None and all(v is None for v in rows[1].ride)
    assert rows[2].t == "��"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_on_tables(spark, data_root, folder):
    df = spark.read.parquet(f"{data_root}/{folder}/ride_messages.parquet")
    rows = df.select("value", decode_payload("value").alias("t"), is_valid_utf8("value").alias("ok")).collect()
    for r in rows:
        if r.value is None:
            assert r.t is None and r.ok is None
            continue
        raw = bytes(r.value)
        assert r.t == raw.decode("utf-8", errors="replace")
        try:
            raw.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert r.ok == valid


def test_filter_positive_fare_edges(spark):
    df = spark.createDataFrame(
        [(i, f) for i, f in enumerate([1.0, 0.0, -0.0, -1.0, None, math.nan, math.inf, -math.inf, 0.004])],
        "i int, fare_amount float",
    )
    assert sorted(r.i for r in filter_positive_fare(df).collect()) == [0, 5, 6, 8]


def test_event_date_rules(spark):
    texts = [
        "2026-03-27T23:30:00-05:00", "2026-03-05", "2026-02-30T00:00:00", " 2026-03-05", "2026/03/05", "junk",
        "", None, "１９７０-01-01", "1970-01-01T00:00:00", "2026-3-05T", "2026-03-05garbage", "0000-01-01",
        "2024-02-29", "2026-03-27 10:00:00Z",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(event_date("t").alias("d")).collect()]
    assert got == [brute.event_date(t) for t in texts]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_date_matches_python_on_tables(spark, data_root, folder):
    rides = spark.read.parquet(f"{data_root}/{folder}/realtime_rides.parquet")
    for r in rides.select("event_timestamp", event_date("event_timestamp").alias("d")).collect():
        assert r.d == brute.event_date(r.event_timestamp), r.event_timestamp


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_encode_round_trips_stored_rides(spark, data_root, folder):
    rides = spark.read.parquet(f"{data_root}/{folder}/realtime_rides.parquet")
    rows = rides.select(*RIDE_FIELDS, json_encode(RIDE_FIELDS).alias("value")).collect()
    for r in rows:
        obj = json.loads(r.value)
        assert list(obj) == RIDE_FIELDS
        for f in RIDE_FIELDS:
            want, got = getattr(r, f), obj[f]
            if f == "fare_amount" and want is not None:
                assert (math.isnan(want) and math.isnan(got)) or _f32(got) == want
            else:
                assert got == want and type(got) is type(want)


def test_json_encode_parses_back_through_the_stream(spark):
    df = spark.createDataFrame(
        [("aé\t\"", None, 2, "completed", math.nan, "x"), ("b", 1, 2, " ", -math.inf, None),
         ("c", 3, 4, "s", 3e20, "y"), ("d", 5, 6, "t", 19.99, "z")], RIDE_SCHEMA
    )
    back = parse_events(df.select(json_encode().alias("value")))
    a, b = df.collect(), back.collect()
    for x, y in zip(a, b):
        for f in RIDE_FIELDS:
            u, v = getattr(x, f), getattr(y, f)
            assert (u == v) or (isinstance(u, float) and math.isnan(u) and math.isnan(v))


def test_stream_and_batch_parse_alike(spark, tiny, work):
    from ridelake.sources.topic import message_file_stream

    batch = parse_and_clean(spark.read.parquet(f"{tiny}/ride_messages.parquet"))
    stream = parse_and_clean(message_file_stream(spark, tiny, file_glob="ride_messages.parquet"))
    q = (stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    from oracle import diff, spark_rows

    assert diff(spark_rows(spark.read.parquet(f"{work}/out")), spark_rows(batch)) == ""


def test_parse_plan_has_no_python_and_no_shuffle(spark, tiny):
    plan = plan_text(parse_and_clean(spark.read.parquet(f"{tiny}/ride_messages.parquet")))
    assert "BatchEvalPython" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<value:binary>" in plan
    assert F is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_on_tables(spark, data_root, folder):
    messages = spark.read.parquet(f"{data_root}/{folder}/ride_messages.parquet")
    lines = spark.read.parquet(f"{data_root}/{folder}/raw_archive_lines.parquet").select(
        F.col("line").cast("binary").alias("value")
    )
    for df in (messages.select("value"), lines):
        for r in parse_events(df, keep=["value"]).collect():
            want = brute.parse_message(r.value)
            have = tuple(getattr(r, f) for f in RIDE_FIELDS)
            for a, b in zip(have, want):
                assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (r.value, have, want)
