from __future__ import annotations

import datetime as dt
import logging
import math
from decimal import Decimal

import pytest
from oracle import plan_text

from ridelake.functions.schema import MART_SCHEMA
from ridelake.operators.merge import KeyViolation
from ridelake.operators.revenue import (
    daily_driver_revenue,
    daily_driver_revenue_float32,
    revenue_per_driver,
    rides_per_driver,
)
from ridelake.plans import daily
from ridelake.sinks.mart import load_mart, upsert_revenue
from ridelake.sources.tables import read_mart

DAY = dt.date(2026, 3, 27)
RIDES = "ride_id string, driver_id int, client_id int, status string, fare_amount float, event_timestamp string"
STORED = RIDES + ", ingested_at timestamp, batch_id bigint"

# Made-up rides for the test, with deliberately odd statuses, fares and timestamps.
DAY_CASES = [
    ("a", 1, 1, "completed", 10.10, "2026-03-27T00:00:00"),
    ("b", 1, 1, "completed", 19.99, "2026-03-27T23:59:59.999999"),
    ("b", 1, 1, "completed", 19.99, "2026-03-27T23:59:59.999999"),
    ("c", 1, 1, "completed", 50.00, "2026-03-28T00:00:00"),
    ("d", 2, 1, "cancelled", 30.00, "2026-03-27T12:00:00"),
    ("e", 2, 1, "Completed", 30.00, "2026-03-27T12:00:00"),
    ("f", 3, 1, "completed", 0.00, "2026-03-27T12:00:00"),
    ("g", 4, 1, "completed", 7.25, "2026-03-27T23:30:00-05:00"),
    ("h", 5, 1, "completed", 9.00, "junk"),
    ("i", 6, 1, "completed", math.nan, "2026-03-27T12:00:00"),
    ("j", 7, 1, "completed", math.inf, "2026-03-27T12:00:00"),
    ("k", None, 1, "completed", 5.00, "2026-03-27T12:00:00"),
    ("l", 8, 1, "completed", 0.004, "2026-03-27T12:00:00"),
    ("m", 9, 1, "completed", 3e20, "2026-03-27T12:00:00"),
    ("n", 10, 1, "completed ", 5.00, "2026-03-27T12:00:00"),
]


def _figures(df):
    return {r.driver_id: (r.total_rides, r.total_revenue) for r in df.collect()}


def test_daily_revenue_edge_cases(spark):
    rides = spark.createDataFrame(DAY_CASES, RIDES)
    out = daily_driver_revenue(rides, DAY)
    assert _figures(out) == {1: (3, Decimal("50.08")), 4: (1, Decimal("7.25")), 8: (1, Decimal("0.00"))}
    assert {r.calc_date for r in out.collect()} == {DAY}
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "int", "decimal(28,2)", "date"]


def test_late_ride_counts_on_rerun(spark):
    late = ("z", 4, 1, "completed", 2.75, "2026-03-27T20:00:00")
    out = daily_driver_revenue(spark.createDataFrame(DAY_CASES + [late], RIDES), DAY)
    assert _figures(out)[4] == (2, Decimal("10.00"))


def test_float32_figure(spark):
    out = daily_driver_revenue_float32(spark.createDataFrame(DAY_CASES, RIDES), DAY)
    got = _figures(out)
    assert got[1][0] == 3 and abs(got[1][1] - 50.08) < 1e-4
    assert out.schema["total_revenue"].dataType.simpleString() == "float"


def test_exact_cents_beat_float_sums(spark):
    rows = [(str(i), 1, 1, "completed", 19.99, "2026-03-27T01:00:00") for i in range(10000)]
    rows.append(("cent", 1, 1, "completed", 0.01, "2026-03-27T01:00:00"))
    rides = spark.createDataFrame(rows, RIDES)
    assert _figures(daily_driver_revenue(rides, DAY))[1] == (10001, Decimal("199900.01"))
    assert _figures(daily_driver_revenue_float32(rides, DAY))[1][1] == 199900.0


def test_per_driver_counts_and_sums(spark):
    rides = spark.createDataFrame(DAY_CASES, RIDES)
    counts = {r.driver_id: r.total_rides for r in rides_per_driver(rides).collect()}
    assert counts[1] == 4 and counts[None] == 1 and sum(counts.values()) == len(DAY_CASES)
    sums = {r.driver_id: r.total_revenue for r in revenue_per_driver(rides).collect()}
    assert sums[1] == Decimal("100.08") and sums[6] == Decimal("0.00") and sums[None] == Decimal("5.00")
    assert sums[2] == Decimal("60.00") and sums[9] == Decimal("0.00")


def test_daily_plan_prunes_and_pre_aggregates(spark, sf001):
    plan = plan_text(daily_driver_revenue(spark.read.parquet(f"{sf001}/realtime_rides.parquet"), DAY))
    pushed = plan.split("PushedFilters: ")[1].splitlines()[0]
    assert "EqualTo(status,completed)" in pushed and "GreaterThan(fare_amount,0.0)" in pushed
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].splitlines()[0]


def _stored(rows):
    return [r + (dt.datetime(2026, 3, 28, 3, 0), 1) for r in rows]


def _mart(spark, rows):
    return spark.createDataFrame(rows, MART_SCHEMA)


BEFORE = [
    (1, 1, Decimal("10.00"), DAY),
    (2, 1, Decimal("30.00"), DAY),
    (1, 2, Decimal("20.00"), dt.date(2026, 3, 26)),
]
NEW = [(1, 3, Decimal("50.08"), DAY), (4, 1, Decimal("7.25"), DAY)]
AFTER = {
    (1, DAY): (3, Decimal("50.08")),
    (2, DAY): (1, Decimal("30.00")),
    (4, DAY): (1, Decimal("7.25")),
    (1, dt.date(2026, 3, 26)): (2, Decimal("20.00")),
}


def _state(spark, path):
    return {(r.driver_id, r.calc_date): (r.total_rides, r.total_revenue) for r in read_mart(spark, path).collect()}


def _files(path):
    import glob
    import os

    local = path.removeprefix("file:")
    found = {f: os.path.getmtime(f) for f in glob.glob(f"{local}/calc_date=*/*.parquet")}
    assert found, path
    return found


def test_upsert_replaces_inserts_and_keeps(spark, work):
    path = f"{work}/mart"
    load_mart(spark, _mart(spark, BEFORE), path)
    untouched = {f: m for f, m in _files(path).items() if "2026-03-26" in f}
    assert upsert_revenue(spark, path, _mart(spark, NEW)) == 2
    assert _state(spark, path) == AFTER
    assert {f: m for f, m in _files(path).items() if "2026-03-26" in f} == untouched
    upsert_revenue(spark, path, _mart(spark, NEW))
    assert _state(spark, path) == AFTER
    assert upsert_revenue(spark, path, _mart(spark, [])) == 0
    assert _state(spark, path) == AFTER


@pytest.mark.parametrize(
    "bad",
    [
        [(1, 3, Decimal("1.00"), DAY), (1, 4, Decimal("2.00"), DAY)],
        [(None, 3, Decimal("1.00"), DAY)],
        [(5, 3, Decimal("1.00"), None)],
    ],
)
def test_upsert_refuses_bad_keys_and_writes_nothing(spark, work, bad):
    path = f"{work}/mart"
    load_mart(spark, _mart(spark, BEFORE), path)
    with pytest.raises(KeyViolation):
        upsert_revenue(spark, path, _mart(spark, bad))
    assert _state(spark, path) == {(r[0], r[3]): (r[1], r[2]) for r in BEFORE}


def test_daily_refresh_is_repeatable_and_warns_on_empty_day(spark, work, caplog):
    path = f"{work}/mart"
    load_mart(spark, _mart(spark, BEFORE), path)
    rides = spark.createDataFrame(DAY_CASES, RIDES)
    daily.daily_refresh(spark, rides, path, DAY)
    first = _state(spark, path)
    daily.daily_refresh(spark, rides, path, DAY)
    assert _state(spark, path) == first
    assert first[(1, DAY)] == (3, Decimal("50.08")) and first[(2, DAY)] == (1, Decimal("30.00"))
    with caplog.at_level(logging.WARNING):
        assert daily.daily_refresh(spark, rides, path, dt.date(2026, 4, 20)) == 0
    assert "2026-04-20" in caplog.text
    assert _state(spark, path) == first


def test_daily_refresh_creates_a_missing_mart(spark, work):
    rides = spark.createDataFrame(DAY_CASES, RIDES)
    daily.daily_refresh(spark, rides, f"{work}/new_mart", DAY)
    assert set(_state(spark, f"{work}/new_mart")) == {(1, DAY), (4, DAY), (8, DAY)}


def test_backfill_and_late_rerun(spark, work):
    rows = _stored(DAY_CASES) + [
        ("p", 11, 1, "completed", 4.00, "2026-03-20T10:00:00", dt.datetime(2026, 3, 21, 1, 59), 2),
        ("q", 12, 1, "completed", 6.00, "2026-03-26T10:00:00", dt.datetime(2026, 3, 27, 2, 0), 2),
    ]
    rides = spark.createDataFrame(rows, STORED)
    full, late = f"{work}/full", f"{work}/late"
    for p in (full, late):
        load_mart(spark, _mart(spark, BEFORE), p)
    daily.revenue_backfill(spark, rides, full, "2026-03-01", "2026-03-31")
    state = _state(spark, full)
    assert state[(11, dt.date(2026, 3, 20))] == (1, Decimal("4.00"))
    assert state[(1, dt.date(2026, 3, 28))] == (1, Decimal("50.00"))
    assert state[(1, dt.date(2026, 3, 26))] == (2, Decimal("20.00"))
    dates = {r.calc_date for r in daily.late_dates(rides, "2026-03-01", "2026-03-31").collect()}
    assert dates == {DAY}
    daily.late_date_rerun(spark, rides, late, "2026-03-01", "2026-03-31")
    got = _state(spark, late)
    assert (11, dt.date(2026, 3, 20)) not in got and (12, dt.date(2026, 3, 26)) not in got
    assert got[(1, DAY)] == (3, Decimal("50.08")) and (1, dt.date(2026, 3, 28)) not in got


def test_merge_reads_only_the_touched_mart_dates(spark, work):
    from oracle import plan_text

    from ridelake.operators.merge import merged_partitions

    path = f"{work}/mart"
    load_mart(spark, _mart(spark, BEFORE), path)
    merged = merged_partitions(read_mart(spark, path), _mart(spark, NEW))
    assert "PartitionFilters: [isnotnull(calc_date" in plan_text(merged)
    assert "2026-03-26" not in str({r.calc_date.isoformat() for r in merged.collect()})
