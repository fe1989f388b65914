from __future__ import annotations

import datetime as dt
import json

import pytest
from oracle import plan_text
from pyspark.sql import functions as F

from ridelake.functions.money import narrow_count
from ridelake.operators.revenue import daily_driver_revenue
from ridelake.plans import runs
from ridelake.sinks.catalog import ensure_tables
from ridelake.sinks.fact_table import write_ride_batch
from ridelake.sources.tables import read_fact_table

RIDES = "ride_id string, driver_id int, client_id int, status string, fare_amount float, event_timestamp string"


def test_catalog_tables_are_created_once(spark, work):
    for _ in range(2):
        ensure_tables(spark, f"{work}/fact", f"{work}/mart", "fact_rides_t", "mart_t")
    assert spark.table("fact_rides_t").columns[-2:] == ["event_date", "batch_id"]
    assert spark.table("mart_t").count() == 0
    spark.sql("DROP TABLE fact_rides_t")
    spark.sql("DROP TABLE mart_t")


def test_fact_table_rows_checks_and_pruning(spark, work):
    # Made-up rides for the test, several deliberately failing the checks.
    rows = [
        ("a", 1, 1, "completed", 10.10, "2026-03-27T00:00:00"),
        ("b", 1, 1, "completed", 19.99, "2026-03-28T00:00:00"),
        ("c", None, 1, "completed", 5.0, "2026-03-27T00:00:00"),
        ("d", 2, 1, "completed", float("nan"), "2026-03-27T00:00:00"),
        ("e", 2, 1, "completed", 5.0, "junk"),
        ("f", 2, 1, "completed", -5.0, "2026-03-27T00:00:00"),
    ]
    batch = spark.createDataFrame(rows, RIDES)
    fact, rejects = f"{work}/fact", f"{work}/rejects"
    write_ride_batch(batch, 3, fact, rejects)
    write_ride_batch(batch, 3, fact, rejects)
    write_ride_batch(batch.limit(0), 4, fact, rejects)
    stored = read_fact_table(spark, fact)
    assert sorted(r.ride_id for r in stored.collect()) == ["a", "b"]
    reasons = {r.ride_id: r.reasons for r in spark.read.parquet(rejects).collect()}
    assert reasons == {"c": ["null_field"], "d": ["bad_fare"], "e": ["bad_date"], "f": ["bad_fare"]}
    query = daily_driver_revenue(stored, dt.date(2026, 3, 27))
    plan = plan_text(query)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "(event_date#" in plan
    assert json.dumps([r.total_rides for r in query.collect()]) == "[1]"


def test_reading_chosen_dates_lists_only_their_folders(spark, work):
    from ridelake.sources.tables import read_fact_dates

    rows = [(f"r{i}", 1, 1, "completed", 5.0, f"2026-03-{10 + i % 5:02d}T10:00:00") for i in range(50)]
    batch = spark.createDataFrame(rows, RIDES)
    for bid in range(3):
        write_ride_batch(batch, bid, f"{work}/fact", f"{work}/rejects")
    days = [dt.date(2026, 3, 11), dt.date(2026, 3, 13), dt.date(2026, 3, 30)]
    chosen = read_fact_dates(spark, f"{work}/fact", days)
    assert chosen.count() == 3 * 20
    assert {r.event_date for r in chosen.select("event_date").distinct().collect()} == set(days[:2])
    assert "Location: InMemoryFileIndex" in plan_text(chosen)
    assert read_fact_dates(spark, f"{work}/fact", [dt.date(2026, 4, 1)]).count() == 0
    assert read_fact_dates(spark, f"{work}/fact", []).count() == 0


def test_stored_rows_are_read_by_table_name(spark, data_root):
    folder = f"{data_root}/odd"
    found = {(r.table_name, r.column_name): (r.data_type, r.filled) for r in runs.ensure_tables(spark, folder).collect()}
    stored, mart = runs.append_rides(spark, folder).count(), spark.read.parquet(f"{folder}/driver_daily_revenue.parquet")
    assert len(found) == 10 and stored > 0
    assert found["realtime_rides", "fare_amount"] == ("float", stored)
    assert found["driver_daily_revenue", "calc_date"] == ("date", mart.count())
    assert found["driver_daily_revenue", "total_revenue"] == ("decimal(28,2)", mart.where("total_revenue is not null").count())
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("ensure_tables")]


def test_a_count_beyond_32_bits_is_an_error(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        counts = spark.range(2**31 - 1, 2**31 + 1).select("id", narrow_count(F.col("id")).alias("n"))
        assert counts.where("id = 2147483647").first().n == 2**31 - 1
        with pytest.raises(Exception, match="does not fit 32 bits"):
            counts.collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
