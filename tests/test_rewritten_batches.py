"""Tables stored as folders of files, and batches that are written again with other rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from ridelake.plans import runs
from ridelake.sinks.catalog import ensure_tables
from ridelake.sinks.fact_table import bind_checkpoint, read_rejects, write_ride_batch
from ridelake.sinks.mart import load_mart
from ridelake.sources.tables import read_fact_dates, read_fact_table
from ridelake.streaming.ingest import ingest_batch

RIDE = "ride_id string, driver_id int, client_id int, status string, fare_amount float, event_timestamp string"


def rides(spark, *days_and_fares):
    rows = [(f"r{i}", 1, 2, "completed", fare, f"{day}T10:00:00") for i, (day, fare) in enumerate(days_and_fares)]
    return spark.createDataFrame(rows, RIDE)


def test_streams_read_a_table_of_several_files(spark, tiny, work):
    for name in ("ride_messages", "ride_payloads"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{work}/{name}.parquet")
    for query in (runs.stream_source, runs.stream_ingest, runs.raw_archive, runs.intake_stream):
        assert query(spark, work).count() == query(spark, tiny).count() > 0
    assert runs.stream_fanout(spark, work).first() == runs.stream_fanout(spark, tiny).first()


def test_a_missing_table_is_an_error(spark, work):
    with pytest.raises(AnalysisException):
        runs.stream_ingest(spark, work)
    with pytest.raises(AnalysisException):
        read_fact_dates(spark, f"{work}/absent", [dt.date(2026, 3, 1)])


def test_a_batch_replaces_all_that_it_held(spark, work):
    fact, rejects = f"{work}/fact", f"{work}/rejects"
    write_ride_batch(rides(spark, ("2026-03-01", 5.0), ("2026-03-02", 6.0), ("junk", 7.0)), 7, fact, rejects)
    write_ride_batch(rides(spark, ("2026-03-02", 8.0)), 8, fact, rejects)
    assert read_rejects(spark, rejects).count() == 1
    write_ride_batch(rides(spark, ("2026-03-01", 9.0)), 7, fact, rejects)
    assert sorted((r["batch_id"], r["fare_amount"]) for r in read_fact_table(spark, fact).collect()) == [(7, 9.0), (8, 8.0)]
    assert read_rejects(spark, rejects).count() == 0


def test_bulk_loads_stay_off_a_streams_batches(spark, tiny, work):
    messages = spark.read.parquet(f"{tiny}/ride_messages.parquet")
    bind_checkpoint(spark, f"{work}/fact", f"{work}/checkpoint")
    with pytest.raises(ValueError, match="negative"):
        ingest_batch(messages, f"{work}/fact", f"{work}/rejects", 0)
    ingest_batch(messages, f"{work}/fact", f"{work}/rejects", -1)
    assert read_fact_table(spark, f"{work}/fact").count() > 0


def test_written_rows_are_read_by_table_name(spark, tiny, work):
    write_ride_batch(rides(spark, ("2026-03-01", 5.0), ("2026-03-02", 6.0)), 1, f"{work}/fact", f"{work}/rejects")
    load_mart(spark, spark.read.parquet(f"{tiny}/driver_daily_revenue.parquet"), f"{work}/mart")
    ensure_tables(spark, f"{work}/fact", f"{work}/mart", "named_rides", "named_revenue")
    try:
        assert spark.table("named_rides").count() == 2
        assert spark.table("named_revenue").count() > 0
    finally:
        spark.sql("DROP TABLE named_rides")
        spark.sql("DROP TABLE named_revenue")
