"""Repairs of the fact table and jobs that keep the mart current. All rides are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from oracle import diff, spark_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridelake.functions.schema import FACT_PARTITIONS, RIDE_FIELDS
from ridelake.operators.revenue import revenue_by_driver_day
from ridelake.plans import daily
from ridelake.plans.intake import intake_to_mart
from ridelake.sinks.archive import read_archive_text, write_archive
from ridelake.sinks.layout import partition_file_stats
from ridelake.sinks.repair import first_stored, repair_archive_gaps
from ridelake.sources.tables import read_fact_table, read_mart, read_table
from ridelake.sources.topic import message_file_stream
from ridelake.streaming import run_to_completion
from ridelake.streaming.ingest import ingest_batch, start_ingest
from ridelake.streaming.revenue import start_revenue
from ridelake.streaming.upkeep import compact_stream_table, last_committed_batch

NOW = {"availableNow": True}
STORED = "ride_id string, driver_id int, client_id int, status string, fare_amount float, event_timestamp string, ingested_at timestamp, batch_id bigint"


@pytest.fixture()
def topic(spark, data_root, work):
    """The odd table's messages in four files that a stream reads one at a time."""
    folder = f"{work}/topic"
    messages = read_table(spark, f"{data_root}/odd", "ride_messages")
    for part in range(4):
        messages.where(F.pmod("msg_offset", F.lit(4)) == part).write.mode("append").parquet(folder)
    return messages, folder


def _crash_at(stop: int):
    def after_write(batch_id: int) -> None:
        if batch_id == stop:
            raise RuntimeError("made-up crash for the test")

    return after_write


def test_mart_follows_the_stream_through_a_crash(spark, topic, work):
    messages, folder = topic
    paths = f"{work}/figures", f"{work}/mart", f"{work}/checkpoint"

    def run(after_write=None):
        stream = message_file_stream(spark, folder, max_files_per_trigger=1)
        run_to_completion(start_revenue(stream, *paths, trigger=NOW, after_write=after_write))
        return spark_rows(read_mart(spark, paths[1]))

    ingest_batch(messages, f"{work}/fact", f"{work}/rejects", 0)
    expected = spark_rows(revenue_by_driver_day(read_fact_table(spark, f"{work}/fact")))
    with pytest.raises(StreamingQueryException):
        run(_crash_at(1))
    assert diff(run(), expected) == ""
    assert diff(run(), expected) == ""


def test_first_stored_copy_stays(spark):
    early, late = dt.datetime(2026, 3, 1, 1), dt.datetime(2026, 3, 1, 2)
    a, b = ("a", 1, 2, "completed", 5.0, "2026-03-01T00:00:00"), (None, None, 2, "x", float("nan"), None)
    rows = [(*a, late, 1), (*a, early, 9), (*a, early, 3), (*a[:3], "Completed", *a[4:], late, 1), (*b, late, 2), (*b, late, 2)]
    kept = first_stored(spark.createDataFrame(rows, STORED)).collect()
    assert sorted((r.status, r.ingested_at, r.batch_id) for r in kept) == [
        ("Completed", late, 1), ("completed", early, 3), ("x", late, 2)]


def test_archive_restores_lost_rides(spark, topic, work):
    messages, _ = topic
    messages = messages.unionByName(messages.where("msg_offset % 5 = 0"))
    write_archive(messages, f"{work}/archive")
    ingest_batch(messages, f"{work}/whole", f"{work}/rejects", 0)
    ingest_batch(messages.where("msg_offset % 3 <> 0"), f"{work}/fact", f"{work}/rejects", 0)
    lines = read_archive_text(spark, f"{work}/archive")
    gaps = repair_archive_gaps(lines, f"{work}/fact")
    assert gaps.count() > 0 and gaps.where("archived <= stored").isEmpty()
    columns = [*RIDE_FIELDS, "event_date"]
    restored = spark_rows(read_fact_table(spark, f"{work}/fact").select(columns))
    assert diff(restored, spark_rows(read_fact_table(spark, f"{work}/whole").select(columns))) == ""
    assert repair_archive_gaps(lines, f"{work}/fact").isEmpty()
    assert read_fact_table(spark, f"{work}/fact").count() == len(restored)


def test_compaction_spares_the_batch_that_is_not_committed(spark, topic, work):
    _, folder = topic
    fact, checkpoint = f"{work}/fact", f"{work}/checkpoint"
    assert last_committed_batch(spark, checkpoint) is None

    def run(after_write=None):
        stream = message_file_stream(spark, folder, max_files_per_trigger=1)
        run_to_completion(start_ingest(stream, fact, f"{work}/rejects", checkpoint, trigger=NOW, after_write=after_write))

    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        with pytest.raises(StreamingQueryException):
            run(_crash_at(2))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")

    def files(where):
        return partition_file_stats(spark, fact, FACT_PARTITIONS).where(where).agg(F.sum("files"), F.max("files")).first()

    rows, untouched = spark_rows(read_fact_table(spark, fact)), files("batch_id = 2")
    assert last_committed_batch(spark, checkpoint) == 1 and files("batch_id < 2")[1] > 1
    assert compact_stream_table(spark, fact, checkpoint) > 0
    assert files("batch_id < 2")[1] == 1 and files("batch_id = 2") == untouched
    assert diff(spark_rows(read_fact_table(spark, fact)), rows) == ""
    assert compact_stream_table(spark, fact, checkpoint) == 0
    run()
    ingest_batch(topic[0], f"{work}/whole", f"{work}/rejects", 0)
    assert read_fact_table(spark, fact).count() == read_fact_table(spark, f"{work}/whole").count()


def test_every_posted_body_ends_in_one_place(spark, data_root, work):
    payloads = read_table(spark, f"{data_root}/odd", "ride_payloads")
    ended = intake_to_mart(payloads, work)
    assert ended.posted == payloads.count() and min(ended.refused, ended.dropped, ended.stored) > 0
    rows = spark_rows(read_mart(spark, f"{work}/mart"))
    assert diff(rows, spark_rows(revenue_by_driver_day(read_fact_table(spark, f"{work}/fact")))) == ""
    assert intake_to_mart(payloads, work) == ended
    assert diff(spark_rows(read_mart(spark, f"{work}/mart")), rows) == ""


def test_late_dates_are_found_in_the_streamed_table(spark, work):
    def message(offset: int, day: int, arrived: dt.datetime):
        ride = {"ride_id": str(offset), "driver_id": 1, "client_id": 2, "status": "completed", "fare_amount": 5,
                "event_timestamp": f"2026-03-0{day}T10:00:00"}
        return 0, offset, arrived, None, json.dumps(ride).encode()

    rows = [message(0, 1, dt.datetime(2026, 3, 1, 11)), message(1, 2, dt.datetime(2026, 3, 4)), message(2, 2, dt.datetime(2026, 3, 3, 1))]
    columns = "msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key binary, value binary"
    spark.createDataFrame(rows, columns).write.parquet(f"{work}/topic")
    stream = message_file_stream(spark, f"{work}/topic")
    run_to_completion(start_ingest(stream, f"{work}/fact", f"{work}/rejects", f"{work}/checkpoint", trigger=NOW))
    rides = read_fact_table(spark, f"{work}/fact")
    daily.late_date_rerun(spark, rides, f"{work}/mart", "2026-03-01", "2026-03-31")
    assert [(r.calc_date, r.total_rides) for r in read_mart(spark, f"{work}/mart").collect()] == [(dt.date(2026, 3, 2), 2)]
