from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oracle import diff, spark_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridelake.sinks.archive import read_archive, read_archive_lines
from ridelake.sinks.fact_table import CheckpointMismatch, read_rejects
from ridelake.sources.tables import read_fact_table
from ridelake.sources.topic import message_file_stream
from ridelake.streaming import run_to_completion
from ridelake.streaming.archive import start_archive
from ridelake.streaming.ingest import ingest_batch, start_ingest

T0 = dt.datetime(2026, 3, 27, 10, 0, 0)


def _message(i: int, fare: float = 12.5) -> bytes:
    return json.dumps(
        {"ride_id": f"r{i}", "driver_id": i % 7, "client_id": i, "status": "completed",
         "fare_amount": fare, "event_timestamp": (T0 + dt.timedelta(hours=i)).isoformat()}
    ).encode()


def _write_file(folder: str, name: str, rows: list[tuple[int, bytes]]) -> None:
    local = folder.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    table = pa.table(
        {
            "msg_partition": pa.array([0] * len(rows), pa.int32()),
            "msg_offset": pa.array([o for o, _ in rows], pa.int64()),
            "msg_ts": pa.array([T0 + dt.timedelta(minutes=o) for o, _ in rows], pa.timestamp("us", tz="UTC")),
            "msg_key": pa.array([None] * len(rows), pa.binary()),
            "value": pa.array([v for _, v in rows], pa.binary()),
        }
    )
    pq.write_table(table, f"{local}/{name}.parquet")
    # Streams read files by age, which is the same for files written in one millisecond.
    written = (T0 + dt.timedelta(minutes=rows[0][0])).timestamp()
    os.utime(f"{local}/{name}.parquet", (written, written))


@pytest.fixture()
def topic(work):
    """A folder of 120 made-up valid messages in three files of 50, 50 and 20.

    Tests later add a negative fare and a deliberately truncated message.
    """
    folder = f"{work}/topic"
    sizes, start = [50, 50, 20], 0
    for n, size in enumerate(sizes):
        _write_file(folder, f"part-{n}", [(i, _message(i)) for i in range(start, start + size)])
        start += size
    return folder


def _stream(spark, folder):
    return message_file_stream(spark, folder, max_files_per_trigger=1)


def _file_lines(spark, path):
    rows = spark.read.text(path).groupBy(F.col("_metadata.file_path")).count().collect()
    return sorted(r["count"] for r in rows)


def test_archive_caps_files_and_survives_restarts(spark, topic, work):
    archive, ck = f"{work}/archive", f"{work}/archive_ck"
    run_to_completion(start_archive(_stream(spark, topic), archive, ck, max_lines=30, trigger={"availableNow": True}))
    assert _file_lines(spark, archive) == [20, 20, 20, 30, 30]
    run_to_completion(start_archive(_stream(spark, topic), archive, ck, max_lines=30, trigger={"availableNow": True}))
    assert read_archive(spark, archive).count() == 120
    _write_file(topic, "part-3", [(120, _message(120, fare=-4.0)), (121, b'{"ride_id": "bro')])
    run_to_completion(start_archive(_stream(spark, topic), archive, ck, max_lines=30, trigger={"availableNow": True}))
    lines = read_archive(spark, archive)
    assert lines.count() == 122
    assert {r.ingest_day for r in lines.collect()} == {"20260327"}


def test_ingest_replays_a_crashed_batch_without_doubles(spark, topic, work):
    fact, rejects, ck = f"{work}/fact", f"{work}/rejects", f"{work}/ck"

    def crash_after_second(batch_id):
        if batch_id == 1:
            raise RuntimeError("made-up crash for the test")

    query = start_ingest(_stream(spark, topic), fact, rejects, ck, trigger={"availableNow": True},
                         after_write=crash_after_second)
    with pytest.raises(StreamingQueryException):
        run_to_completion(query)
    assert read_fact_table(spark, fact).count() == 100
    run_to_completion(start_ingest(_stream(spark, topic), fact, rejects, ck, trigger={"availableNow": True}))
    stored = read_fact_table(spark, fact)
    assert stored.count() == 120 and stored.select("ride_id").distinct().count() == 120
    assert sorted(r.batch_id for r in stored.select("batch_id").distinct().collect()) == [0, 1, 2]
    run_to_completion(start_ingest(_stream(spark, topic), fact, rejects, ck, trigger={"availableNow": True}))
    assert read_fact_table(spark, fact).count() == 120
    _write_file(topic, "part-3", [(120, _message(120, fare=-4.0)), (121, b'{"ride_id": "bro')])
    run_to_completion(start_ingest(_stream(spark, topic), fact, rejects, ck, trigger={"availableNow": True}))
    assert read_fact_table(spark, fact).count() == 120


def test_fact_table_refuses_another_checkpoint(spark, topic, work):
    fact, rejects = f"{work}/fact", f"{work}/rejects"
    run_to_completion(start_ingest(_stream(spark, topic), fact, rejects, f"{work}/ck1", trigger={"availableNow": True}))
    with pytest.raises(CheckpointMismatch):
        start_ingest(_stream(spark, topic), fact, rejects, f"{work}/ck2", trigger={"availableNow": True})


def test_stream_and_bulk_ingest_agree_on_tables(spark, data_root, work):
    folder = f"{data_root}/odd"
    fact_s, rej_s = f"{work}/fact_s", f"{work}/rej_s"
    run_to_completion(
        start_ingest(message_file_stream(spark, folder, file_glob="ride_messages.parquet"), fact_s, rej_s,
                     f"{work}/ck", trigger={"availableNow": True})
    )
    messages = spark.read.parquet(f"{folder}/ride_messages.parquet")
    fact_b, rej_b = f"{work}/fact_b", f"{work}/rej_b"
    ingest_batch(messages, fact_b, rej_b, 0)
    ingest_batch(messages, fact_b, rej_b, 0)
    cols = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp", "event_date"]
    assert diff(spark_rows(read_fact_table(spark, fact_s).select(cols)),
                spark_rows(read_fact_table(spark, fact_b).select(cols))) == ""
    trace = ["msg_partition", "msg_offset"]
    rs = read_rejects(spark, rej_s, trace).drop("batch_id")
    rb = read_rejects(spark, rej_b, trace).drop("batch_id")
    assert diff(spark_rows(rs), spark_rows(rb)) == ""
    stored, rejected = read_fact_table(spark, fact_b).count(), rb.count()
    assert rb.where(F.size("reasons") == 0).count() == 0
    assert stored + rejected <= messages.count()


def test_archive_write_failure_fails_the_batch_and_a_restart_writes_all(spark, work):
    folder = f"{work}/partial"
    _write_file(folder, "part-0", [(i, json.dumps({"ride_id": f"ride_{i}"}).encode()) for i in range(50)])
    archive, ck = f"{work}/archive", f"{work}/ck"
    # A plain file where the day's folder must go makes the store refuse the write.
    blocker = f"{archive}/ingest_day=20260327".removeprefix("file:")
    os.makedirs(os.path.dirname(blocker), exist_ok=True)
    with open(blocker, "w") as fh:
        fh.write("made-up obstacle for the test")
    with pytest.raises(StreamingQueryException):
        run_to_completion(start_archive(_stream(spark, folder), archive, ck, trigger={"availableNow": True}))
    os.remove(blocker)
    run_to_completion(start_archive(_stream(spark, folder), archive, ck, trigger={"availableNow": True}))
    lines = sorted(json.loads(bytes(r.line))["ride_id"] for r in read_archive(spark, archive).collect())
    assert lines == sorted(f"ride_{i}" for i in range(50))
    files = read_archive_lines(spark, archive).collect()
    assert len({r.file for r in files}) == 1
    in_order = [json.loads(bytes(r.line))["ride_id"] for r in sorted(files, key=lambda r: r.line_no)]
    assert in_order == [f"ride_{i}" for i in range(50)]


def test_ingest_write_failure_fails_the_batch_and_a_restart_stores_all(spark, topic, work):
    fact, rejects, ck = f"{work}/fact", f"{work}/rejects", f"{work}/ck"
    # A plain file where the first date's folder must go makes the write fail.
    blocker = f"{fact}/event_date=2026-03-27".removeprefix("file:")
    os.makedirs(os.path.dirname(blocker), exist_ok=True)
    with open(blocker, "w") as fh:
        fh.write("made-up obstacle for the test")
    with pytest.raises(StreamingQueryException):
        run_to_completion(start_ingest(_stream(spark, topic), fact, rejects, ck, trigger={"availableNow": True}))
    os.remove(blocker)
    run_to_completion(start_ingest(_stream(spark, topic), fact, rejects, ck, trigger={"availableNow": True}))
    stored = read_fact_table(spark, fact)
    assert stored.count() == 120 and stored.select("ride_id").distinct().count() == 120


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_ingest_matches_python_on_tables(spark, data_root, folder, work):
    import math
    from collections import Counter

    import brute

    messages = spark.read.parquet(f"{data_root}/{folder}/ride_messages.parquet")
    ingest_batch(messages, f"{work}/fact", f"{work}/rejects", 0)
    want_stored, want_rejects = Counter(), Counter()
    for r in messages.select("msg_partition", "msg_offset", "value").collect():
        outcome, detail = brute.ingest_outcome(r.value)
        if outcome == "stored":
            fields = brute.parse_message(r.value)
            want_stored[(fields[0], fields[1], fields[2], fields[3], fields[4], fields[5], detail)] += 1
        elif outcome == "rejected":
            want_rejects[(r.msg_partition, r.msg_offset, tuple(detail))] += 1
    got_stored = Counter(
        (r.ride_id, r.driver_id, r.client_id, r.status, r.fare_amount, r.event_timestamp, r.event_date)
        for r in read_fact_table(spark, f"{work}/fact").collect()
    )
    got_rejects = Counter(
        (r.msg_partition, r.msg_offset, tuple(r.reasons))
        for r in read_rejects(spark, f"{work}/rejects", ["msg_partition", "msg_offset"]).collect()
    )
    assert got_stored == want_stored
    assert got_rejects == want_rejects
    assert not any(isinstance(k[4], float) and math.isnan(k[4]) for k in got_stored)
