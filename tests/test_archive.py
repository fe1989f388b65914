from __future__ import annotations

from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F
from ridelake.sinks.archive import archive_day_counts, archive_file_stats, read_archive, read_archive_lines, write_archive


def _archived_line(value) -> bytes:
    if value is None:
        return b""
    return bytes(value).replace(b"\r", b" ").replace(b"\n", b" ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_keeps_every_message_byte_for_byte(spark, data_root, folder, work):
    messages = spark.read.parquet(f"{data_root}/{folder}/ride_messages.parquet")
    write_archive(messages, f"{work}/archive", max_lines=50)
    back = read_archive(spark, f"{work}/archive")
    rows = messages.select("value", "msg_ts").collect()
    expected = Counter(_archived_line(r.value) for r in rows)
    assert Counter(bytes(r.line) for r in back.collect()) == expected
    days = Counter(r.msg_ts.strftime("%Y%m%d") for r in rows)
    assert {r.ingest_day: r.lines for r in archive_day_counts(back).collect()} == dict(days)
    stats = archive_file_stats(spark, f"{work}/archive").first()
    assert stats.total_lines == len(rows) and stats.cap_held and stats.max_file_lines <= 50
    assert stats.files >= -(-len(rows) // 50)


def test_invalid_utf8_and_line_breaks_survive(spark, work):
    # Made-up values with deliberately corrupted bytes and line breaks.
    values = [b'{"a": "x\r\ny"}', b"\xef\xbb\xbf{}", b"\xff\xfe\n", b"", None]
    df = spark.createDataFrame(
        [(v, "2026-03-27 10:00:00") for v in values], "value binary, ts string"
    ).select("value", F.to_timestamp("ts").alias("msg_ts"))
    write_archive(df, f"{work}/archive")
    got = Counter(bytes(r.line) for r in read_archive(spark, f"{work}/archive").collect())
    assert got == Counter([b'{"a": "x  y"}', b"\xef\xbb\xbf{}", b"\xff\xfe ", b"", b""])


def test_replaying_the_archive_rebuilds_the_fact_rows(spark, data_root, work):
    from oracle import diff, spark_rows

    from ridelake.functions.schema import FACT_COLUMNS
    from ridelake.sources.tables import read_fact_table
    from ridelake.streaming.ingest import ingest_batch, replay_archive

    messages = spark.read.parquet(f"{data_root}/odd/ride_messages.parquet")
    write_archive(messages, f"{work}/archive")
    replay_archive(spark, f"{work}/archive", f"{work}/replayed", f"{work}/replayed_rejects", batch_id=0)
    replay_archive(spark, f"{work}/archive", f"{work}/replayed", f"{work}/replayed_rejects", batch_id=0)
    ingest_batch(messages, f"{work}/direct", f"{work}/direct_rejects", batch_id=0)
    own = [c for c in FACT_COLUMNS if c != "ingested_at"]  # the archive holds no arrival times
    assert diff(spark_rows(read_fact_table(spark, f"{work}/replayed").select(own)),
                spark_rows(read_fact_table(spark, f"{work}/direct").select(own))) == ""
    six = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp", "reasons"]
    assert diff(spark_rows(spark.read.parquet(f"{work}/replayed_rejects").select(six)),
                spark_rows(spark.read.parquet(f"{work}/direct_rejects").select(six))) == ""


def test_files_are_cut_into_lines_once(spark, work):
    # Made-up lines with a byte-order mark, invalid bytes, blank lines and a last line without its end.
    lines = [b"\xef\xbb\xbf{}", b"", b"\xff\xfe \xc3", b"", b"last"]
    spark.createDataFrame([(b"\n".join(lines[:4]).decode("latin-1"), 1)], "text string, n int").select(
        F.encode("text", "ISO-8859-1").cast("string").alias("value"), F.lit("20260301").alias("ingest_day")
    ).write.partitionBy("ingest_day").text(f"{work}/archive")
    spark.createDataFrame([("last",)], "value string").write.option("lineSep", " ").text(f"{work}/archive/ingest_day=20260302")
    back = read_archive_lines(spark, f"{work}/archive")
    got = [(r.ingest_day, r.line_no, bytes(r.line)) for r in back.orderBy("ingest_day", "line_no").collect()]
    assert got == [*[("20260301", i + 1, line) for i, line in enumerate(lines[:4])], ("20260302", 1, b"last ")]
    plan = back._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
