"""The raw archive: every message, unfiltered, as UTF-8 JSON Lines in folders by arrival day.

A line holds the message's bytes with CR and LF made spaces; the JSON text is not
re-serialised, so keys keep their order and numbers their spelling. Files hold at most
``max_lines`` lines (``maxRecordsPerFile``), are named uniquely by Spark, and sit in
``ingest_day=yyyyMMdd`` folders by the message's UTC arrival day. In a stream, each
micro-batch flushes its remainder, so files hold at most, not exactly, ``max_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.codec import archive_line
from ridelake.functions.dates import utc_day_text

DEFAULT_MAX_LINES = 50
ARCHIVE_SCHEMA = "value string, ingest_day string"


def archive_frame(messages: DataFrame, arrival: str = "msg_ts") -> DataFrame:
    """Messages as archive lines with their arrival-day folder."""
    return messages.select(utc_day_text(arrival).alias("ingest_day"), archive_line("value").alias("value"))


def write_archive(messages: DataFrame, path: str, max_lines: int = DEFAULT_MAX_LINES, mode: str = "append") -> None:
    """Write messages to the archive at ``path`` as a batch."""
    (
        archive_frame(messages)
        .write.mode(mode)
        .option("maxRecordsPerFile", int(max_lines))
        .partitionBy("ingest_day")
        .text(path)
    )


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every archived line with its file, folder day, 1-based position and exact bytes.

    Files are read whole (the line cap bounds their size) and split on newline bytes,
    so every byte comes back as written, including invalid UTF-8 and a byte-order mark
    at the start of a file, which a line reader would drop.
    For an archive written by a streaming query, Spark lists files through the sink's
    commit log, so files of batches that never committed are ignored.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
    # Latin-1 has one character for each byte, so lines can be cut as text and come back as the same bytes.
    lines = F.split(F.regexp_replace(F.decode("content", "ISO-8859-1"), r"\n\z", ""), "\n")
    return files.where("length > 0").select(
        F.col("path").alias("file"),
        F.regexp_extract("path", "ingest_day=([^/]+)", 1).alias("ingest_day"),
        F.posexplode(lines).alias("pos", "text"),
    ).select("file", "ingest_day", (F.col("pos") + 1).alias("line_no"), F.encode("text", "ISO-8859-1").alias("line"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back: one row per line with its folder's day and the line's bytes."""
    return read_archive_lines(spark, path).select("ingest_day", "line")


def read_archive_text(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines as message values (text), for replaying the archive through the ingest."""
    return read_archive(spark, path).select(F.col("line").cast("string").alias("value"), "ingest_day")


def archive_file_stats(spark: SparkSession, path: str, max_lines: int = DEFAULT_MAX_LINES) -> DataFrame:
    """One row describing the archive: lines, non-empty files, the largest file, cap held.

    Only counts are needed, so Spark's line reader is used: archive lines hold no CR or
    LF of their own, and a byte-order mark it drops changes no count.
    """
    per_file = (
        spark.read.schema(ARCHIVE_SCHEMA)
        .text(path)
        .select(F.col("_metadata.file_path").alias("file"))
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return per_file.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.coalesce(F.max("lines"), F.lit(0)).cast("int").alias("max_file_lines"),
        F.coalesce(F.max("lines") <= F.lit(int(max_lines)), F.lit(True)).alias("cap_held"),
    )


def archive_day_counts(archive: DataFrame) -> DataFrame:
    """Archived lines per arrival-day folder."""
    return archive.groupBy("ingest_day").agg(F.count(F.lit(1)).alias("lines"))
