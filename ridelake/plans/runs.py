"""Named jobs that write, run to completion, and return what they wrote, read back.

Every run writes under a fresh folder of the session's shared checkpoint folder
(``spark.checkpoint.dir``), so runs never see each other's output. Streams read the
tables folder's message or payload file as a stream from the earliest position and
run with an ``availableNow`` trigger until the input is processed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schema import FACT_PARTITIONS, RIDE_FIELDS, STORED_RIDE_COLUMNS
from ridelake.plans import daily, reports
from ridelake.plans.intake import intake_to_mart as run_intake_to_mart
from ridelake.plans.reports import EVENT_DATE_SQL_EXPR, FRESH_REVENUE_SQL, LATE_RIDES_AUDIT_SQL, RUN_DATE
from ridelake.sinks import archive as archive_sink
from ridelake.sinks.catalog import ensure_tables as create_tables
from ridelake.sinks.fact_table import read_rejects, write_ride_batch
from ridelake.sinks.layout import compact_partitions, layout_order_stats, write_time_ordered
from ridelake.sinks.mart import load_mart
from ridelake.sinks.mart import upsert_revenue as upsert_into_mart
from ridelake.sinks.repair import deduplicate_rides
from ridelake.sinks.topic import publish_to_folder
from ridelake.sources.tables import read_fact_table, read_mart, read_table
from ridelake.sources.topic import message_file_stream, payload_file_stream
from ridelake.streaming import run_to_completion
from ridelake.streaming.archive import start_archive
from ridelake.streaming.ingest import ingest_batch, start_ingest
from ridelake.streaming.intake import (
    IntakePaths,
    read_intake_rejects,
    read_published,
    read_verdicts,
    start_intake,
)
from ridelake.streaming.intake import intake_batch as run_intake_batch
from ridelake.streaming.revenue import start_revenue
from ridelake.workspace import materialize, scratch_path

log = logging.getLogger(__name__)

# Batch id under which a single micro-batch is appended by ``append_rides``.
APPEND_BATCH_ID = 7
# Batch id of bulk loads and archive replays.
BULK_BATCH_ID = 0
# A run date with no rides, for the empty-day behaviour.
EMPTY_RUN_DATE = dt.date(2026, 4, 20)
# Range of the backfill and of the late-date catch-up.
RANGE_FIRST = dt.date(2026, 3, 1)
RANGE_LAST = dt.date(2026, 3, 31)
AVAILABLE_NOW = {"availableNow": True}
REJECT_TRACE = ["msg_partition", "msg_offset"]
# Column order of the mart as the mart jobs return it: key first, then the measures.
MART_RESULT_COLUMNS = ["driver_id", "calc_date", "total_rides", "total_revenue"]


def _fact(spark: SparkSession, path: str) -> DataFrame:
    return read_fact_table(spark, path).select(*RIDE_FIELDS, *FACT_PARTITIONS)


def _rejects(spark: SparkSession, path: str, extra: list[str]) -> DataFrame:
    return read_rejects(spark, path, extra)


def _stage_mart(spark: SparkSession, tables_dir: str, label: str) -> str:
    """Copy the stored mart into a fresh partitioned mart folder that the job may rewrite."""
    path = f"{scratch_path(spark, label)}/mart"
    load_mart(spark, read_table(spark, tables_dir, "driver_daily_revenue"), path)
    return path


# Fact table -------------------------------------------------------------------------


def append_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored rides as one micro-batch, twice under the same id: one copy remains."""
    work = scratch_path(spark, "append_rides")
    batch = read_table(spark, tables_dir, "realtime_rides").select(*RIDE_FIELDS)
    for _ in range(2):
        write_ride_batch(batch, APPEND_BATCH_ID, f"{work}/fact", f"{work}/rejects", cache=False)
    return _fact(spark, f"{work}/fact")


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates both catalog tables, stores rides and mart rows, and repeats the creation.

    Returns each column's type and how many values it holds, as read by table name. The tables lie
    in a catalog schema of their own, which is dropped once they are read.
    """
    work = scratch_path(spark, "ensure_tables")
    fact, mart = f"{work}/fact", f"{work}/mart"
    schema = work.rsplit("/", 1)[1].replace("-", "_")
    columns = {f"{schema}.realtime_rides": RIDE_FIELDS, f"{schema}.driver_daily_revenue": MART_RESULT_COLUMNS}
    spark.sql(f"CREATE SCHEMA {schema}")
    try:
        create_tables(spark, fact, mart, *columns)
        rides = read_table(spark, tables_dir, "realtime_rides").select(*RIDE_FIELDS)
        write_ride_batch(rides, APPEND_BATCH_ID, fact, f"{work}/rejects", cache=False)
        upsert_into_mart(spark, mart, read_table(spark, tables_dir, "driver_daily_revenue"), label="stored mart rows")
        create_tables(spark, fact, mart, *columns)
        filled = [_filled_columns(spark.table(name).select(*own), name.split(".")[1]) for name, own in columns.items()]
        return materialize(filled[0].unionByName(filled[1]))
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


def _filled_columns(rows: DataFrame, table: str) -> DataFrame:
    """One row per column: its table, name, type and number of non-null values."""
    counts = rows.agg(*[F.count(c).alias(c) for c in rows.columns])
    each = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(c).alias("filled")) for c, t in rows.dtypes]
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*each)))


def _bulk_ingest(spark: SparkSession, messages: DataFrame, label: str) -> str:
    work = scratch_path(spark, label)
    ingest_batch(messages, f"{work}/fact", f"{work}/rejects", BULK_BATCH_ID)
    return work


def batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the topic messages into a fact table with the stream's rules."""
    work = _bulk_ingest(spark, read_table(spark, tables_dir, "ride_messages"), "batch_ingest")
    return _fact(spark, f"{work}/fact")


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects table of a bulk load of the topic messages."""
    work = _bulk_ingest(spark, read_table(spark, tables_dir, "ride_messages"), "ingest_rejects")
    return _rejects(spark, f"{work}/rejects", REJECT_TRACE).select(*REJECT_TRACE, *RIDE_FIELDS, "reasons")


def archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild fact rows from the raw archive's lines with the ingest's own rules."""
    lines = read_table(spark, tables_dir, "raw_archive_lines").select(F.col("line").alias("value"))
    work = _bulk_ingest(spark, lines, "archive_replay")
    return _fact(spark, f"{work}/fact")


# Layout -----------------------------------------------------------------------------


def time_ordered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rides by event date, time-sorted within files; report rows and disorder."""
    path = f"{scratch_path(spark, 'time_ordered_layout')}/rides"
    write_time_ordered(read_table(spark, tables_dir, "realtime_rides"), path)
    return layout_order_stats(spark, path)


def fact_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rides by event date, compact the partitions, read the table back."""
    path = f"{scratch_path(spark, 'fact_compaction')}/rides"
    write_time_ordered(read_table(spark, tables_dir, "realtime_rides"), path)
    compact_partitions(spark, path)
    return spark.read.parquet(path).select(*STORED_RIDE_COLUMNS)


def fact_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rides by event date, keep one copy of each ride event, read the table back."""
    path = f"{scratch_path(spark, 'fact_deduplication')}/rides"
    write_time_ordered(read_table(spark, tables_dir, "realtime_rides"), path)
    deduplicate_rides(spark, path, ["event_date"])
    return spark.read.parquet(path).select(*STORED_RIDE_COLUMNS)


# Raw archive ------------------------------------------------------------------------


def _archived(spark: SparkSession, tables_dir: str, label: str) -> str:
    path = f"{scratch_path(spark, label)}/archive"
    archive_sink.write_archive(read_table(spark, tables_dir, "ride_messages"), path)
    return path


def archive_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every message as a JSON Lines line; return the lines read back."""
    return archive_sink.read_archive(spark, _archived(spark, tables_dir, "archive_jsonl")).select("line")


def archive_batching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive with a cap of 50 lines per file; describe the files written."""
    path = _archived(spark, tables_dir, "archive_batching")
    return archive_sink.archive_file_stats(spark, path)


def archive_time_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive into arrival-day folders; count the lines in each folder."""
    path = _archived(spark, tables_dir, "archive_time_layout")
    return archive_sink.archive_day_counts(archive_sink.read_archive(spark, path))


# Mart -------------------------------------------------------------------------------


def upsert_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the pending daily results into a copy of the mart; return the mart after."""
    mart = _stage_mart(spark, tables_dir, "upsert_revenue")
    upsert_into_mart(spark, mart, read_table(spark, tables_dir, "revenue_updates"), label="revenue updates")
    return read_mart(spark, mart).select(*MART_RESULT_COLUMNS)


def daily_refresh(spark: SparkSession, tables_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Run the daily job for the run date against a copy of the mart; return the mart after."""
    mart = _stage_mart(spark, tables_dir, "daily_refresh")
    daily.daily_refresh(spark, read_table(spark, tables_dir, "realtime_rides"), mart, day)
    return read_mart(spark, mart).select(*MART_RESULT_COLUMNS)


def skip_empty_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job for a date without rides: the mart comes back unchanged."""
    return daily_refresh(spark, tables_dir, EMPTY_RUN_DATE)


def revenue_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the daily job over the whole range against a copy of the mart."""
    mart = _stage_mart(spark, tables_dir, "revenue_backfill")
    daily.revenue_backfill(spark, read_table(spark, tables_dir, "realtime_rides"), mart, RANGE_FIRST, RANGE_LAST)
    return read_mart(spark, mart).select(*MART_RESULT_COLUMNS)


def late_date_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the daily job for the late dates of the range only, against a copy of the mart."""
    mart = _stage_mart(spark, tables_dir, "late_date_rerun")
    daily.late_date_rerun(spark, read_table(spark, tables_dir, "realtime_rides"), mart, RANGE_FIRST, RANGE_LAST)
    return read_mart(spark, mart).select(*MART_RESULT_COLUMNS)


# Intake -----------------------------------------------------------------------------


def _intake(spark: SparkSession, tables_dir: str, label: str) -> IntakePaths:
    paths = IntakePaths.under(scratch_path(spark, label))
    run_intake_batch(read_table(spark, tables_dir, "ride_payloads"), paths, BULK_BATCH_ID)
    return paths


def intake_to_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take every posted body through intake, topic and fact table to an empty mart; return the mart."""
    work = scratch_path(spark, "intake_to_mart")
    run_intake_to_mart(read_table(spark, tables_dir, "ride_payloads"), work, BULK_BATCH_ID)
    return read_mart(spark, f"{work}/mart").select(*MART_RESULT_COLUMNS)


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the message of each accepted body to a topic folder; returns them with their payload ids."""
    messages = materialize(reports.publish_events(spark, tables_dir))
    publish_to_folder(messages, f"{scratch_path(spark, 'publish')}/topic", BULK_BATCH_ID)
    return messages


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the refused bodies and their failing fields to a rejects table, and reads it back."""
    rejects, path = reports.rejected_events(spark, tables_dir), f"{scratch_path(spark, 'refused')}/rejects"
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def intake_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, publish and quarantine every posted body; one verdict per payload."""
    paths = _intake(spark, tables_dir, "intake_batch")
    return read_verdicts(spark, paths).select("payload_id", "accepted", "errors")


def intake_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: posted, accepted, rejected and published counts of an intake run.

    A single aggregation over the tagged union of the input and the three outputs,
    so no join is needed.
    """
    paths = _intake(spark, tables_dir, "intake_reconcile")
    tagged = (
        read_table(spark, tables_dir, "ride_payloads").select(F.lit("payloads").alias("kind"))
        .unionByName(read_verdicts(spark, paths).where("accepted").select(F.lit("accepted").alias("kind")))
        .unionByName(read_intake_rejects(spark, paths).select(F.lit("rejected").alias("kind")))
        .unionByName(read_published(spark, paths).select(F.lit("published").alias("kind")))
    )
    return tagged.agg(
        *[
            F.count(F.when(F.col("kind") == F.lit(k), F.lit(1))).cast("bigint").alias(k)
            for k in ("payloads", "accepted", "rejected", "published")
        ]
    )


# Streams ----------------------------------------------------------------------------


def _stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A pattern that only the table's own path matches, be it one file or a folder of files.

    A stream can't start from a path to a single file, but from a pattern it can. Since a pattern
    without a match would be an empty stream, the table is looked up first.
    """
    read_table(spark, tables_dir, name)
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_file_stream(spark, _stream_path(spark, tables_dir, "ride_messages"))


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the topic as a stream into a Parquet sink with a checkpoint; return the messages read."""
    work = scratch_path(spark, "stream_source")
    query = (
        _message_stream(spark, tables_dir)
        .select("msg_partition", "msg_offset", "value")
        .writeStream.format("parquet")
        .option("path", f"{work}/messages")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    run_to_completion(query)
    return spark.read.parquet(f"{work}/messages").select("msg_partition", "msg_offset", "value")


def _run_ingest(spark: SparkSession, tables_dir: str, work: str, after_write=None) -> None:
    query = start_ingest(
        _message_stream(spark, tables_dir),
        f"{work}/fact",
        f"{work}/rejects",
        f"{work}/checkpoint",
        trigger=AVAILABLE_NOW,
        after_write=after_write,
    )
    run_to_completion(query)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream over the topic; return the fact table."""
    work = scratch_path(spark, "stream_ingest")
    _run_ingest(spark, tables_dir, work)
    return _fact(spark, f"{work}/fact")


def stream_driver_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the revenue stream over the topic, from an empty mart; return the mart."""
    work = scratch_path(spark, "stream_driver_revenue")
    query = start_revenue(
        _message_stream(spark, tables_dir), f"{work}/figures", f"{work}/mart", f"{work}/checkpoint", trigger=AVAILABLE_NOW
    )
    run_to_completion(query)
    return read_mart(spark, f"{work}/mart").select(*MART_RESULT_COLUMNS)


class SimulatedCrash(RuntimeError):
    """Raised by a recovery drill after a batch's files are written, before its commit."""


def _crash_once(batch_id: int) -> None:
    raise SimulatedCrash(f"drill: stream stopped after writing batch {batch_id}, before its commit")


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery drill for the ingest: crash after a batch is written, restart twice.

    The first run fails after writing its batch and before committing it; the restart
    replays that batch under the same id, which replaces its own partitions; a second
    restart finds no new input and adds nothing. The fact table is returned.
    """
    work = scratch_path(spark, "stream_resume")
    try:
        _run_ingest(spark, tables_dir, work, after_write=_crash_once)
    except (StreamingQueryException, SimulatedCrash) as err:
        if SimulatedCrash.__name__ not in str(err):
            raise
        log.info("ingest stopped as planned: %s", str(err).splitlines()[0])
    _run_ingest(spark, tables_dir, work)
    _run_ingest(spark, tables_dir, work)
    return _fact(spark, f"{work}/fact")


def _run_archive(spark: SparkSession, tables_dir: str, work: str) -> None:
    query = start_archive(
        _message_stream(spark, tables_dir), f"{work}/archive", f"{work}/checkpoint", trigger=AVAILABLE_NOW
    )
    run_to_completion(query)


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archive stream over the topic; return the archive read back by day."""
    work = scratch_path(spark, "raw_archive")
    _run_archive(spark, tables_dir, work)
    return archive_sink.read_archive(spark, f"{work}/archive")


def archive_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery drill for the archive: leftovers of an uncommitted batch, then restarts.

    After a full run, files holding every message again are written into the archive's
    day folders outside the sink's commit log, as a batch that crashed before its
    commit would leave them. A restart with no new input follows. Reading back through
    the commit log returns every message exactly once.
    """
    work = scratch_path(spark, "archive_resume")
    _run_archive(spark, tables_dir, work)
    archive_sink.write_archive(read_table(spark, tables_dir, "ride_messages"), f"{work}/archive")
    _run_archive(spark, tables_dir, work)
    return archive_sink.read_archive(spark, f"{work}/archive")


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two queries on one topic at once, each with its own checkpoint: archive and ingest.

    Both run side by side; then each is restarted alone with no new input, which must
    change nothing. Returns one row: archive lines, fact rows and rejects, from a
    single aggregation.
    """
    work = scratch_path(spark, "stream_fanout")

    def archive():
        return start_archive(
            _message_stream(spark, tables_dir), f"{work}/archive", f"{work}/archive_checkpoint", trigger=AVAILABLE_NOW
        )

    def ingest():
        return start_ingest(
            _message_stream(spark, tables_dir),
            f"{work}/fact",
            f"{work}/rejects",
            f"{work}/ingest_checkpoint",
            trigger=AVAILABLE_NOW,
        )

    both = [archive(), ingest()]
    for query in both:
        run_to_completion(query)
    run_to_completion(archive())
    run_to_completion(ingest())
    tagged = (
        archive_sink.read_archive(spark, f"{work}/archive").select(F.lit("archive_lines").alias("kind"))
        .unionByName(_fact(spark, f"{work}/fact").select(F.lit("fact_rows").alias("kind")))
        .unionByName(_rejects(spark, f"{work}/rejects", REJECT_TRACE).select(F.lit("rejects").alias("kind")))
    )
    return tagged.agg(
        *[
            F.count(F.when(F.col("kind") == F.lit(k), F.lit(1))).cast("bigint").alias(k)
            for k in ("archive_lines", "fact_rows", "rejects")
        ]
    )


def intake_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the intake as a stream, then restart it with no new input; one verdict per payload."""
    work = scratch_path(spark, "intake_stream")
    paths = IntakePaths.under(work)
    for _ in range(2):
        query = start_intake(
            payload_file_stream(spark, _stream_path(spark, tables_dir, "ride_payloads")),
            paths,
            f"{work}/checkpoint",
            trigger=AVAILABLE_NOW,
        )
        run_to_completion(query)
    return read_verdicts(spark, paths).select("payload_id", "accepted", "errors")



# Equivalent SQL ---------------------------------------------------------------------
# DuckDB statements of what the jobs above leave behind, over views named after the tables.

_MART_SQL = "SELECT driver_id, calc_date, total_rides, total_revenue FROM driver_daily_revenue"


def _upserted_sql(new_rows_sql: str) -> str:
    """The mart after upserting the rows of ``new_rows_sql`` (same four columns)."""
    return (
        f"WITH new_rows AS ({new_rows_sql}) "
        "SELECT driver_id, calc_date, total_rides, total_revenue FROM new_rows "
        "UNION ALL "
        "SELECT m.driver_id, m.calc_date, m.total_rides, m.total_revenue FROM driver_daily_revenue m "
        "WHERE NOT EXISTS (SELECT 1 FROM new_rows n "
        "WHERE n.driver_id = m.driver_id AND n.calc_date = m.calc_date)"
    )


def _fresh_sql(where: str) -> str:
    return f"SELECT driver_id, calc_date, total_rides, total_revenue FROM ({FRESH_REVENUE_SQL}) WHERE {where}"


def _late_dates_sql() -> str:
    return (
        f"SELECT event_date FROM ({LATE_RIDES_AUDIT_SQL}) "
        "WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"
    )


UPSERT_REVENUE_SQL = _upserted_sql("SELECT driver_id, calc_date, total_rides, total_revenue FROM revenue_updates")
DAILY_REFRESH_SQL = _upserted_sql(_fresh_sql("calc_date = DATE '2026-03-15'"))
SKIP_EMPTY_RESULT_SQL = _MART_SQL
REVENUE_BACKFILL_SQL = _upserted_sql(_fresh_sql("calc_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'"))
LATE_DATE_RERUN_SQL = _upserted_sql(_fresh_sql(f"calc_date IN ({_late_dates_sql()})"))

_EVENT_DATE = EVENT_DATE_SQL_EXPR
FACT_DEDUPLICATION_SQL = (
    "SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp, ingested_at, batch_id FROM realtime_rides "
    "QUALIFY row_number() OVER (PARTITION BY ride_id, driver_id, client_id, status, fare_amount, event_timestamp "
    "ORDER BY ingested_at, batch_id) = 1"
)
TIME_ORDERED_LAYOUT_SQL = (
    f"SELECT {_EVENT_DATE} AS event_date, count(*) AS rows, CAST(0 AS BIGINT) AS out_of_order "
    f"FROM realtime_rides GROUP BY {_EVENT_DATE}"
)
FACT_COMPACTION_SQL = (
    "SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp, ingested_at, batch_id "
    "FROM realtime_rides"
)
ARCHIVE_TIME_LAYOUT_SQL = (
    "SELECT strftime(make_timestamp(epoch_us(msg_ts)), '%Y%m%d') AS ingest_day, count(*) AS lines "
    "FROM ride_messages GROUP BY 1"
)
STREAM_SOURCE_SQL = "SELECT msg_partition, msg_offset, value FROM ride_messages"
