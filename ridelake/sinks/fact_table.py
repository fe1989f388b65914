"""The fact table sink: replay-safe appends of micro-batches, with a rejects table beside it.

The fact table is Parquet partitioned by ``(event_date, batch_id)``. A batch is written
with dynamic partition overwrite, so writing the same batch id again (a stream replaying
an uncommitted batch after a crash) replaces its own partitions instead of adding a
second copy. Rows that fail the checks go to the rejects table, partitioned by
``batch_id`` and written the same way. Events that were sent twice are still stored
twice: nothing is deduplicated.

Batch ids restart at zero with a new stream checkpoint, so a table is bound to the
checkpoint that first wrote it and refuses another one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.schema import ARRIVAL, FACT_COLUMNS, FACT_PARTITIONS, FACT_SCHEMA, RIDE_FIELDS
from ridelake.operators.checks import rejected_rows, stored_rows, with_checks
from ridelake.sources.tables import is_missing

log = logging.getLogger(__name__)

BINDING_DIR = "_checkpoint_binding"


class CheckpointMismatch(RuntimeError):
    """The fact table was written by a stream with another checkpoint."""


def bound_checkpoint(spark: SparkSession, table_path: str) -> str | None:
    """The checkpoint of the stream that writes the table, if one does."""
    try:
        row = spark.read.text(f"{table_path.rstrip('/')}/{BINDING_DIR}").first()
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    return row and row["value"]


def bind_checkpoint(spark: SparkSession, table_path: str, checkpoint: str) -> None:
    """Bind ``table_path`` to ``checkpoint`` on first use; refuse any other checkpoint later.

    The binding is a one-line text file in a hidden folder of the table, which Parquet
    readers skip.
    """
    marker = f"{table_path.rstrip('/')}/{BINDING_DIR}"
    bound = bound_checkpoint(spark, table_path)
    if bound is not None:
        if bound != checkpoint:
            raise CheckpointMismatch(f"{table_path} is bound to checkpoint {bound!r}, not {checkpoint!r}")
        return
    spark.createDataFrame([(checkpoint,)], "value string").coalesce(1).write.mode("overwrite").text(marker)


@dataclass
class BatchWrite:
    batch_id: int
    empty: bool


def overwrite_batch(rows: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``rows`` as all that the table at ``path`` holds of a batch, even if there are none."""
    rows.drop("batch_id").write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def ensure_partitioned(spark: SparkSession, schema: StructType | str, partitions: list[str], path: str) -> None:
    """An empty table at ``path`` if there is nothing yet, so that readers find one."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)


def _held_dates(spark: SparkSession, path: str, batch_id: int, schema: StructType, date: str) -> set[str]:
    """Date folders that hold the batch already; only a rewritten batch has any."""
    folders = f"{path}/{date}=*/batch_id={int(batch_id)}"
    try:
        return _dates(spark.read.schema(schema).option("basePath", path).parquet(folders), date)
    except AnalysisException as error:
        if is_missing(error):
            return set()
        raise


def _dates(rows: DataFrame, date: str) -> set[str]:
    return {r[0] for r in rows.select(F.col(date).cast("string")).distinct().collect()}


def replace_dated_batch(rows: DataFrame, path: str, batch_id: int, schema: StructType, date: str = "event_date") -> set[str]:
    """Write ``rows`` as all that a table partitioned by (``date``, ``batch_id``) holds of a batch.

    Dates that the batch held before and that the new rows lack are left empty, and returned as text.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    earlier = _held_dates(spark, path, batch_id, schema, date)
    partitions = [date, "batch_id"]
    (
        rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .select(*schema.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )
    if not earlier:
        return earlier
    emptied = earlier - _dates(rows, date)
    nothing = spark.createDataFrame([], schema).drop(*partitions)
    for day in sorted(emptied):
        nothing.write.mode("overwrite").parquet(f"{path}/{date}={day}/batch_id={int(batch_id)}")
    return emptied


def write_ride_batch(
    rides: DataFrame,
    batch_id: int,
    fact_path: str,
    rejects_path: str,
    cache: bool = True,
) -> BatchWrite:
    """Check one batch of cleaned rides and write it to the fact table and the rejects.

    Columns other than the six ride fields (for example ``msg_partition`` and
    ``msg_offset``) are kept in the rejects so that a refused message can be traced.
    Whatever the batch id held before is replaced, also dates that the new rows lack; an
    empty batch leaves none. Rides without an ``ingested_at`` are stored with a null arrival time.
    A write error propagates, so a streaming batch fails and is replayed rather than committed
    without its rows.
    """
    spark = rides.sparkSession
    extra = [c for c in rides.columns if c not in FACT_COLUMNS]
    if ARRIVAL not in rides.columns:
        rides = rides.withColumn(ARRIVAL, F.lit(None).cast("timestamp"))
    checked = with_checks(rides).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    if cache:
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ensure_partitioned(spark, FACT_SCHEMA, FACT_PARTITIONS, fact_path)
        empty = checked.isEmpty()
        stored = stored_rows(checked).select(*FACT_COLUMNS)
        # Sorted by timestamp text inside each partition's files, so Parquet min/max
        # statistics let time-range reads skip files; the writer sorts by the partition
        # columns anyway, so this only extends that sort.
        # Rebalanced by date first: small dates get one file each, large ones are split over tasks.
        stored = stored.hint("rebalance", "event_date").sortWithinPartitions(*FACT_PARTITIONS, "event_timestamp")
        replace_dated_batch(stored, fact_path, batch_id, FACT_SCHEMA)
        rejects = rejected_rows(checked).select(*extra, *RIDE_FIELDS, "reasons", "batch_id")
        overwrite_batch(rejects, rejects_path, batch_id)
        return BatchWrite(int(batch_id), empty)
    finally:
        if cache:
            checked.unpersist()


def rejects_schema(extra: list[str] | None = None) -> str:
    """DDL of the rejects table; ``extra`` names leading message columns."""
    lead = {"msg_partition": "int", "msg_offset": "bigint", "payload_id": "bigint"}
    cols = [f"{c} {lead.get(c, 'string')}" for c in (extra or [])]
    cols += [
        "ride_id string",
        "driver_id int",
        "client_id int",
        "status string",
        "fare_amount float",
        "event_timestamp string",
        "reasons array<string>",
        "batch_id bigint",
    ]
    return ", ".join(cols)


def read_rejects(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    """The rejects table written next to a fact table."""
    return spark.read.schema(rejects_schema(extra)).parquet(path)


def append_rides_jdbc(
    rides: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> DataFrame:
    """Check cleaned rides and append those that pass to an external SQL table over JDBC.

    Each task inserts its rows in batches of ``batch_size``. Unlike the Parquet fact
    table this append is at-least-once: a replayed micro-batch is inserted again. The
    refused rows are returned for the caller to quarantine. Not exercised here: no
    database is available.
    """
    checked = with_checks(rides)
    writer = (
        stored_rows(checked)
        .select(*RIDE_FIELDS)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(int(batch_size)))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    return rejected_rows(checked)
