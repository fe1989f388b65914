"""Physical layout of stored rides: date partitions, time-sorted files, and compaction.

A time-ordered write range-partitions rides by ``(event_date, event_timestamp)`` before
writing, so each task holds one contiguous slice of time: a hot date is split over
several tasks and files, every file is sorted by timestamp text (code-point order,
nulls first), and Parquet min/max statistics let date and time-range reads skip files.

Compaction rewrites each partition into fewer, larger files. The number of files per
partition is planned from file sizes (``binaryFile`` listing, no data read) and never
exceeds its current file count; rows are dealt over a partition's files by position,
so a hot date is still written by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.dates import with_event_date

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_ROWS_PER_FILE = 5_000_000


def write_time_ordered(
    rides: DataFrame,
    path: str,
    partition: str = "event_date",
    order: str = "event_timestamp",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Store rides partitioned by event date, sorted by timestamp text within every file.

    A row id is the last range key, so rows that share a date and timestamp (a default
    or missing timestamp, or exact copies, on a large share of rows) are still spread
    over many tasks instead of forming one range; files stay sorted by timestamp. The
    id comes from the row's position in its input split, so a retried task sees the
    same ids as long as ``rides`` is read from files (its row order is then fixed).
    """
    columns = with_event_date(rides).columns
    dated = with_event_date(rides.withColumn("_row", F.monotonically_increasing_id()))
    (
        dated.repartitionByRange(
            F.col(partition).asc_nulls_first(), F.col(order).asc_nulls_first(), F.col("_row").asc()
        )
        .sortWithinPartitions(F.col(partition).asc_nulls_first(), F.col(order).asc_nulls_first())
        .select(*columns)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", int(max_rows_per_file))
        .partitionBy(partition)
        .parquet(path)
    )


def layout_order_stats(spark: SparkSession, path: str, partition: str = "event_date", order: str = "event_timestamp") -> DataFrame:
    """Per partition value: stored rows, and neighbouring rows within a file out of order.

    Rows are taken in file order (``_metadata.row_index``); a pair is out of order when
    the later timestamp text sorts before the earlier one, nulls first. The window runs
    per file, and files are bounded by ``maxRecordsPerFile``.
    """
    rows = spark.read.parquet(path).select(
        partition,
        order,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    prev = F.lag(order).over(Window.partitionBy("_file").orderBy("_row"))
    decreasing = prev.isNotNull() & (F.col(order).isNull() | (F.col(order) < prev))
    return rows.select(partition, F.when(decreasing, 1).otherwise(0).alias("_dec")).groupBy(partition).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_dec").cast("bigint").alias("out_of_order")
    )


def partition_file_stats(
    spark: SparkSession, path: str, partition: str | list[str] = "event_date"
) -> DataFrame:
    """Per partition value: data files and their total bytes, from a listing only."""
    cols = [partition] if isinstance(partition, str) else list(partition)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.groupBy(*cols).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact_partitions(
    spark: SparkSession,
    path: str,
    partition: str | list[str] = "event_date",
    order: str = "event_timestamp",
    target_file_bytes: int = TARGET_FILE_BYTES,
    only: Column | None = None,
) -> int:
    """Rewrite partitions of the Parquet table at ``path`` into fewer files; contents unchanged.

    ``partition`` names the table's partition column or columns: ``"event_date"`` for a
    date layout, ``["event_date", "batch_id"]`` for the stream's fact table, whose
    batches then keep their ids, so replaying a batch still replaces just that batch.
    ``only`` limits the rewrite to matching partitions (for example batches already
    committed by the stream). Partitions of one file are left as they are. Returns the number of files planned. Rows keep every
    column and stay in their partition; repeated rows are kept.
    """
    cols = [partition] if isinstance(partition, str) else list(partition)
    stats = partition_file_stats(spark, path, cols)
    if only is not None:
        stats = stats.where(only)
    stats = stats.select(
        *[F.col(c).alias(f"_part_{c}") for c in cols],
        F.greatest(
            F.lit(1),
            F.least(F.col("files"), F.ceil(F.col("bytes") / F.lit(int(target_file_bytes)))),
        ).cast("int").alias("_files"),
        F.col("files").alias("_held"),
    ).where(F.col("_held") > 1)
    planned = stats.agg(F.sum("_files")).first()[0] or 0
    if planned == 0:
        return 0
    # Row ids are taken on the scan itself, where row order is fixed, so a retried task
    # deals its rows to the same files.
    table = spark.read.parquet(path).withColumn("_row", F.monotonically_increasing_id())
    if only is not None:
        table = table.where(only)
    data_cols = [c for c in table.columns if c not in cols and c != "_row"]
    on = None
    for c in cols:
        cond = table[c].eqNullSafe(stats[f"_part_{c}"])
        on = cond if on is None else on & cond
    # Rows are dealt over a partition's planned files by their position in the input
    # split, so even exact copies filling most of a partition are spread evenly.
    bucket = F.pmod(F.col("_row"), F.col("_files"))
    spread = (
        table.join(stats, on, "inner")
        .withColumn("_bucket", bucket)
        .repartition(int(planned), *cols, "_bucket")
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in cols], F.col(order).asc_nulls_first())
        .select(*data_cols, *cols)
    )
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )
    return int(planned)
