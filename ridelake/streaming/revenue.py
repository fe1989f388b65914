"""The revenue stream: keeps the mart current with every micro-batch of the ride topic.

Each micro-batch is summed to one row per driver and event date. These figures are stored by
(``calc_date``, ``batch_id``), where a replayed batch replaces its own, and the mart's rows of the
dates concerned are then the sums over all batches. So a batch never counts twice, whenever the
stream stops, and late rides add to their date without a nightly run. What is read again for a
micro-batch are the figures of its dates, not their rides.

The stream owns its mart: it replaces all rows of a date that it has rides for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.money import narrow_count
from ridelake.functions.schema import MART_PARTITION, MART_SCHEMA, MONEY
from ridelake.operators.checks import stored_rows, with_checks
from ridelake.operators.revenue import revenue_by_driver_day
from ridelake.sinks.fact_table import bind_checkpoint, replace_dated_batch
from ridelake.sinks.mart import ensure_mart, write_mart_partitions
from ridelake.sources.tables import read_dates
from ridelake.streaming import apply_trigger
from ridelake.streaming.ingest import cleaned_rides

FIGURES_SCHEMA = T.StructType([*MART_SCHEMA.fields, T.StructField("batch_id", T.LongType(), True)])


def add_revenue_batch(rides: DataFrame, batch_id: int, figures_path: str, mart_path: str) -> None:
    """Store what a batch of cleaned rides adds per driver and date, and bring the mart's dates up to date.

    Only rides that the fact table's checks accept count. The same batch id replaces what it added before.
    """
    spark = rides.sparkSession
    new = revenue_by_driver_day(stored_rows(with_checks(rides))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        emptied = replace_dated_batch(new, figures_path, batch_id, FIGURES_SCHEMA, MART_PARTITION)
        days = {row[0] for row in new.select(MART_PARTITION).distinct().collect()}
    finally:
        new.unpersist()
    emptied = {dt.date.fromisoformat(day) for day in emptied}
    ensure_mart(spark, mart_path)
    for day in sorted(emptied):
        nothing = spark.createDataFrame([], MART_SCHEMA).drop(MART_PARTITION)
        nothing.write.mode("overwrite").parquet(f"{mart_path.rstrip('/')}/{MART_PARTITION}={day}")
    write_mart_partitions(summed_figures(spark, figures_path, days | emptied), mart_path)


def summed_figures(spark: SparkSession, figures_path: str, days: set[dt.date]) -> DataFrame:
    """The mart's rows of some dates: each driver's figures summed over all batches."""
    figures = read_dates(spark, figures_path, days, FIGURES_SCHEMA, MART_PARTITION)
    return figures.groupBy("driver_id", MART_PARTITION).agg(
        narrow_count(F.sum("total_rides")).alias("total_rides"), F.sum("total_revenue").cast(MONEY).alias("total_revenue")
    )


def start_revenue(
    messages: DataFrame,
    figures_path: str,
    mart_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start keeping the mart at ``mart_path`` current from a streaming frame of messages.

    ``after_write`` runs once a batch is in the mart and before Spark commits it.
    """
    if not checkpoint:
        raise ValueError("the revenue stream needs a checkpoint path")
    bind_checkpoint(messages.sparkSession, figures_path, checkpoint)
    ensure_mart(messages.sparkSession, mart_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_revenue_batch(batch, batch_id, figures_path, mart_path)
        if after_write is not None:
            after_write(batch_id)

    writer = cleaned_rides(messages).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()
