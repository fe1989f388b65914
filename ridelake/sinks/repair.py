"""Repairs of the stored fact table: rides stored more than once, and rides that only the archive holds.

Run them while no stream or load is writing to the table. Both repeat safely: a second run finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.dates import with_event_date
from ridelake.functions.schema import ARRIVAL, FACT_SCHEMA, RIDE_FIELDS
from ridelake.operators.audits import copy_fingerprint
from ridelake.operators.checks import stored_rows, with_checks
from ridelake.operators.parsing import parse_and_clean
from ridelake.sinks.fact_table import replace_dated_batch
from ridelake.sources.tables import read_fact_table
from ridelake.workspace import materialize


def first_stored(rides: DataFrame) -> DataFrame:
    """One row for each group of rides that agree in all six ride fields: the copy stored first.

    That is the one with the earliest ``ingested_at`` and then the smallest ``batch_id``; unknown ones come
    last. Its columns stay unchanged. Null equals null and NaN equals NaN. One aggregation, so copies are
    merged within each task before the shuffle.
    """
    order = [c for name in (ARRIVAL, "batch_id") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    # The fare comes along because grouping may change how a zero or NaN is written.
    others = [c for c in rides.columns if c not in (*RIDE_FIELDS, ARRIVAL, "batch_id")] + ["fare_amount"]
    first = rides.groupBy(*RIDE_FIELDS).agg(F.min(F.struct(*order, *others)).alias("_first"))
    keys = set(RIDE_FIELDS) - {"fare_amount"}
    return first.select(*[c if c in keys else F.col(f"_first.{c}").alias(c) for c in rides.columns])


def deduplicate_rides(spark: SparkSession, path: str, partitions: list[str]) -> int:
    """Rewrite the fact table at ``path`` so that each ride event is stored once. Returns the dates rewritten.

    ``partitions`` are the table's partition columns, the event date first. Copies share their event date, so
    only dates with a repeated fingerprint are read in full and rewritten. Their new rows are written to the
    shared checkpoint folder before the table is touched.
    """
    table, date = spark.read.parquet(path), partitions[0]
    prints = table.groupBy(date, copy_fingerprint().alias("_print")).agg(F.count(F.lit(1)).alias("copies"))
    days = [row[0] for row in prints.where("copies > 1").select(date).distinct().collect()]
    if not days:
        return 0
    known = [day for day in days if day is not None]
    affected = table.where(F.col(date).isin(known) | (F.col(date).isNull() if None in days else F.lit(False)))
    kept = materialize(first_stored(affected))
    emptied = affected.select(*partitions).distinct().subtract(kept.select(*partitions).distinct()).collect()
    (
        kept.hint("rebalance", *partitions)
        .sortWithinPartitions(*partitions, "event_timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )
    nothing = spark.createDataFrame([], table.schema).drop(*partitions)
    for part in emptied:
        folders = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if part[c] is None else part[c]}" for c in partitions]
        nothing.write.mode("overwrite").parquet("/".join([path.rstrip("/"), *folders]))
    return len(days)


def archive_gaps(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Rides that ``archived`` holds more often than ``stored``, with both counts.

    A ride is its six fields together. Both sides are counted in one aggregation over their union, so a
    ride that occurs very often reaches the shuffle as one row per task.
    """
    sides = [
        rides.select(*RIDE_FIELDS, F.lit(a).alias("in_archive"), F.lit(1 - a).alias("in_table"))
        for rides, a in ((archived, 1), (stored, 0))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy(*RIDE_FIELDS).agg(
        F.sum("in_archive").alias("archived"), F.sum("in_table").alias("stored")
    )
    return counts.where(F.col("archived") > F.col("stored"))


def repair_archive_gaps(lines: DataFrame, fact_path: str) -> DataFrame:
    """Append the copies of rides that the archive holds and the fact table lacks; returns the gaps found.

    ``lines`` are archive lines in a column ``value``, parsed, cleaned and checked as by the ingest. The
    copies get a batch id of their own below all others, as streams count up from 0. Their arrival time is unknown.
    """
    spark = lines.sparkSession
    fact = read_fact_table(spark, fact_path)
    gaps = materialize(archive_gaps(stored_rows(with_checks(parse_and_clean(lines))), fact))
    if not gaps.isEmpty():
        lowest = fact.agg(F.min("batch_id")).first()[0]
        copies = F.explode(F.sequence(F.lit(1), F.col("archived") - F.col("stored"))).alias("copy")
        missing = with_event_date(gaps.select(*RIDE_FIELDS, copies)).withColumn(ARRIVAL, F.lit(None).cast("timestamp"))
        replace_dated_batch(missing, fact_path, min(lowest or 0, 0) - 1, FACT_SCHEMA)
    return gaps
