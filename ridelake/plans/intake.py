"""From posted ride bodies to the revenue mart in one job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.parsing import filter_positive_fare, parse_events
from ridelake.operators.revenue import revenue_by_driver_day
from ridelake.sinks.mart import upsert_revenue
from ridelake.sources.tables import read_fact_table
from ridelake.streaming.ingest import ingest_batch
from ridelake.streaming.intake import IntakeMismatch, IntakePaths, intake_batch, read_intake_rejects, read_published


@dataclass(frozen=True)
class Whereabouts:
    """Where the bodies of a batch ended up."""

    posted: int
    refused: int
    dropped: int
    rejected: int
    stored: int


def intake_to_mart(payloads: DataFrame, root: str, batch_id: int = 0) -> Whereabouts:
    """Validate posted bodies, publish and store their rides, and refresh the mart for every date they fall on.

    Everything lies under ``root``: ``topic``, ``rejects`` and ``verdicts`` of the intake, ``fact``,
    ``fact_rejects`` and ``mart``. Each body is refused at intake, dropped for its fare, rejected by the fact
    table's checks, or stored; if the counts don't add up, the job fails before it writes the mart. A run
    under the same batch id replaces the earlier one.
    """
    spark, root = payloads.sparkSession, root.rstrip("/")
    paths = IntakePaths.under(root)
    intake_batch(payloads, paths, batch_id)
    topic = _of_batch(read_published(spark, paths), batch_id).select("value")
    ingest_batch(topic, f"{root}/fact", f"{root}/fact_rejects", batch_id)
    ended = _whereabouts(spark, payloads, topic, root, batch_id)
    if ended.refused + ended.dropped + ended.rejected + ended.stored != ended.posted:
        raise IntakeMismatch(f"batch {batch_id}: {ended}")
    rides = read_fact_table(spark, f"{root}/fact")
    dates = _of_batch(rides, batch_id).select(F.col("event_date").alias("calc_date"))
    upsert_revenue(spark, f"{root}/mart", revenue_by_driver_day(rides, dates), label=f"intake batch {batch_id}")
    return ended


def _of_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.where(F.col("batch_id") == F.lit(int(batch_id)))


def _whereabouts(spark: SparkSession, payloads: DataFrame, topic: DataFrame, root: str, batch_id: int) -> Whereabouts:
    published, passed = topic.count(), filter_positive_fare(parse_events(topic)).count()
    refused = _of_batch(read_intake_rejects(spark, IntakePaths.under(root)), batch_id).count()
    rejected = _of_batch(spark.read.schema("batch_id bigint").parquet(f"{root}/fact_rejects"), batch_id).count()
    stored = _of_batch(read_fact_table(spark, f"{root}/fact"), batch_id).count()
    return Whereabouts(payloads.count(), refused, published - passed, rejected, stored)
