"""Upkeep of a fact table while its stream goes on: compaction of committed batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schema import FACT_PARTITIONS
from ridelake.sinks.layout import TARGET_FILE_BYTES, compact_partitions
from ridelake.sources.tables import is_missing


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The latest micro-batch that the stream with this checkpoint has committed, None if there is none.

    The checkpoint's commit log has one file per committed batch, named by its id.
    """
    try:
        log = spark.read.format("binaryFile").load(f"{checkpoint.rstrip('/')}/commits")
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    return log.agg(F.max(F.regexp_extract("path", r"/([0-9]+)$", 1).try_cast("bigint"))).first()[0]


def compact_stream_table(
    spark: SparkSession, fact_path: str, checkpoint: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Merge the small files of each date and committed batch of a stream's fact table into fewer.

    Rows keep their event date and batch id, so any batch replayed later still replaces itself. Batches
    that the stream has not committed are left alone, as it may be writing them. Returns the files written.
    """
    committed = last_committed_batch(spark, checkpoint)
    if committed is None:
        return 0
    return compact_partitions(
        spark, fact_path, FACT_PARTITIONS, target_file_bytes=target_file_bytes, only=F.col("batch_id") <= F.lit(committed)
    )
