"""The ride topic as a stream (or a batch) of messages with their positions.

With a broker, messages come from Spark's Kafka source; without one, from a folder of
message files (Parquet with the message columns, or text with one value per line).
Either way the frame has the message columns ``msg_partition``, ``msg_offset``,
``msg_ts``, ``msg_key`` and ``value``, and the stream's read positions live in the
checkpoint of the query that consumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.schema import MESSAGE_SCHEMA, PAYLOAD_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the message columns."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic with Spark's Kafka source (needs the Kafka connector on the classpath).

    Useful ``options``: ``minPartitions`` splits large topic partitions over several
    tasks, so a partition holding a large share of the traffic does not become one
    slow task per micro-batch; ``maxOffsetsPerTrigger`` bounds the size of a batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_kafka_columns(reader.load())


def message_file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages from a folder of Parquet message files, read as a stream in file order.

    Each new file is read once; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)


def text_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from a folder of JSON Lines files (one value per line), as published without a broker."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder)
    return lines.select(
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("msg_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
    )


def payload_file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Intake bodies from a folder of Parquet files, read as a stream."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
