"""The ingest stream: ride topic -> parse and clean -> date-partitioned fact table, replay-safe.

Stateless: no watermark and no streaming state, because late rides must be stored
(a watermarked aggregate would drop them); the daily job counts them when their date
is run again. Each micro-batch goes through ``write_ride_batch``, which overwrites the
batch's own partitions, so a batch replayed after a crash replaces itself. Offsets
live in the required checkpoint, and the fact table refuses a different checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.schema import ARRIVAL
from ridelake.operators.parsing import parse_and_clean
from ridelake.sinks.archive import read_archive_text
from ridelake.sinks.fact_table import bind_checkpoint, bound_checkpoint, write_ride_batch
from ridelake.streaming import apply_trigger

TRACE_COLUMNS = ("msg_partition", "msg_offset")
ARRIVED = "msg_ts"


def cleaned_rides(messages: DataFrame) -> DataFrame:
    """Parsed and cleaned rides with their place in the topic and, as ``ingested_at``, their arrival time there."""
    keep = [c for c in (*TRACE_COLUMNS, ARRIVED) if c in messages.columns]
    return parse_and_clean(messages, keep=keep).withColumnRenamed(ARRIVED, ARRIVAL)


def ingest_batch_writer(
    fact_path: str,
    rejects_path: str,
    after_write: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the ingest: write a batch, then run ``after_write``.

    ``after_write`` runs after the batch's files are written and before Spark commits
    the batch, for follow-up work; an exception there fails the batch like a crash.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_ride_batch(batch, batch_id, fact_path, rejects_path)
        if after_write is not None:
            after_write(batch_id)

    return write


def start_ingest(
    messages: DataFrame,
    fact_path: str,
    rejects_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest of a streaming frame of messages into the fact table."""
    if not checkpoint:
        raise ValueError("the ingest stream needs a checkpoint path")
    bind_checkpoint(messages.sparkSession, fact_path, checkpoint)
    writer = cleaned_rides(messages).writeStream.foreachBatch(ingest_batch_writer(fact_path, rejects_path, after_write)).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()


def ingest_batch(messages: DataFrame, fact_path: str, rejects_path: str, batch_id: int) -> None:
    """Bulk-load messages (a batch frame) with the stream's parsing, cleaning and checks.

    Loading again under the same ``batch_id`` replaces the earlier load. Streams number their
    batches from 0, so a load into a stream's table needs a negative id. The frame is
    not cached: at scale the two passes (stored rows, rejects) re-read the input
    rather than hold it all in executor memory.
    """
    if batch_id >= 0 and bound_checkpoint(messages.sparkSession, fact_path) is not None:
        raise ValueError(f"{fact_path} is written by a stream: batch id {batch_id} could be one of its own; use a negative id")
    write_ride_batch(cleaned_rides(messages), batch_id, fact_path, rejects_path, cache=False)


def replay_archive(spark, archive_path: str, fact_path: str, rejects_path: str, batch_id: int) -> None:
    """Rebuild fact rows from the raw JSON Lines archive, with the ingest's own rules.

    Each archived line is taken as one message value. For recovery or reprocessing:
    replaying under the same ``batch_id`` again replaces the earlier replay.
    """
    ingest_batch(read_archive_text(spark, archive_path).select("value"), fact_path, rejects_path, batch_id)
