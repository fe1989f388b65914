"""The archive stream: every ride message, unfiltered, to JSON Lines files by arrival day.

Spark's file sink names files uniquely and records each batch's files in its commit
log (``_spark_metadata``) once the batch's write succeeds. Readers of the archive go
through that log, so files of a batch that crashed before committing are ignored, and
a replayed batch whose files are already in the log is not written again. A failed
write fails the batch, which is replayed on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sinks.archive import DEFAULT_MAX_LINES, archive_frame
from ridelake.streaming import apply_trigger


def start_archive(
    messages: DataFrame,
    archive_path: str,
    checkpoint: str,
    max_lines: int = DEFAULT_MAX_LINES,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start archiving a streaming frame of messages."""
    if not checkpoint:
        raise ValueError("the archive stream needs a checkpoint path")
    writer = (
        archive_frame(messages)
        .writeStream.format("text")
        .option("path", archive_path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", int(max_lines))
        .partitionBy("ingest_day")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()
