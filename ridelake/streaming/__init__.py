"""Long-running Structured Streaming jobs: ingest, raw archive, intake, and their fan-out."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def apply_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments of ``DataStreamWriter.trigger``.

    ``None`` keeps Spark's default (back-to-back micro-batches). For production, a
    ``{"processingTime": "5 minutes"}`` trigger limits small files; for bounded runs,
    ``{"availableNow": True}`` processes what is there and stops.
    """
    if trigger:
        writer = writer.trigger(**trigger)
    return writer


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a bounded (``availableNow``) query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
