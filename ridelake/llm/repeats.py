"""Removes long byte strings that occur more than once in a corpus, from every place they occur.

Every window of 400 bytes has an anchor, the position in it whose next bytes hash lowest. Equal
windows have equal bytes at their anchors, so only windows with the same anchor key need to be
compared, and there is one anchor for well over a hundred windows. Neighbouring windows with a
common anchor form a stretch.

Stretches are decided by counting hashes. One that occurs twice as a whole is repeated in full, and one whose
core, the bytes that all of its windows share, occurs in no other is unique in full. The others lie where
a repeated passage begins, ends or was edited. They are cut into parts by the windows' distance from the anchor,
and each part is decided in the same way, down to single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.hashing import U64, Prefixes, mix
from ridelake.workspace import scratch_path

WINDOW_BYTES = 400
KEY_BYTES = 48
#: How many distances from the anchor a part covers, at each step of the refinement.
PART_WINDOWS = (48, 7, 1)
PART_BYTES = 1 << 22
_PLACE = U64((1 << 24) - 1)
_STRETCH = "text_id binary, core long, whole long, first long, last long, anchor long, parent long"


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, hash, first and last window start and anchor of each stretch; a short text has none."""
    starts = len(data) - WINDOW_BYTES + 1
    if starts <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = Prefixes(data)
    places = np.arange(len(data) - KEY_BYTES + 1)
    keys = mix(hashes.of(places, places + KEY_BYTES))
    ranked = keys & ~_PLACE | places.astype(np.uint64)  # ties go to the first place
    width = WINDOW_BYTES - KEY_BYTES + 1
    padded = np.full(-(-len(ranked) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(onward[:starts], upto[width - 1 : width - 1 + starts]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], starts) - 1
    whole = mix(hashes.of(first, last + WINDOW_BYTES), 1) + (last - first).astype(np.uint64)
    return keys[anchors[first]], whole, first, last, anchors[first]


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            found = []
            for text_id, text in zip(batch["text_id"][at : at + 500], batch["text"][at : at + 500]):
                for begin in range(0, max(len(text) - WINDOW_BYTES + 1, 0), PART_BYTES):
                    data = np.frombuffer(text, np.uint8)[begin : begin + PART_BYTES + WINDOW_BYTES - 1]
                    key, whole, first, last, anchor = stretches(data)
                    found.append(pd.DataFrame({
                        "text_id": [text_id] * len(key), "core": key.view(np.int64), "whole": whole.view(np.int64),
                        "first": first + begin, "last": last + begin, "anchor": anchor + begin, "parent": 0,
                    }))
            if found:
                yield pd.concat(found, ignore_index=True)


def _parts(windows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cuts stretches, given with their bytes, into parts of ``windows`` distances from the anchor."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].map(len).to_numpy(np.int64)
            first, anchor = batch["first"].to_numpy(), batch["anchor"].to_numpy()
            hashes = Prefixes(np.frombuffer(b"".join(batch["text"]), np.uint8))
            farthest = anchor - first
            nearest = farthest - (sizes - WINDOW_BYTES)
            count = farthest // windows - nearest // windows + 1
            row = np.repeat(np.arange(len(batch)), count)
            part = (nearest // windows - np.cumsum(count) + count)[row] + np.arange(len(row))
            at = (np.cumsum(sizes) - sizes + farthest)[row]  # the anchors among all bytes
            near, far = np.maximum(nearest[row], part * windows), np.minimum(farthest[row], part * windows + windows - 1)
            # The core belongs to the part's full range, so it is the same for stretches that cover it partly.
            core = mix(hashes.of(at - part * windows, at - part * windows - windows + 1 + WINDOW_BYTES), 2) + part.astype(np.uint64)
            whole = mix(hashes.of(at - far, at - near + WINDOW_BYTES), 3) + far.astype(np.uint64)
            yield pd.DataFrame({
                "text_id": batch["text_id"].to_numpy()[row], "core": core.view(np.int64), "whole": whole.view(np.int64),
                "first": anchor[row] - far, "last": anchor[row] - near, "anchor": anchor[row], "parent": first[row],
            })

    return cut


def _decide(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches that occur twice as a whole, and one of each kind of those that share their core with others only.

    Counts are combined before they are exchanged, and stored, so that joins on a frequent hash can be split.
    """
    spark = found.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path := scratch_path(spark, name))
        return spark.read.parquet(path)

    found = stored(found, "stretches")
    one = F.min(F.struct("text_id", "first", "last", "anchor", "parent")).alias("one")
    kinds = stored(found.groupBy("core", "whole").agg(F.count("*").alias("copies"), one), "kinds")
    differing = kinds.groupBy("core").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low != high")
    repeated = found.join(kinds.where("copies > 1").select("core", "whole"), ["core", "whole"])
    return repeated, kinds.join(stored(differing.select("core"), "cores"), "core").select("one.*")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_id, start, stop) of what is covered by windows that start anywhere else too.

    ``texts`` has (text_id, text), both binary, where equal texts have equal ids. Spans may overlap.
    """
    spark = texts.sparkSession
    start = (F.col("first") - F.col("parent") + 1).cast("int")
    length = (F.col("last") - F.col("first") + WINDOW_BYTES).cast("int")
    repeated, undecided = _decide(texts.mapInPandas(_stretches, _STRETCH))
    spans, parents = [repeated], texts.dropDuplicates(["text_id"]).withColumn("parent", F.lit(0).cast("long"))
    for windows in PART_WINDOWS:
        path = scratch_path(spark, "undecided")
        parents.join(undecided, ["text_id", "parent"]).select(
            "text_id", "first", "anchor", F.substring("text", start, length).alias("text")
        ).write.parquet(path)
        cut = spark.read.parquet(path)
        repeated, undecided = _decide(cut.mapInPandas(_parts(windows), _STRETCH))
        spans, parents = [*spans, repeated], cut.select("text_id", F.col("first").alias("parent"), "text")
    every = reduce(DataFrame.union, spans)
    return every.select("text_id", F.col("first").alias("start"), (F.col("last") + WINDOW_BYTES).alias("stop")).distinct()


def _cut(text: bytes, starts: np.ndarray | None, stops: np.ndarray | None) -> tuple[bytes, int]:
    """The text without the spans, and how many separate runs they form."""
    if starts is None:
        return text, 0
    order = np.argsort(starts, kind="stable")
    starts, reached = starts[order], np.maximum.accumulate(stops[order])
    opens = np.append(True, starts[1:] > reached[:-1])
    begins, ends = starts[opens], reached[np.append(opens[1:], True)]
    kept = [text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)])]
    return b"".join(kept), len(begins)


def _without_spans(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_cut(*row) for row in zip(texts, starts, stops)], columns=["kept", "n_spans"])


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """All rows with ``kept``, the text's UTF-8 bytes without repeats, and ``n_spans``, the runs removed.

    A byte goes if a string of 400 bytes covers it that also starts anywhere else, in the same text
    or another; what is left isn't judged again. A null text counts as empty. Repeated rows are
    copies of each other. Columns named kept or n_spans are replaced.
    """
    content = F.coalesce(text, F.lit("")).cast("binary")
    identified = documents.select(F.unhex(F.md5(content)).alias("text_id"), content.alias("text"))
    spans = repeated_spans(identified).groupBy("text_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    own = [c for c in documents.columns if c.lower() not in ("kept", "n_spans")]
    rows = documents.select(F.struct(*own).alias("row"), F.unhex(F.md5(content)).alias("text_id"))
    whole = F.coalesce(F.col("row").getField(text), F.lit("")).cast("binary")
    cut = F.pandas_udf(_without_spans, "kept binary, n_spans long")
    return rows.join(spans, "text_id", "left").select("row", cut(whole, "starts", "stops").alias("cut")).select("row.*", "cut.*")


def remove_document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(documents).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
