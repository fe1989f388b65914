"""Hard-negative mining: for each anchor and positive, the highest-scoring rows of other labels within a margin.

Scores are exact integer inner products, found by table lookups (the method of Four Russians). For each group of
eight dimensions an anchor has a table with the sum of every subset of its eight components. A candidate's
components are packed into bit planes: one byte per group says which of its components have that bit. The byte
looks up the group's sum, groups are added, and planes are shifted by their bit's weight and added.

Anchors meet candidates in packs and blocks of limited size, so a task's memory does not grow with the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
GROUP = 8
BLOCK_ROWS, PACK_ANCHORS = 8192, 1024
#: Anchors scored at once: their tables stay in the processor's cache.
TABLE_ANCHORS = 32
_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def quantise(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with each component x as floor(256 * x).

    Rows without an id, a label or a vector, or with a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width, a multiple of eight; zeros fill them up."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, every anchor's sum over the dimensions whose bit is set."""
    groups = anchors.reshape(len(anchors), -1, GROUP)
    small = int(np.abs(anchors).max(initial=0)) * anchors.shape[1] < 2**31  # sums over all groups fit as well
    sums = np.zeros((groups.shape[1], 1 << GROUP, len(anchors)), np.int32 if small else np.int64)
    for d in range(GROUP):
        sums[:, 1 << d : 2 << d] = sums[:, : 1 << d] + groups[:, :, d].T[:, None, :]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bytes (plane, group, row): which of the group's eight components have the plane's bit, in two's complement."""
    largest = int(max(rows.max(initial=0), -1 - rows.min(initial=0)))
    planes = largest.bit_length() + 1  # the last one holds the sign
    bits = (rows[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8).reshape(planes, len(rows), -1, GROUP), axis=-1, bitorder="little")[..., 0].transpose(0, 2, 1)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products, one line for each anchor."""
    planes, found = bit_planes(rows), np.empty((len(anchors), len(rows)), np.int64)
    for first in range(0, len(anchors), TABLE_ANCHORS):
        tables = subset_sums(anchors[first : first + TABLE_ANCHORS])
        total = np.zeros((len(rows), tables.shape[2]), np.int64)
        for weight, plane in enumerate(planes):
            part = np.zeros(total.shape, tables.dtype)
            for table, looked_up in zip(tables, plane):
                part += table[looked_up]
            shifted = part.astype(np.int64) << weight
            total += -shifted if weight == len(planes) - 1 else shifted
        found[first : first + TABLE_ANCHORS] = total.T
    return found


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Each anchor's line with its scores; the rows are in order of their ids."""
    width = -(-max([1, *map(len, anchors["vector"]), *map(len, rows["vector"])]) // GROUP) * GROUP
    return zip(anchors.itertuples(), scores(_matrix(anchors["vector"], width), _matrix(rows["vector"], width)))


def _table(columns: list[str], parts: list[tuple]) -> pd.DataFrame:
    """Rows from parts whose single values hold for all rows of the part."""
    made = [np.broadcast_arrays(*part) for part in parts]
    return pd.DataFrame({c: np.concatenate([np.zeros(0, np.int64), *(m[i] for m in made)]) for i, c in enumerate(columns)})


def _parts(size: int) -> Column:
    """Parts of at most about ``size`` rows that the rows of an aggregation are dealt into."""
    return F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int")


def _meeting(rows: DataFrame, anchors: DataFrame, key: list[str], search, schema: str) -> DataFrame:
    """``search`` of each pack of anchors in each block of rows, of one value of ``key`` at a time.

    Both have the number of ``blocks`` and of ``packs`` in columns.
    """
    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        # Renewed columns tell the two sides apart where one was made from the other.
        kept = [F.col(c).alias(c) for c in frame.columns if c not in ("blocks", "packs")]
        return frame.select(*kept, place, every)

    cell = [*key, "block", "pack"]
    left, right = dealt(rows, "block", "pack"), dealt(anchors, "pack", "block")
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, schema)


def nearest_positives(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """Each anchor's ``count`` highest-scoring other rows of its own label; ties go to the smaller id."""

    def search(own: pd.DataFrame, pack: pd.DataFrame) -> pd.DataFrame:
        own, parts = own.sort_values("vec_id"), []
        ids = own["vec_id"].to_numpy()
        for anchor, line in _scored(pack, own) if len(own) and len(pack) else ():
            best = np.argsort(-line, kind="stable")[: count + 1]
            best = best[ids[best] != anchor.vec_id][:count]
            parts.append((anchor.vec_id, ids[best], line[best]))
        return _table(["anchor_id", "positive_id", "positive_score"], parts)

    # One line for each label that has anchors; Spark broadcasts them if there are few.
    sizes = rows.groupBy("label").agg(_parts(BLOCK_ROWS).alias("blocks")).join(
        anchors.groupBy("label").agg(_parts(PACK_ANCHORS).alias("packs")), "label"
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _meeting(rows.join(sizes, "label"), anchors.join(sizes, "label"), ["label"], search, _POSITIVES)
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels within a margin.

    A negative scores from ``least`` to ``most`` percent of the positive's score. Both inputs have (vec_id, label,
    vector of integers) with unique ids. There are fewer rows where fewer exist. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.
    """
    pairs = nearest_positives(rows, anchors, positives)
    wanted = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted"))
    wanted = wanted.select(F.col("anchor_id").alias("vec_id"), F.col("wanted.positive_id").alias("positives"), F.col("wanted.positive_score").alias("aims"))

    def search(own: pd.DataFrame, pack: pd.DataFrame) -> pd.DataFrame:
        own, parts = own.sort_values("vec_id"), []
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        for anchor, line in _scored(pack, own) if len(own) and len(pack) else ():
            others = np.flatnonzero(labels != anchor.label)
            others = others[np.argsort(-line[others], kind="stable")]
            falling = -100 * line[others]
            for positive, aim in zip(anchor.positives, anchor.aims):
                first, end = np.searchsorted(falling, -most * aim, "left"), np.searchsorted(falling, -least * aim, "right")
                best = others[first : min(end, first + negatives)]
                parts.append((anchor.vec_id, positive, aim, ids[best], line[best]))
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], parts)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    blocks, packs = rows.agg(_parts(BLOCK_ROWS)).first()[0], anchors.agg(_parts(PACK_ANCHORS)).first()[0]
    sizes = {"blocks": F.lit(max(blocks, 1)), "packs": F.lit(max(packs, 1))}
    found = _meeting(rows.withColumns(sizes), anchors.join(wanted, "vec_id").withColumns(sizes), [], search, _NEGATIVES)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
