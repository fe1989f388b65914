"""Uniform shuffle of rows into shards of exact size, driven by a drawn communication matrix.

How many rows go from each partition to each shard is drawn first, from the same law that a
full random permutation would give (multivariate hypergeometric). Each partition then permutes
its own rows and deals them out by those counts, one exchange moves them, and every shard
permutes what it received.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.workspace import materialize

#: Rows that get their final places together; a shard has as many such cells as it needs.
CELL_ROWS = 1000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's number in its lower 33 bits


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Shard sizes differ by one at most, and every assignment of rows to places is equally
    likely. Nulls and repeated rows are placed like any other; an empty input gives an empty
    result. Columns of the input that are named shard or slot are replaced.

    Only the row count of each partition reaches the driver, which draws partitions x shards
    counts. The input is checkpointed, so a task that runs again deals its rows out as before.
    """
    spark = rows.sparkSession
    fixed = materialize(
        rows.select(
            F.struct("*").alias("row"),
            F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
        )
    )
    found = fixed.select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    sizes = {r["part"]: r["count"] for r in found}
    total = sum(sizes.values())
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([sizes[p] for p in sorted(sizes)], capacities, seed)
    bounds = [{"part": p, "upto": np.cumsum(m).tolist()} for p, m in zip(sorted(sizes), matrix)]
    deal = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(bounds)), "array<struct<part:bigint,upto:array<bigint>>>"))
    )

    at = F.monotonically_increasing_id()
    permuted = fixed.sortWithinPartitions("draw").withColumn("at", at)
    cells = max(1, -(-total // (shards * CELL_ROWS)))
    again = F.xxhash64(F.lit(seed + 1), "draw")
    placed = (
        permuted.withColumn("part", F.shiftright("at", _LOCAL_BITS))
        .withColumn("rank", F.col("at").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .join(deal, "part")
        .select(
            "row",
            F.size(F.filter("upto", lambda upto: upto <= F.col("rank"))).alias("shard"),
            F.pmod(again, F.lit(cells)).alias("cell"),
            F.xxhash64(F.lit(seed + 2), "draw").alias("order"),
        )
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "cell").count()
        .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "cell").orderBy("order")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    return (
        placed.join(starts, ["shard", "cell"])
        .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
        .select(*[F.col("row").getField(c).alias(c) for c in kept], "shard", "slot")
    )


def communication_matrix(sizes: list[int], capacities: list[int], seed: int) -> list[list[int]]:
    """Row counts from each partition to each shard, as a uniform permutation would have them."""
    rng, left, matrix = np.random.default_rng(seed), list(capacities), []
    for size in sizes:
        counts, open_places = [], sum(left)
        for places in left:
            drawn = _hypergeometric(rng, places, open_places - places, size)
            counts.append(drawn)
            open_places -= places
            size -= drawn
        left = [a - b for a, b in zip(left, counts)]
        matrix.append(counts)
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    if good + bad < 10**9:  # numpy's own limit
        return int(rng.hypergeometric(good, bad, sample))
    share = sample / (good + bad)
    while True:  # two binomials that happen to sum to the sample follow the same law
        a, b = rng.binomial(good, share, 4096), rng.binomial(bad, share, 4096)
        hits = np.flatnonzero(a + b == sample)
        if hits.size:
            return int(a[hits[0]])


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
