"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Each distinct set of word shingles gets a signature of many universal hash minima. Bands of the
signature deal the sets into buckets, where sets that are alike are likely to meet. First every
set is compared with its bucket's first one. That joins most copies, and pairs inside a component
need no further look. Buckets that still hold several components are then searched for links across
them, in cells of limited size that hold the full sets. Pairs are checked on signatures first, and
a cell returns only links that join two of its components, which leads to the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.hashing import ODD, U64, mix, word_hashes
from ridelake.workspace import materialize

SHINGLE_WORDS, LEAST_SIMILARITY = 5, 75  # percent
#: 32 bands of 4 minima miss one pair in 190,000 at a similarity of 75%, and fewer above.
BANDS, BAND_MINIMA = 32, 4
MINIMA = BANDS * BAND_MINIMA
#: Equal minima below which a pair is not looked at: 4.5 standard errors under 75%.
LEAST_EQUAL_MINIMA = 74
#: A cell holds up to about twice as many sets, and fewer if they have over 1,000 shingles each.
CELL_SETS = 1000
_FACTORS = ODD[100 : 100 + MINIMA, None].astype(np.uint32)
_TERMS = (ODD[300 : 300 + MINIMA, None] >> U64(32)).astype(np.uint32)


def shingle_set(text: str) -> np.ndarray:
    """The distinct hashed word shingles of a text, sorted.

    Words are split at ASCII white space, with A-Z in lower case. A text of fewer words than a
    shingle has is one by itself.
    """
    hashes = word_hashes(text.encode("utf-8").lower())
    n = min(len(hashes), SHINGLE_WORDS)
    if not n:
        return hashes
    codes = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        codes += hashes[i : len(hashes) - n + 1 + i] * ODD[10 + i]
    return np.unique(mix(codes, 1))


def signature(shingles: np.ndarray) -> bytes:
    """The lowest value of each of MINIMA universal hash functions over the shingles."""
    lowest = np.full(MINIMA, 2**32 - 1, np.uint32)
    keys = (shingles >> U64(32)).astype(np.uint32)
    for i in range(0, len(keys), 512):
        values = _FACTORS * keys[i : i + 512]
        values += _TERMS
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return (lowest >> np.uint32(16)).astype(np.uint16).tobytes()  # half of each is enough to compare


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, sets, signatures = [], [], []
        for text in batch["text"].fillna(""):
            own = shingle_set(text)
            sizes.append(len(own))
            sets.append(np.array([mix(own, i).sum(dtype=np.uint64) for i in (2, 3)]).tobytes())
            signatures.append(signature(own) if len(own) else None)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_id": sets, "signature": signatures})


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        linked, last, first = [], None, None
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, first = a, shingle_set(text_a)
            second = shingle_set(text_b)
            shared = len(np.intersect1d(first, second, assume_unique=True))
            linked.append(100 * shared >= LEAST_SIMILARITY * (len(first) + len(second) - shared))
        yield batch.loc[linked, ["a", "b"]]


def _confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(_confirm, "a long, b long")


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["doc_id"], "shingles": [shingle_set(text).tobytes() for text in batch["text"]]})


def _links_across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For the sets of each cell: links (a, b) that join its components as far as any do."""
    for batch in batches:
        found = []
        for row in batch.itertuples():
            nodes, tiles, one_tile = row.nodes, row.tiles, row.x == row.y
            minima = np.frombuffer(b"".join(row.signatures), np.uint16).reshape(-1, MINIMA)
            bands = minima.view(np.uint64)  # the four minima of a band as one number
            sets = [np.frombuffer(x, np.uint64) for x in row.sets]
            values, codes = np.unique(np.concatenate(sets), return_inverse=True)
            codes = np.split(codes, np.cumsum([len(own) for own in sets])[:-1])
            group, is_own = np.array(row.labels), np.zeros(len(values), bool)
            for i in range(len(nodes) - 1):
                others = np.flatnonzero((group[i + 1 :] != group[i]) & (one_tile | (tiles[i + 1 :] != tiles[i]))) + i + 1
                others = others[np.count_nonzero(minima[others] == minima[i], axis=1) >= LEAST_EQUAL_MINIMA]
                # A pair that shares several buckets is looked at in the first of them.
                others = others[(bands[others] == bands[i]).argmax(axis=1) == row.band]
                is_own[codes[i]] = True
                for j in others:
                    if group[j] != group[i]:
                        shared = np.count_nonzero(is_own[codes[j]])
                        if 100 * shared >= LEAST_SIMILARITY * (len(codes[i]) + len(codes[j]) - shared):
                            found.append((nodes[i], nodes[j]))
                            group[group == group[j]] = group[i]
                is_own[codes[i]] = False
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of (doc_id, text).

    Documents are linked if their sets of five-word shingles are similar by 75% or more;
    component_id is the smallest id that links lead to, and only that document is kept. A
    document without words is linked with nothing. Rows with a null id have no component
    and are kept. Ids should be unique: rows that share one are compared by each of their texts.
    """
    sketches = materialize(documents.select("doc_id", "text").mapInPandas(_sketch, "doc_id long, n_shingles long, set_id binary, signature binary"))
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")
    )
    width = 2 * BAND_MINIMA
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS)])
    buckets = sets.select("node", "size", F.posexplode(bands).alias("band", "bucket"))
    members = materialize(buckets.select("node", "bucket").join(_crowded(buckets), "bucket"))

    stars = members.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_confirmed(stars, documents))
    labels = connected_components(links)
    members = materialize(_in_mixed_buckets(members, labels))
    mixed = members.select(F.col("node").alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").dropna().join(mixed, "doc_id", "left_semi")
    profiles = texts.mapInPandas(_full_sets, "node long, shingles binary").join(sets.select("node", "signature"), "node")
    found = materialize(_across_components(members, profiles))
    if not found.isEmpty():
        labels = connected_components(links.union(found))

    component = F.coalesce("component", "node")
    by_set = sets.select("set_id", "node").join(labels, "node", "left").select("set_id", component.alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _crowded(buckets: DataFrame) -> DataFrame:
    """Buckets of several sets, with their first set and load. Of those with the same sets only the first band's stays."""
    load = F.greatest(F.count("*"), F.sum("size") / 1000) / CELL_SETS
    same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"sets_{i}") for i in range(2)]
    found = buckets.groupBy("bucket").agg(
        F.min("band").alias("band"), F.min("node").alias("first"), load.alias("load"), F.count("*").alias("n"), *same
    )
    lowest = F.min(F.struct("band", "bucket", "first", "load")).alias("lowest")
    return found.where("n > 1").groupBy("n", "sets_0", "sets_1").agg(lowest).select("lowest.*")


def _in_mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, each with its component as ``label``."""
    labelled = members.join(labels, "node", "left").select(
        "bucket", "band", "load", "node", F.coalesce("component", "node").alias("label")
    )
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return labelled.join(mixed.select("bucket"), "bucket")


def _across_components(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Links (a, b) between sets that share a bucket but no component."""
    tiles = F.ceil("load").cast("int")
    tile = F.pmod(F.xxhash64("node"), tiles).cast("int")
    other = F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other")  # every tile meets every other
    cells = members.select("bucket", "band", "node", "label", tile.alias("tile"), other).withColumns(
        {"x": F.least("tile", "other"), "y": F.greatest("tile", "other")}
    )
    # A cell holds two tiles at most, so its lists are short.
    lists = {"nodes": "node", "labels": "label", "tiles": "tile", "signatures": "signature", "sets": "shingles"}
    listed = cells.join(profiles, "node").groupBy("bucket", "band", "x", "y").agg(
        *[F.collect_list(column).alias(name) for name, column in lists.items()]
    )
    return listed.drop("bucket").mapInPandas(_links_across, "a long, b long")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
