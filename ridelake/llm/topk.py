"""Exact top-k search by integer inner product, with block-at-a-time pruning.

Vectors are treated as documents over as many terms as they have components. They lie in blocks of
neighbouring ids, each with its components' extremes. For a query these bound what a block can
score. Blocks are visited from the highest bound down, each scored through its own rows, until
no bound reaches the k-th score found so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_ROWS = 512
#: A task holds one shelf of vectors and one pack of queries.
SHELF_ROWS, PACK_QUERIES = 32_768, 4096
_FOUND = "query_id long, vec_id long, score long"


def quantise(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with each component x as floor(1024 * x).

    Rows without an id, without a vector or with a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector has zeros at its end."""
    return np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(len(vectors), width)


def search_shelf(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of a shelf for each query, without rows that have the query's own id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    largest = max(int(np.abs(queries).max(initial=0)), int(np.abs(rows).max(initial=0)))
    exact = np.float64 if largest**2 * rows.shape[1] < 2**53 else np.int64  # floats multiply faster
    queries, rows = queries.astype(exact), rows.astype(exact)
    firsts = np.arange(0, len(rows), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(rows, firsts), np.minimum.reduceat(rows, firsts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    found = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < best[-1]:
                break
            span = slice(firsts[block], firsts[block] + BLOCK_ROWS)
            own, scores = ids[span], (rows[span] @ query).astype(np.int64)
            kept = (own != query_id) & ((scores >= best[-1]) if len(best) == k else True)
            best_ids, best = np.append(best_ids, own[kept]), np.append(best, scores[kept])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(found, ignore_index=True)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its k highest inner products: query_id, rank from 1, vec_id, score.

    Both inputs have (vec_id, vector of integers). A query never meets rows with its own id; ties
    go to the smaller id, and there are fewer rows where there are fewer candidates. Queries are
    searched once per id; candidates that repeat an id are ranked each. Shelves of vectors meet
    packs of queries, so a task's memory does not grow with either table.
    """
    queries = queries.dropDuplicates(["vec_id"])
    shelves = -(-vectors.count() // SHELF_ROWS)
    packs = -(-queries.count() // PACK_QUERIES)
    if not shelves or not packs:
        return vectors.sparkSession.range(0).selectExpr("id query_id", "int(id) rank", "id vec_id", "id score")
    cuts = vectors.approxQuantile("vec_id", [i / shelves for i in range(1, shelves)], 0.1 / shelves) if shelves > 1 else []
    shelf = sum((F.when(F.col("vec_id") >= c, 1).otherwise(0) for c in cuts), F.lit(0))

    def search(own_vectors: pd.DataFrame, own_queries: pd.DataFrame) -> pd.DataFrame:
        if own_vectors.empty or own_queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(max(map(len, own_vectors["vector"])), max(map(len, own_queries["vector"])))
        return search_shelf(
            own_queries["vec_id"].to_numpy(), _matrix(own_queries["vector"], width),
            own_vectors["vec_id"].to_numpy(), _matrix(own_vectors["vector"], width), k,
        )

    each_pack, each_shelf = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (packs, shelves))
    left = vectors.select("vec_id", "vector", shelf.alias("shelf"), each_pack.alias("pack"))
    right = queries.select("vec_id", "vector", each_shelf.alias("shelf"), F.pmod(F.xxhash64("vec_id"), F.lit(packs)).cast("int").alias("pack"))
    found = left.groupBy("shelf", "pack").cogroup(right.groupBy("shelf", "pack")).applyInPandas(search, _FOUND)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = quantise(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)
