"""Packing of tokenised documents into as few fixed-length training sequences as possible.

An instance of this packing problem is just how many pieces of each length there are, so the plan
is made on that histogram, whose size depends on the sequence length alone. Sets that provably
dominate every alternative are fixed first, which shrinks the instance; best-fit decreasing packs
the remainder. Spark then gives each piece its place in the plan by its number among the pieces
of its length.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from ridelake.llm.vocabulary import load_tokenizer, tokenizer_file
from ridelake.workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: How byte-level tokenizers split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


@lru_cache(maxsize=2)
def _encoding(path: str) -> Encoding:
    """The byte-level tokenizer of a file, to run several times faster than its own library does.

    The tokens' numbers must follow the order of their merges.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # In the file, bytes that print stand for themselves; the others follow from character 256 on.
    printing = [b for b in range(256) if chr(b).isprintable() and b != 32]
    byte_of = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printing}))}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode_text(text: str, path: str) -> bytes:
    """Token ids of a text by a byte-level tokenizer, as little-endian unsigned 32-bit numbers."""
    try:
        ids = _encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of millions of spaces exceeds its stack
        ids = np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()


def token_ids(text: Column | str, end: int | None = None, vocabulary: str = "byte_bpe_50k.json", folder: str | None = None) -> Column:
    """Token ids of each text as binary, followed by ``end`` if given; a null text is empty."""
    ending = b"" if end is None else np.array([end], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        path = tokenizer_file(vocabulary, folder)
        return pd.Series([encode_text(t or "", path) + ending for t in texts], dtype=object)

    return encode(text)


def cut_pieces(tokenised: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each row's ``ids``: its other columns, piece, start, length and the piece's ids.

    Rows of at most ``capacity`` ids stay whole. Longer ones are cut into full pieces, with what
    is left over in front. A row without ids gives no piece.
    """
    n = F.floor(F.octet_length("ids") / 4)
    first = F.when(n == 0, 0).otherwise((n - 1) % capacity + 1)
    own = [c for c in tokenised.columns if c.lower() not in ("ids", "piece", "start", "length", "first", "total")]
    cut = tokenised.withColumns({"total": n, "first": first}).where("total > 0").select(
        *own, "ids", "first", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / capacity).cast("int"))).alias("piece")
    )
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity)
    return cut.select(
        *own, "piece", start.cast("long").alias("start"), length.cast("long").alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with ``sequence_id`` and ``offset``, its place in that sequence.

    Needs a ``length`` from 1 to ``capacity``. Places in a sequence are gapless from 0. Repeated
    pieces are packed each on its own; an empty input gives an empty result. Columns of the
    input named sequence_id or offset are replaced.

    The driver sees one count per length. The plan it sends back has a row for each length
    in each pattern, so its size depends on ``capacity`` and not on the input.
    """
    own = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    fixed = materialize(
        pieces.select(F.struct(*own).alias("row"), F.col("length").alias("size"), F.monotonically_increasing_id().alias("at"))
    ).withColumn("part", F.shiftright("at", _LOCAL_BITS))
    counts = materialize(fixed.groupBy("size", "part").count())
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    plan = pieces.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(places(plan_patterns(histogram, capacity)))),
                             "array<struct<size:bigint,from:bigint,upto:bigint,each:bigint,sequence:bigint,begin:bigint>>"))
    )
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("size", "part").orderBy("at")
    numbered = fixed.join(before, ["size", "part"]).withColumn("number", F.col("before") + F.row_number().over(within) - 1)
    in_plan = (numbered["size"] == plan["size"]) & (numbered["number"] >= plan["from"]) & (numbered["number"] < plan["upto"])
    turn = F.col("number") - F.col("from")
    return numbered.join(F.broadcast(plan), in_plan).select(
        "row.*",
        (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("begin") + turn % F.col("each") * numbered["size"]).alias("offset"),
    )


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Patterns (a multiset of lengths that share a sequence) and how many sequences follow each.

    Best-fit decreasing packs what the reduction leaves. Two other plans are made as well, and the one with the
    fewest sequences is taken: best-fit decreasing of everything, and filling one sequence after another.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in histogram.items():
        left[size] = n
    rest = left.copy()
    fixed = reduce_instance(rest, capacity)
    plans = [fixed + best_fit_decreasing(rest, capacity), best_fit_decreasing(left, capacity), fixed + _fill(rest, capacity)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _use(left: np.ndarray, sizes: list[int]) -> tuple[Counter, int]:
    """Takes the pattern out of ``left`` as often as it is there."""
    pattern = Counter(sizes)
    times = min(int(left[size]) // n for size, n in pattern.items())
    for size, n in pattern.items():
        left[size] -= n * times
    return pattern, times


def reduce_instance(left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Fixes sets of up to three pieces that dominate every other set with their largest piece; ``left`` keeps the rest.

    A set dominates another if the other's pieces can take the places of its own, each place holding what fits into
    it. Then some best packing has the dominating set in a sequence of its own. As pieces only become fewer, a set that
    dominates goes on doing so.
    """
    patterns = []
    for size in range(capacity, 0, -1):
        while left[size] and (chosen := _dominating(left, size, capacity - size)):
            patterns.append(_use(left, [size, *chosen[0]]))
    return patterns


def _dominating(left: np.ndarray, size: int, room: int) -> list[list[int]]:
    """The partners that dominate all others of a piece with ``room`` next to it, in a list that is empty without any."""
    stock = left[: room + 1].copy()
    if size <= room:
        stock[size] -= 1
    fitting = np.flatnonzero(stock)
    if not fitting.size:
        return [[]]
    largest = int(fitting[-1])
    smallest = np.repeat(fitting[:3], np.minimum(stock[fitting[:3]], 3))[:3]
    if largest == room or len(smallest) == 1 or smallest[:2].sum() > room:
        return [[largest]]  # nothing has two partners that it could not replace
    if len(smallest) == 3 and smallest.sum() <= room:
        return []
    # At most two partners fit. The largest one and what fits beside it must be able to replace every pair.
    beside = [int(x) for x in fitting if x <= room - largest and (x != largest or stock[x] > 1)]
    lesser = [int(y) for i, y in enumerate(fitting) if (y if stock[y] > 1 else fitting[i + 1] if i + 1 < len(fitting) else room) <= room - y]
    return [[largest, beside[-1]]] if beside and beside[-1] >= max(lesser, default=0) else []


def best_fit_decreasing(left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Packs pieces from the longest down, each into the fullest sequence that has room, many equal ones at once."""
    open_bins: dict[int, list[tuple[Counter, int]]] = {capacity: []}
    for size in np.flatnonzero(left)[::-1].tolist():
        n = int(left[size])
        while n:
            room = min(r for r, bins in open_bins.items() if r >= size and (bins or r == capacity))
            pattern, bins = open_bins[room].pop() if open_bins[room] else (Counter(), n)
            each = min(room // size, n)
            filled = min(bins, n // each)
            if bins > filled and room < capacity:
                open_bins[room].append((pattern, bins - filled))
            open_bins.setdefault(room - each * size, []).append((pattern + Counter({size: each}), filled))
            n -= each * filled
    return [packed for room, bins in open_bins.items() for packed in bins]


def _fill(left: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Fills one sequence after another, each from the longest piece left."""
    left, patterns = left.copy(), []
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        patterns.append(_use(left, [largest, *_best_fit(left, largest, capacity - largest)]))
    return patterns


def _best_fit(left: np.ndarray, taken: int, room: int) -> list[int]:
    """Lengths that fill ``room`` as well as possible, next to one piece of length ``taken``."""
    stock, chosen = left.copy(), []
    stock[taken] -= 1
    while True:
        fitting = np.flatnonzero(stock[: room + 1])
        if not fitting.size:
            return chosen
        if fitting[0] * 2 > room:  # one more fits at most: the largest dominates
            return [*chosen, int(fitting[-1])]
        if fitting[-1] == room:
            return [*chosen, room]
        rest = room - fitting
        pairs = fitting[(stock[rest] > 0) & ((rest != fitting) | (stock[fitting] > 1))]
        if pairs.size:
            return [*chosen, int(pairs[-1]), room - int(pairs[-1])]
        triple = _exact_triple(stock, fitting, room)
        if triple:
            return [*chosen, *triple]
        size = int(fitting[-1])
        chosen.append(size)
        stock[size] -= 1
        room -= size


def _exact_triple(stock: np.ndarray, fitting: np.ndarray, room: int) -> list[int]:
    for size in fitting[::-1].tolist():
        others = fitting[fitting < size]
        rest = room - size - others
        hits = others[(rest > others) & (rest < size) & (stock[np.maximum(rest, 0)] > 0)]
        if hits.size:
            return [size, int(hits[0]), room - size - int(hits[0])]
    return []


def places(patterns: list[tuple[Counter, int]]) -> list[dict[str, int]]:
    """For each length in each pattern: which of the pieces of that length go where."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        begin = 0
        for size, each in pattern.items():
            rows.append({"size": size, "from": used[size], "upto": used[size] + each * times, "each": each, "sequence": sequence, "begin": begin})
            used[size] += each * times
            begin += size * each
        sequence += times
    return rows


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and each closed by an end mark, packed into 1,024-token sequences."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenised = documents.select("doc_id", token_ids("text", END_OF_DOCUMENT).alias("ids"))
    pieces = cut_pieces(tokenised).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
