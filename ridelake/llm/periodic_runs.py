"""Runs of words that repeat with a period, found through string synchronising sets.

A run is a stretch of consecutive words with smallest period q and at least two periods long, which no
neighbouring word extends. At the scale t = 1, 2, 4, ... positions are selected by a hash of the t words from
there: a position is in the set if the lowest hash among itself and the next t positions is its first or last.
So two places with the same next 2t words are both selected or both not, and each stretch of t positions has
one. A run with a period from 3t to 6t therefore has two selected positions one period apart whose next 2t words
agree. Such pairs propose periods, and extending the agreement both ways gives the run or refutes it.

Where t words have themselves a period of t/3 or less, hashes repeat and say nothing. Those regions lie in runs
that smaller scales have found; they are left out of the selection. Periods 1 and 2 are found by comparing
neighbours.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.vocabulary import slices

SHORTEST = 12
#: Texts of about this length are searched at once.
SLICE_CHARACTERS = 2_000_000
_NEVER = np.uint64(2**64 - 1)
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(column[chosen] for column in self))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def stretch_hashes(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """For k = 0, 1, ... the hash of the 2^k ids from each position, up to the ``longest`` stretch."""
    levels = [_mixed(ids.astype(np.uint64) + np.uint64(1))]
    while 2 << (len(levels) - 1) <= longest:
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(_mixed(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]))
    return levels


def _extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> Runs:
    """The longest stretches around ``at`` in which each id equals the one a period later."""
    start, end = at.copy(), at + period
    for k in reversed(range(len(levels))):
        size, hashes = 1 << k, levels[k]
        inside = np.flatnonzero(end + size <= len(levels[0]))
        grown = inside[hashes[end[inside]] == hashes[end[inside] - period[inside]]]
        end[grown] += size
        inside = np.flatnonzero(start >= size)
        grown = inside[hashes[start[inside] - size] == hashes[start[inside] - size + period[inside]]]
        start[grown] -= size
    return Runs(start, end, period)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, _NEVER)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_begin = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_end[: len(values) - width + 1], from_begin[width - 1 : len(values)])


def _periodic(found: Runs, size: int, positions: int) -> np.ndarray:
    """Whether the ``size`` ids from each position have a period of a third of that or less."""
    own = found.where((3 * found.period <= size) & (found.end - found.start >= size))
    edges = np.bincount(own.start, minlength=positions + 1)[: positions + 1]
    edges = edges - np.bincount(own.end - size + 1, minlength=positions + 1)[: positions + 1]
    return np.cumsum(edges[:positions]) > 0


def _proposed(levels: list[np.ndarray], k: int, found: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected positions at scale 2^k with the same context: the first one's place and their distance."""
    size, hashes = 1 << k, levels[k]
    hashes = np.where(_periodic(found, size, len(hashes)), _NEVER, hashes)
    lowest = _lowest(hashes, size + 1)
    chosen = np.flatnonzero((lowest != _NEVER) & ((lowest == hashes[: len(lowest)]) | (lowest == hashes[size:])))
    context, places, periods = levels[k + 1][chosen], [], []
    for step in range(1, len(chosen)):
        distance = chosen[step:] - chosen[:-step]
        if distance.min() >= 6 * size:
            break
        agreeing = (distance >= 3 * size) & (distance < 6 * size) & (context[step:] == context[:-step])
        places.append(chosen[:-step][agreeing])
        periods.append(distance[agreeing])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def find_runs(ids: np.ndarray, longest: int) -> Runs:
    """All runs of at least two periods in a row of ids, by start and then period.

    Stretches that may not hold a common run are set apart by ids that occur once; none is longer than ``longest``.
    """
    levels = stretch_hashes(ids, longest)
    found = Runs(*(np.zeros(0, np.int64) for _ in range(3)))
    for k in range(-1, len(levels) - 1):
        if k < 0:
            pairs = [(np.flatnonzero(ids[q:] == ids[:-q]), q) for q in (1, 2) if len(ids) > q]
            at = np.concatenate([found.start, *(places for places, _ in pairs)])
            period = np.concatenate([found.start, *(np.full(len(places), q) for places, q in pairs)])
        elif 6 << k > longest:
            break
        else:
            at, period = _proposed(levels, k, found)
        new = _extended(levels, at, period)
        new = new.where(new.end - new.start >= 2 * new.period)
        found = Runs(*map(np.concatenate, zip(found, new)))
    # The same stretch is also found with multiples of its smallest period.
    order = np.lexsort((found.period, found.end, found.start))
    found = found.where(order)
    first = np.ones(len(order), bool)
    first[1:] = (found.start[1:] != found.start[:-1]) | (found.end[1:] != found.end[:-1])
    found = found.where(first)
    return found.where(np.lexsort((found.period, found.start)))


def collapse(texts: list[str], shortest: int = SHORTEST) -> tuple[list[Runs], list[str]]:
    """Each text's runs of at least ``shortest`` words, and its words without a run's repetitions.

    Words are separated by ASCII white space and numbered from 0. What is left out are the words that some run
    contains after its first period; the others are joined by one space.
    """
    known: dict[bytes, int] = {}
    words = [text.encode().split() for text in texts]
    ends = np.cumsum([len(own) + 1 for own in words])
    ids = np.fromiter((known.setdefault(w, len(known)) for own in words for w in (*own, b" %d" % len(known))), np.int64, ends[-1])
    found = find_runs(ids, max(map(len, words)))
    found = found.where(found.end - found.start >= shortest)
    edges = np.bincount(found.start + found.period, minlength=ends[-1] + 1) - np.bincount(found.end, minlength=ends[-1] + 1)
    kept = np.cumsum(edges) == 0
    runs, collapsed = [], []
    bounds = np.searchsorted(found.start, [0, *ends])
    for own, end, first, last in zip(words, ends, bounds, bounds[1:]):
        begin = end - len(own) - 1
        runs.append(Runs(found.start[first:last] - begin, found.end[first:last] - begin, found.period[first:last]))
        collapsed.append(b" ".join(compress(own, kept[begin : end - 1]) if last > first else own).decode())
    return runs, collapsed


def periodic_runs(text: Column | str, shortest: int = SHORTEST) -> Column:
    """A struct of each text's ``runs`` (start, length, period, by start and then period) and its ``collapsed`` text.

    A null text has no words: no runs and an empty text.
    """

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for part in slices([t or "" for t in texts.to_pylist()], SLICE_CHARACTERS):
            for own, out in zip(collapse(part, shortest), (runs, collapsed)):
                out.extend(own)
        columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*((r.start, r.end - r.start, r.period) for r in runs))]
        flat = pa.StructArray.from_arrays([pa.array(c) for c in columns or [np.zeros(0, np.int64)] * 3], fields=list(_RUN))
        ends = pa.array(np.cumsum([0, *(len(r.start) for r in runs)], dtype=np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, flat), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return search(text)


def run_digests(documents: DataFrame) -> DataFrame:
    """For each document the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    Among runs of equal length the one with the smallest start and then period counts as the longest.
    ``exponent_milli`` is how often its period fits, in thousandths. Without a run these are null.
    """
    found = documents.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("a"), (-r.period).alias("b"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("best.a")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.b")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.b")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", "lines"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
