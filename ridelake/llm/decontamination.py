"""Finds benchmark items that leaked into training documents.

The items form a BM25 index of word shingles, and every document is a query against it. Block
maxima bound what a block of index entries can score for a document; documents that reach no block
are skipped, which loses nothing. What is retrieved is then verified on the words themselves.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.hashing import ODD
from ridelake.llm.vocabulary import slices

SHINGLE_WORDS, LEAST_OVERLAP = 5, 0.75
BLOCK_ENTRIES = 8
#: Items indexed together. A larger benchmark is searched slice by slice.
SLICE_ITEMS = 2000
K1, B = 1.2, 0.75
UNKNOWN = -1
LEAK = "array<struct<item_id: bigint, question_overlap: double, answer_overlap: double>>"
_PUNCTUATION = string.punctuation.encode()


def words(text: str) -> list[bytes]:
    """Lower-case words between white space, without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(None, _PUNCTUATION).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last line is its answer, or its last sentence if it has one line only."""
    stripped = text.strip()
    cut = stripped.rfind("\n")
    if cut < 0:
        cut = max(stripped.rfind(mark, 0, -1) for mark in (". ", "? ", "! "))
    return (stripped[: cut + 1], stripped[cut + 1 :]) if cut >= 0 else (stripped, "")


def shingle_codes(terms: np.ndarray) -> np.ndarray:
    """A number for each run of SHINGLE_WORDS terms, by the position where it starts."""
    codes = np.zeros(max(len(terms) - SHINGLE_WORDS + 1, 0), np.uint64)
    for i in range(SHINGLE_WORDS):
        codes += terms[i : i + len(codes)].astype(np.uint64) * ODD[10 + i]
    return codes


class Postings:
    """For each shingle the entries that hold it, with the impact that it has there."""

    def __init__(self, shingles: np.ndarray, entries: np.ndarray, impacts: np.ndarray, n_shingles: int):
        order = np.argsort(shingles, kind="stable")
        self.entries, self.impacts = entries[order], impacts[order]
        self.starts = np.searchsorted(shingles[order], np.arange(n_shingles + 1))

    def reached(self, texts: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and an entry that scores 1 or more, from distinct pairs of a text and a shingle."""
        n = self.starts[shingles + 1] - self.starts[shingles]
        at = np.arange(n.sum()) + np.repeat(self.starts[shingles] - np.cumsum(n) + n, n)
        pairs, place = np.unique(np.repeat(texts, n) << 32 | self.entries[at], return_inverse=True)
        pairs = pairs[np.bincount(place, self.impacts[at], len(pairs)) >= 0.999]
        return pairs >> 32, pairs & 0xFFFFFFFF


class ItemIndex:
    """BM25 impacts of the items' shingles, scaled so that a text which holds enough of an item scores 1 or more.

    A text is scored as a whole, so it doesn't matter where in it the parts of an item stand.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.terms: dict[bytes, int] = {}
        self.items: list[tuple[int, set, set]] = []
        entries: list[np.ndarray] = []
        for item_id, text in items:
            question, answer = (
                [self.terms.setdefault(w, len(self.terms)) for w in words(part)]
                for part in question_and_answer(text)
            )
            whole = question + answer
            if len(whole) < SHINGLE_WORDS:
                continue
            shingles = list(zip(*(whole[i:] for i in range(SHINGLE_WORDS))))
            asked = max(len(question) - SHINGLE_WORDS + 1, 0)
            self.items.append((item_id, set(shingles[:asked]), set(shingles[asked:])))
            entries.append(shingle_codes(np.array(whole)))
        if entries:
            self._weigh(entries)

    def _weigh(self, entries: list[np.ndarray]) -> None:
        self.codes, found_in = np.unique(np.concatenate([np.unique(e) for e in entries]), return_counts=True)
        idf = np.log(1 + (len(entries) - found_in + 0.5) / (found_in + 0.5))
        mean = sum(map(len, entries)) / len(entries)
        held, impacts = [], []
        for entry in entries:
            codes, tf = np.unique(entry, return_counts=True)
            held.append(np.searchsorted(self.codes, codes))
            own = idf[held[-1]] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(entry) / mean))
            # The least that a text scores which holds as many shingles as a leak has.
            impacts.append(own / np.sort(own)[: math.ceil(LEAST_OVERLAP * len(own))].sum())
        shingles, scores = np.concatenate(held), np.concatenate(impacts)
        numbers = np.repeat(np.arange(len(entries)), [len(h) for h in held])
        self.postings = Postings(shingles, numbers, scores, len(self.codes))
        in_block, place = np.unique(shingles << 32 | numbers // BLOCK_ENTRIES, return_inverse=True)
        maxima = np.zeros(len(in_block))
        np.maximum.at(maxima, place, scores)
        self.blocks = Postings(in_block >> 32, in_block & 0xFFFFFFFF, maxima, len(self.codes))

    def retrieve(self, terms: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of a text's position and the number of an item that it may contain, in order."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        codes = shingle_codes(terms)
        own = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        within = text[: len(codes)] == text[SHINGLE_WORDS - 1 :]  # no shingle spans two texts
        at = np.flatnonzero((self.codes[own] == codes) & within)
        keys = np.unique(text[at] << 32 | own[at])
        texts, shingles = keys >> 32, keys & 0xFFFFFFFF
        likely = np.isin(texts, self.blocks.reached(texts, shingles)[0])
        position, entry = self.postings.reached(texts[likely], shingles[likely])
        return list(zip(position.tolist(), entry.tolist()))

    def leaks(self, texts: list[str]) -> list[list[dict]]:
        """For each text the items that it contains."""
        leaks: list[list[dict]] = [[] for _ in texts]
        if not self.items or not texts:
            return leaks
        own = [words(t) for t in texts]
        terms = [np.fromiter(map(self.terms.get, w, repeat(UNKNOWN)), np.int64, len(w)) for w in own]
        for position, number in self.retrieve(np.concatenate(terms), np.array([len(t) for t in terms])):
            listed = terms[position].tolist()
            shingles = set(zip(*(listed[i:] for i in range(SHINGLE_WORDS))))
            item_id, question, answer = self.items[number]
            if len((question | answer) & shingles) >= LEAST_OVERLAP * len(question | answer):
                leaks[position].append({
                    "item_id": item_id, "question_overlap": len(question & shingles) / max(len(question), 1),
                    "answer_overlap": len(answer & shingles) / max(len(answer), 1),
                })
        return leaks


def find_leaks(text: Column | str, items: DataFrame) -> Column:
    """The items (item_id, text) that each text contains: at least 75% of an item's five-word shingles.

    Case, punctuation and white space don't count. Items of under five words can't be told from
    chance and are not searched; neither are items with a null id or text. A null text has no leaks.
    Repeated items count once; different texts with one id are items of their own. The overlaps tell how much of an item's question and answer is there.
    """
    items = items.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    parts = -(-items.count() // SLICE_ITEMS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1)))
    indexes = [ItemIndex(sorted(map(tuple, items.where(part == p).collect()))) for p in range(parts)]

    def search(index: ItemIndex) -> Column:
        @F.pandas_udf(LEAK)
        def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                found = [own for part in slices(texts.fillna("").tolist()) for own in index.leaks(part)]
                yield pd.Series(found, dtype=object)

        return leaks(text)

    return F.concat(F.array().cast(LEAK), *map(search, indexes))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it contains."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return documents.select("doc_id", F.explode(find_leaks("text", items)).alias("leak")).select("doc_id", "leak.*")
