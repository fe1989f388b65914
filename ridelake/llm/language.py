"""Language identification of whole texts, with spans where the language changes.

The script of a word's letters narrows down its possible languages, character n-grams score it
for each of those, and a Viterbi path over a text's words, which pays for every change of
language, labels spans. The document gets the language that covers most of its letters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.vocabulary import Remembered, slices

UNDETERMINED = "und"
#: Size of the fit: it reads about so many distinct labelled texts, and less than twice as many.
FIT_DOCUMENTS = 4000
#: Log-likelihood that a change of language costs; about two clear words.
SWITCH_PENALTY = 10.0
#: Words whose scores a task keeps; they are quick to compute again.
REMEMBERED_WORDS = 150_000
#: Character n-grams are counted in so many slots.
GRAM_LENGTHS, SLOTS = (2, 3, 4), 1 << 16
#: Code point ranges of scripts: name, first, last.
SCRIPTS = [
    ("Latin", 0x41, 0x24F), ("Greek", 0x370, 0x3FF), ("Cyrillic", 0x400, 0x52F), ("Armenian", 0x530, 0x58F),
    ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x6FF), ("Devanagari", 0x900, 0x97F), ("Bengali", 0x980, 0x9FF),
    ("Thai", 0xE00, 0xE7F), ("Georgian", 0x10A0, 0x10FF), ("Kana", 0x3040, 0x30FF), ("Han", 0x4E00, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
]
RESULT = "lang string, score double, spans array<struct<first_word: int, words: int, lang: string>>"
SPACE, OTHER = 32, len(SCRIPTS)


@lru_cache(maxsize=1)
def script_of() -> np.ndarray:
    """By code point: the number of a letter's script, OTHER for further scripts, -1 if no letter."""
    table = np.full(sys.maxunicode + 1, -1, np.int8)
    table[[i for i in range(sys.maxunicode + 1) if chr(i).isalpha()]] = OTHER
    for number, (_, first, last) in enumerate(SCRIPTS):
        own = table[first : last + 1]
        own[own == OTHER] = number
    return table


class Letters:
    """Code points of words in a row, a space before and after each; what isn't a letter is a space."""

    def __init__(self, words: list[str]):
        joined = f" {' '.join(words)} ".lower()
        self.points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        self.starts = np.flatnonzero(self.points == SPACE)[:-1]
        self.scripts = script_of()[self.points]
        self.points[self.scripts < 0] = SPACE

    def slots(self) -> Iterator[np.ndarray]:
        """For each n-gram length: the slot at each position, or SLOTS where no letter is in the n-gram."""
        for n in GRAM_LENGTHS:
            code, blank = np.zeros(len(self.points), np.uint32), np.ones(len(self.points), bool)
            for i in range(n):
                point = np.full(len(self.points), SPACE, np.uint32)
                point[: len(point) - i] = self.points[i:]
                code = (code ^ point) * np.uint32(0x9E3779B1)
                blank &= point == SPACE
            yield np.where(blank | (self.points == SPACE) & (np.roll(self.points, -1) == SPACE), SLOTS, code >> np.uint32(16))


class LanguageModel:
    """Log-likelihood of every n-gram slot for each language, and the scripts it is written in."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        scores = np.log((grams + 0.1) / (grams.sum(axis=0) + 0.1 * SLOTS)) / len(GRAM_LENGTHS)
        self.scores = np.concatenate([scores, np.zeros((1, len(languages)))]).astype(np.float32)
        used = scripts > 0.01 * scripts.sum(axis=0)  # the share of a language's own letters, however rare it is
        used[~used.any(axis=1)] = True  # a script that no language was seen in excludes none
        self.barred = np.where(used, 0, -4 * SWITCH_PENALTY).astype(np.float32)

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row for each word: its score for each language, and its number of letters."""
        letters = Letters(words)
        scores = np.zeros((len(letters.points), len(self.languages)), np.float32)
        for slots in letters.slots():
            scores += self.scores[slots]
        is_letter = letters.scripts >= 0
        counts = np.add.reduceat(is_letter.astype(np.float32), letters.starts)
        script = np.maximum.reduceat(letters.scripts, letters.starts)
        own = np.add.reduceat(scores, letters.starts) + np.where(script[:, None] >= 0, self.barred[script], 0)
        return np.column_stack([own, counts])


class Labeller:
    """Labels texts by a model, remembering the scores of words in a table."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((1024, len(model.languages) + 1), np.float32)
        self.rows = Remembered(self._add, REMEMBERED_WORDS)

    def _add(self, words: list[str]) -> range:
        first, end = len(self.rows), len(self.rows) + len(words)
        if end > len(self.table):
            longer = np.zeros((2 * end, self.table.shape[1]), np.float32)
            longer[:first] = self.table[:first]
            self.table = longer
        self.table[first:end] = self.model.score_words(words)
        return range(first, end)

    def label(self, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
        found = [t.split() for t in texts]
        words = [w for own in found for w in own]
        if not self.model.languages or not words:
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        lengths = np.array([len(own) for own in found])
        rows = self.table_rows(words)
        path = viterbi(rows[:, :-1], lengths, SWITCH_PENALTY)
        return [self._result(path[e - n : e], rows[e - n : e, -1]) for n, e in zip(lengths, np.cumsum(lengths))]

    def table_rows(self, words: list[str]) -> np.ndarray:
        ids = np.array(self.rows.of(words))
        return self.table[ids]

    def _result(self, path: np.ndarray, letters: np.ndarray) -> tuple[str, float, list[dict]]:
        total = letters.sum()
        if not total:
            return UNDETERMINED, 0.0, []
        names = self.model.languages
        share = np.bincount(path, letters, len(names)) / total
        first = np.flatnonzero(np.diff(path, prepend=-1))
        spans = [
            {"first_word": int(a), "words": int(n), "lang": names[path[a]]}
            for a, n in zip(first, np.diff(first, append=len(path)))
        ]
        return names[int(share.argmax())], min(float(share.max()), 1.0), spans


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Best state of each row of ``scores``, for texts of ``lengths`` rows each, all walked in step."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    states = np.arange(scores.shape[1])
    total = np.zeros((len(lengths), scores.shape[1]), np.float64)
    came_from = np.zeros(scores.shape, np.int16)
    for step, n in enumerate(active):
        now, at = total[:n], starts[:n] + step
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best, None] - penalty
        stays = now >= switched
        came_from[at] = np.where(stays, states, best[:, None])
        total[:n] = np.where(stays, now, switched) + scores[at]
    state = total.argmax(axis=1)
    path = np.zeros(len(scores), np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def fit_language_model(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fits on ``documents`` to twice as many distinct rows of (text, lang), chosen by a hash, or on all if there are fewer.

    Copies count once. Rows without text or language are left out. The driver receives one count per language and
    n-gram slot or script, however long the texts are.
    """
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    code = F.xxhash64("lang", "text")
    share = max(1, usable.select(F.approx_count_distinct(code)).first()[0] // documents)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                for part in slices(own.tolist(), 1_000_000):
                    letters = Letters([w for text in part for w in text.split()])
                    scripts = np.bincount(letters.scripts[letters.scripts >= 0], minlength=OTHER + 1)
                    slots = sum(np.bincount(s, minlength=SLOTS + 1)[:SLOTS] for s in letters.slots())
                    counts = np.concatenate([slots, scripts])
                    used = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": lang, "slot": used, "n": counts[used]})

    sample = usable.where(F.pmod(code, F.lit(share)) == 0).dropDuplicates(["lang", "text"])
    counted = sample.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    rows = counted.collect()
    languages = sorted({r["lang"] for r in rows})
    column = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((SLOTS + OTHER + 1, len(languages)))
    for r in rows:
        counts[r["slot"], column[r["lang"]]] = r["n"]
    return LanguageModel(languages, counts[:SLOTS], counts[SLOTS:])


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """``lang``, ``score`` (its share of the letters, 0 to 1) and ``spans`` of each text.

    A text that is null or has no letters gets ``und`` and 0. Ties go to the first language by name.
    """
    @F.pandas_udf(RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model)
        for texts in batches:
            rows = [r for part in slices(texts.fillna("").tolist()) for r in labeller.label(part)]
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return identify(text)


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, by id, is held out of the fit."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    )
    model = fit_language_model(documents.where(~F.col("held_out")))
    return documents.select("doc_id", "held_out", identify_language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
