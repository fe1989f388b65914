"""Toxicity scores from a linear classifier that is regularised by counterfactuals.

Where a labelled text mentions a group of people, a copy with another group in its place must get
nearly the same score: the fit penalises the difference. That keeps neutral mentions of a group
that often is insulted from counting as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.vocabulary import Remembered

#: Bounds of the fit: labelled documents it reads, and words it gives a weight.
FIT_DOCUMENTS, FIT_WORDS = 20_000, 4000
#: A word needs this many labelled documents, and this many standard errors between the classes.
LEAST_DOCUMENTS, LEAST_Z = 5, 4.0
COUNTERFACTUAL_WEIGHT, RIDGE = 1.0, 0.002
#: Interchangeable mentions of groups of people, one kind per line.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["elderly", "young", "disabled", "blind", "deaf"],
]
_SWAP = {term: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, term in enumerate(kind)}
_WORD = re.compile(r"\w+")


def swap_identities(words: set[str]) -> set[str]:
    """The words with each mention of a group replaced by the next group of its kind."""
    return {_SWAP.get(w, w) for w in words}


class ToxicityModel:
    """A weight for each of a few thousand words that occur in a text, and a bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str, known_words: Remembered) -> float:
        known = {w for words in set(known_words.of(text.split())) for w in words}
        logit = self.bias + sum(self.weights[w] for w in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def known_words(self) -> Remembered:
        """The words with a weight in each token between white space."""
        return Remembered(lambda tokens: [tuple(w for w in _WORD.findall(t.lower()) if w in self.weights) for t in tokens])


def _words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            yield pd.DataFrame({"word": sorted(set(_WORD.findall(text.lower()))), "toxic": toxic})


def fit_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Fits on all rows of (text, toxic 0 or 1), so the caller bounds their number; nulls are left out.

    The driver receives word statistics of at most FIT_WORDS words, and for each document the
    positions of those words that it has. Without labels of both kinds every score is the share
    of toxic ones.
    """
    sample = labelled.select("text", "toxic").dropna()
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (toxic + 0.5) / (n + 1)
    bias = float(np.log(rate / (1 - rate)))
    if not 0 < toxic < n:
        return ToxicityModel({}, bias)

    counted = sample.mapInPandas(_words_of, "word string, toxic int").groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")
    )
    share = toxic / n
    z = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    identity = F.col("word").isin(list(_SWAP))
    chosen = counted.where((F.col("n") >= LEAST_DOCUMENTS) & ((z >= LEAST_Z) | identity)).orderBy(F.desc(z), "word")
    words = [r["word"] for r in chosen.select("word").limit(FIT_WORDS).collect()]
    place = {w: i for i, w in enumerate(words)}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed(found: set[str]) -> bytes:
            return np.array(sorted(place[w] for w in found & place.keys()), np.int32).tobytes()

        for batch in batches:
            found = [set(_WORD.findall(t.lower())) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "own": [packed(f) for f in found],
                "swapped": [packed(swap_identities(f)) if f & _SWAP.keys() else None for f in found],
            })

    rows = sample.mapInPandas(features, "toxic int, own binary, swapped binary").collect()
    weights, bias = _fit(rows, len(words), bias)
    return ToxicityModel(dict(zip(words, weights.tolist())), bias)


def _fit(rows: list, width: int, bias: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam steps over all rows, with the counterfactual penalty."""

    def sparse(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        own = [np.frombuffer(p, np.int32) for p in packed]
        return np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate([np.zeros(0, np.int32), *own])

    def logits(at: tuple[np.ndarray, np.ndarray], n: int, w: np.ndarray) -> np.ndarray:
        return np.bincount(at[0], w[at[1]], n)

    labels = np.array([r["toxic"] for r in rows], float)
    pairs = [r for r in rows if r["swapped"] is not None]
    own, before, after = (sparse([bytes(x) for x in p]) for p in (
        [r["own"] for r in rows], [r["own"] for r in pairs], [r["swapped"] for r in pairs]))
    balance = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = bias
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(logits(own, len(rows), w) + w[-1], -30, 30)))
        error = balance * (p - labels) / len(rows)
        gradient = np.append(np.bincount(own[1], error[own[0]], width), error.sum())
        gradient[:-1] += RIDGE * w[:-1]
        if pairs:
            gap = (logits(before, len(pairs), w) - logits(after, len(pairs), w)) * COUNTERFACTUAL_WEIGHT / len(pairs)
            gradient[:-1] += np.bincount(before[1], gap[before[0]], width) - np.bincount(after[1], gap[after[0]], width)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score of each whole text, 0 to 1; a null or empty text gets the score of no words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known_words = model.known_words()
        for texts in batches:
            yield pd.Series([model.score(t or "", known_words) for t in texts], dtype="float64")

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by id, is held out of the fit."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out & F.col("toxic").isNotNull())
    sample = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FIT_DOCUMENTS)
    labelled = documents.join(F.broadcast(sample), "doc_id")  # at most FIT_DOCUMENTS pairs of numbers
    score = toxicity_score("text", fit_toxicity_model(labelled))
    return documents.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
