"""Periodic runs against a plain search, on made-up words."""

from __future__ import annotations

import hashlib
import random

import pytest

from ridelake.llm.periodic_runs import collapse, periodic_runs, run_digests


def plain(text: str | None, shortest: int = 12):
    """(start, length, period) of every run, from comparing all words with those a period later."""
    words, found = (text or "").encode().split(), {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(shortest, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    runs = sorted((s, n, q) for (s, n), q in found.items())
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w.decode() for i, w in enumerate(words) if i not in dropped)


def made(rng: random.Random, n: int, kinds: int) -> str:
    """Random words with stretches that repeat, some of them within others."""
    words = [str(rng.randrange(kinds)) for _ in range(n)]
    for _ in range(rng.randrange(5)):
        at, period = rng.randrange(n), rng.randrange(1, max(2, n // 3))
        for i in range(at + period, min(n, at + period * rng.randrange(2, 9) + rng.randrange(period))):
            words[i] = words[i - period]
    return " ".join(words)


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    texts = [made(rng, rng.choice([5, 13, 40, 130, 400]), rng.choice([1, 2, 3, 50])) for _ in range(700)]
    for shortest in (2, 12):
        runs, collapsed = collapse(texts, shortest)
        for text, own, rest in zip(texts, runs, collapsed):
            got = list(zip(own.start.tolist(), (own.end - own.start).tolist(), own.period.tolist()))
            assert (got, rest) == plain(text, shortest), text


ODD = [None, "", " \t\n ", "one", "a " * 5000, "a a " * 12, "x " + "b c d " * 4, "é\x1cé " * 11, "A a " * 6, "a b " * 3 + "c " + "a b " * 6]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, runs string")


def test_digests_of_odd_texts(documents):
    for row in run_digests(documents).collect():
        runs, rest = plain(ODD[row.doc_id])
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
        if runs:
            start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (start, length, period, 1000 * length // period)
        else:
            assert (row.start, row.length, row.period, row.exponent_milli) == (None,) * 4


def test_an_empty_table_has_no_runs(documents):
    assert documents.where("false").select(periodic_runs("text")).count() == 0
