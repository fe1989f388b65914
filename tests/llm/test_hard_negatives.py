"""Hard negatives against a plain search over all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ridelake.llm import hard_negatives
from ridelake.llm.hard_negatives import mine_hard_negatives, quantise, scores

SCHEMA = "vec_id long, label int, embedding array<float>, block string"


def plain(rows, anchors, positives=5, negatives=3):
    vectors = {i: (label, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]) for i, label, v, _ in rows
               if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for a in (i for i in anchors if i in vectors):
        label, vector = vectors[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in vectors.items() if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fitting = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            found += [(a, p, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(fitting)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    made = np.random.default_rng(5)
    middle = made.normal(size=11) / 4
    some = [(i, int(made.integers(0, 3)), [round(float(x), 1) for x in middle + made.normal(size=11) / 5], "x") for i in range(260)]
    odd = [(300, None, [0.1] * 11, "x"), (301, 1, None, "x"), (302, 1, [None] * 11, "x"), (303, 1, [float("nan")] * 11, "x"),
           (304, 9, [0.3] * 11, "x"), (305, 1, [], "x"), (306, 1, [0.5], "x"), (307, 1, [-1.0] * 12, "x")]
    return some + odd


@pytest.mark.parametrize("block, pack", [(8192, 1024), (40, 7)])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, rows, block, pack):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", pack)
    vectors = quantise(spark.createDataFrame(rows, SCHEMA))
    got = mine_hard_negatives(vectors, vectors.where("vec_id % 5 = 0"))
    expected = plain(rows, range(0, 310, 5))
    assert len(expected) > 300 and sorted(map(tuple, got.collect())) == expected


def test_no_rows_give_no_negatives(spark, rows):
    vectors = quantise(spark.createDataFrame(rows, SCHEMA))
    assert mine_hard_negatives(vectors.where("false"), vectors.where("false")).count() == 0
    assert mine_hard_negatives(vectors, vectors.where("vec_id < 0")).count() == 0


def test_lookups_give_exact_products():
    made = np.random.default_rng(2)
    for largest in (1, 300, 2**30):
        a, b = made.integers(-largest, largest + 1, (37, 16)), made.integers(-largest, largest + 1, (50, 16))
        b[0] = -largest
        assert (scores(a, b) == (a.astype(object) @ b.T.astype(object))).all()
