"""Hard negatives against a plain-Python version, and the intervals that decide which vectors are scored."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tally.llm import hard_negatives as mining
from tally.llm.hard_negatives import hard_negatives
from tally.llm.one_bit_codes import OneBitCodes

SCHEMA = "vec_id long, label int, embedding array<float>"


def mine_plainly(rows, anchors, positives=5, negatives=5, reach=(80, 100)) -> list[tuple]:
    def usable(rows):
        good = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
        return {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in good}

    known, out = usable(rows), []
    for i, label, query in usable(anchors):
        scored = sorted((-sum(a * b for a, b in zip(v, query)), j, other) for j, other, v in known if len(v) == len(query))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            found = [(j, s) for s, j, other in scored if other != label and reach[0] * -p <= 100 * -s <= reach[1] * -p]
            out += [(i, positive, k + 1, j, -p, -s) for k, (j, s) in enumerate(found[:negatives])]
    return sorted(out)


def mined(vectors, anchors, **options) -> list[tuple]:
    return sorted(tuple(r) for r in hard_negatives(vectors, anchors, **options).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_table(spark, request, folder):
    vectors = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet").select("vec_id", "label", "embedding")
    rows = [tuple(r) for r in vectors.collect()]
    want = mine_plainly(rows, [r for r in rows if r[0] % 25 == 0], reach=(30, 100))
    assert len(want) > 100
    assert mined(vectors, vectors.where("vec_id % 25 = 0"), reach=(30, 100)) == want


def test_ties_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_VECTORS", (8, 8))
    rng = random.Random(1)
    # Few different components, so that equal scores are common; some products are negative.
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.25, 0.5]) for _ in range(3)]) for i in range(-30, 60)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    for reach in ((80, 100), (0, 150)):
        assert mined(vectors, vectors.where("vec_id % 5 = 0"), positives=3, negatives=4, reach=reach) == mine_plainly(
            rows, [r for r in rows if r[0] % 5 == 0], 3, 4, reach
        )


def test_odd_rows(spark):
    rows = [
        (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.9, 0.1]), (2, 2, [0.9, 0.1]), (3, 2, [0.999, 9.0]),
        (4, None, [1.0, 0.0]), (None, 2, [1.0, 0.0]), (5, 2, None), (6, 2, [1.0, None]), (7, 2, [float("nan"), 1.0]), (8, 2, [float("inf"), 1.0]),
        (9, 2, [1.0]), (10, 1, [1.0]), (11, 1, []), (12, 2, []), (13, 1, []), (14, 1, [0.0, 0.0]), (15, 2, [-0.001, 0.0]),
        (16, 1, [0.1] * 130), (17, 1, [0.1] * 130), (18, 2, [0.09] * 130),
    ]
    clashing = [(*r, 1, "x", 2) for r in rows]
    vectors = spark.createDataFrame(clashing, f"{SCHEMA}, id int, block string, rank int")
    want = mine_plainly(rows, rows)
    assert {r[0] for r in want} >= {0, 11, 16}
    assert mined(vectors, vectors.unionByName(vectors)) == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 1, [1.0])], SCHEMA)
    assert mined(empty, empty) == mined(empty, one) == mined(one, empty) == mined(one, one) == []


@pytest.mark.parametrize("size", [1, 2, 64, 100])
def test_intervals_hold_every_product(size):
    rng = np.random.default_rng(size)
    vectors = np.concatenate([rng.integers(-300, 300, (200, size)), np.zeros((1, size), np.int64), np.full((1, size), 7)])
    codes, rows = OneBitCodes(vectors), np.arange(len(vectors))
    for query in (*vectors[:20], vectors[-2], vectors[-1]):
        low, high = codes.intervals(query, rows)
        product = codes.products(query, rows)
        assert (product == vectors @ query).all() and (low <= product).all() and (product <= high).all()
    if size == 64:
        # They are narrow enough to spare most unrelated vectors the exact score.
        low, high = codes.intervals(vectors[0], rows)
        assert (high < 0.8 * vectors[0] @ vectors[0]).mean() > 0.5
