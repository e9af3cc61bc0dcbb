"""Documents joined with the next one by id, with ids that are sparse, negative or as wide as 64 bits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tally.llm.next_document import with_next

SCHEMA = "doc_id long, text string, size int"


def pairs(spark, ids: list[int]) -> dict[int, tuple]:
    docs = spark.createDataFrame([(i, f"text {i}", k) for k, i in enumerate(ids)], SCHEMA)
    rows = with_next(docs, "doc_id", "text", F.col("size") % 7, "size").collect()
    assert len(rows) == len(ids)
    return {r.doc_id: (r.next_text, r.next_size) for r in rows}


@pytest.mark.parametrize("spread", [1, 1000, 2**50])
def test_next_by_id(spark, spread):
    rng = random.Random(spread)
    ids = [-(2**63), 2**63 - 1, *(k * spread for k in range(-500, 500)), *range(2**40, 2**40 + 1000)]
    ids = list(dict.fromkeys(ids))
    rng.shuffle(ids)
    place, order = {i: k for k, i in enumerate(ids)}, sorted(ids)
    want = {i: (f"text {j}"[: place[i] % 7], place[j]) for i, j in zip(order, [*order[1:], order[0]], strict=True)}
    assert pairs(spark, ids) == want


def test_odd_rows(spark):
    assert pairs(spark, []) == {}
    assert pairs(spark, [5]) == {5: ("", 0)}
    rows = [(1, "one", 2), (1, "uno", 2), (2, None, 9), (None, "x", 1)]
    got = with_next(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", F.col("size"), "size").collect()
    assert sorted((r.text or "", r.next_text or "") for r in got) == [("", "one"), ("", "uno"), ("one", ""), ("uno", "")]
