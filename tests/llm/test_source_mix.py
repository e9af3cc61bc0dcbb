"""Source mixing: targets against a loop that reshares the excess, and the words that are taken."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tally.llm.source_mix import mix_sources, run_source_mix, source_targets


def reshare(sizes: dict[str | None, int], weights=(5, 2, 1), budget=1.5, most=2.0) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    target, open_ = {}, set(names)
    left = budget * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not above:
            target |= {s: left * weight[s] / total for s in open_}
            break
        target |= {s: most * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("trial", range(6))
def test_targets(spark, trial):
    rng = random.Random(trial)
    sizes = {name: rng.choice([0, 3, 50, 1000, 90_000]) for name in [None, "", "a", "B", "é", "src10", "src2"][: trial + 2]}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(reshare(sizes))


def test_taken_words(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = run_source_mix(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert sorted(rows) == sorted(run_source_mix(spark, sf001).collect())
    taken, sizes, longest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len((docs[r.doc_id].text or "").split()) and r.taken <= 2 * r.size
        taken[source] += r.taken
        sizes[source] += r.size
        longest[source] = max(longest[source], r.size)
        target[source] = r.target
    assert target == pytest.approx(reshare(sizes))
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)


def test_odd_rows(spark):
    rows = [(1, "a b", "x", 5), (1, "a b", "x", 5), (2, None, None, None), (None, "", "x", 1), (3, " c ", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in got) == [(0, 0, 4), (1, 2, 4), (1, 2, 4), (2, 0, 1), (3, 1, 1)]
    assert all(0 <= r.copies <= 2 for r in got)
    assert mix_sources(docs.limit(0)).count() == 0
