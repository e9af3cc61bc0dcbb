"""Repeated passages against a count of every window of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tally.llm import repeated_passages
from tally.llm.repeated_passages import cut_repeated_passages, run_repeated_passages
from tally.llm.suffix_blocks import SuffixBlock


def brute_force(texts: list[str | None], width: int) -> list[tuple[bytes, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((bytes(np.frombuffer(d, np.uint8)[~gone]), runs))
    return out


def made_up_texts(width: int) -> list[str | None]:
    """Random prose with shared, nested, periodic and cut-off passages."""
    rng = random.Random(5)
    words = ["ash", "béton", "cl", "dune", "e", "fjörd", "gate", "harbour", "ink", "jökull", "kelp", "lime"]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared, inner = prose(90), prose(60)
    texts = [prose(rng.randint(5, 300)) for _ in range(25)]
    texts += [prose(20) + shared + prose(30), shared, prose(3) + shared[:-7] + prose(9), prose(9) + shared[11:]]
    texts += [inner + shared + inner, "a" * (width + 40), "ab" * width, "x" + "ab" * width, "a" * (width - 1), "", None, " "]
    texts += [texts[3], texts[3], texts[4][:-1], texts[4] + "!"]
    return texts


@pytest.mark.parametrize("width", [200, 40])
def test_matches_brute_force(spark, width):
    texts = made_up_texts(width)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_spans, r.n_bytes, r.n_removed) for r in cut_repeated_passages(docs, width=width).collect()}
    assert len(got) == len(texts)
    for i, (kept, spans) in enumerate(brute_force(texts, width)):
        size = len((texts[i] or "").encode())
        assert got[i] == (kept, spans, size, size - len(kept)), (i, texts[i])


class SmallBlock(SuffixBlock):
    """A block that refuses more text than a task should hold in this test."""

    def __init__(self, data: np.ndarray, depth: int):
        assert len(data) < 20_000
        super().__init__(data, depth)


@pytest.mark.parametrize("width", [200, 60])
def test_passage_with_many_surroundings_is_split(spark, monkeypatch, width):
    monkeypatch.setattr(repeated_passages, "SuffixBlock", SmallBlock)
    monkeypatch.setattr(repeated_passages, "BLOCK_TEXT", 2_000)
    monkeypatch.setattr(repeated_passages, "CROWD", 20, raising=False)
    rng = random.Random(3)

    def letters(n):
        return "".join(rng.choices("abcdefgh", k=n))

    shared = letters(500)
    texts = [letters(rng.randint(0, 300)) + shared[rng.choice([0, 0, 0, 9]) :] + letters(rng.randint(0, 300)) for _ in range(200)]
    texts += [texts[0][5:], texts[1][:-5], letters(400), *made_up_texts(width)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in cut_repeated_passages(docs, width=width).collect()}
    assert got == dict(enumerate(brute_force(texts, width)))


def test_texts_are_shuffled_once(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(200))), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = cut_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
        cut.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"ReusedExchange \[id#\d+L, digest#\d+, text#\d+\]", cut._jdf.queryExecution().executedPlan().toString())


def test_whole_characters_stay_valid(spark):
    shared = "é" * 150
    docs = spark.createDataFrame([(1, "a" + shared + "ü"), (2, "bö" + shared), (3, shared[:99])], "doc_id long, text string")
    for row in cut_repeated_passages(docs, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "z" * 300, 7), (1, "z" * 300, 7), (None, "q" * 300, 1), (None, None, None), (1, "other", 3)], "doc_id long, text string, first int"
    )
    rows = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in cut_repeated_passages(docs).collect())
    assert rows == [(0, 0, 0), (0, 300, 0), (1, 5, 0), (1, 300, 300), (1, 300, 300)]
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_long_ties_are_sorted():
    data = np.frombuffer(b"abcab" * 150 + b"x" + b"abcab" * 150, np.uint8)
    suffixes = np.arange(len(data) - 200)
    order = np.concatenate(list(SuffixBlock(data, 200).sort(suffixes)))
    heads = [data[i : i + 200].tobytes() for i in order]
    assert heads == sorted(heads)


def test_all_documents_returned(spark, sf0001):
    out = run_repeated_passages(spark, sf0001)
    assert out.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
