"""Earlier passages against a plain-Python version over whole tables and over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tally.llm import earlier_passages
from tally.llm.earlier_passages import cut_earlier_passages, run_earlier_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_plainly(docs: list[tuple[int, str | None]], width: int) -> list[tuple]:
    """Id, kept text, words, words cut and spans of every document."""
    split = [(i, WORD.findall(text or "")) for i, text in docs]
    owner: dict[tuple, int] = {}
    for i, words in split:
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            owner[window] = min(i, owner.get(window, i))
    out = []
    for i, words in split:
        spans: list[list[int]] = []
        for k in range(len(words) - width + 1):
            if owner[tuple(words[k : k + width])] < i:
                if spans and k <= spans[-1][1]:
                    spans[-1][1] = k + width
                else:
                    spans.append([k, k + width])
        kept = [w for k, w in enumerate(words) if not any(a <= k < b for a, b in spans)]
        out.append((i, " ".join(kept), len(words), len(words) - len(kept), [(a, b - a) for a, b in spans]))
    return sorted(out, key=repr)


def cut(df, width: int) -> list[tuple]:
    rows = cut_earlier_passages(df, width=width).collect()
    return sorted(((r.doc_id, r.kept, r.n_words, r.n_removed, [tuple(s) for s in r.spans]) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_table(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    want = [(i, words, removed, hashlib.sha256(kept.encode()).hexdigest()) for i, kept, words, removed, _ in cut_plainly(docs, 50)]
    assert sum(r[2] for r in want) > 0
    assert sorted(tuple(r) for r in run_earlier_passages(spark, tables_dir).collect()) == sorted(want)


@pytest.mark.parametrize("width", [1, 2, 5, 8])
def test_small_vocabulary_in_many_chunks(spark, monkeypatch, width):
    monkeypatch.setattr(earlier_passages, "CHUNK_BYTES", (200, 200))
    rng = random.Random(width)
    docs = [(rng.randrange(-40, 40), " ".join(rng.choices("ab" if width > 2 else "abcdefghijkl", k=rng.randrange(30)))) for _ in range(60)]
    assert cut(spark.createDataFrame(docs, "doc_id long, text string"), width) == cut_plainly(docs, width)


def test_odd_rows(spark):
    passage = " ".join(f"w{k}" for k in range(10))
    docs = [
        (5, f"  {passage}\tend\x0b\x0c\r\n"),  # all white space separates
        (4, f"start x {passage}"),  # a no-break space doesn't
        (4, passage),  # shares its id with the row before, so neither cuts the other
        (9, passage), (9, passage),  # repeated rows are both cut
        (1, None), (2, ""), (3, " \n "), (6, "w1 w2"),
        (-(2**63), "é" * 50_000), (2**63 - 1, "é" * 50_000 + " " + "long " * 5_000),
    ]
    made = spark.createDataFrame([(*d, 7, "x", "y", "z") for d in docs], "doc_id long, text string, id int, chunk string, kept string, bucket string")
    assert cut(made, 10) == cut_plainly(docs, 10)


def test_rows_without_id_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (0, "x a b c")], schema)
    assert cut(docs, 3) == sorted([(None, "a b c", 3, 0, []), (None, "a b c", 3, 0, []), (1, "", 3, 3, [(0, 3)]), (0, "x a b c", 4, 0, [])], key=repr)
    assert cut(spark.createDataFrame([], schema), 3) == []
    assert cut(spark.createDataFrame([(1, None)], schema), 3) == [(1, "", 0, 0, [])]
