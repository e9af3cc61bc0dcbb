"""Near copies against exact similarities of all pairs of a small corpus."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tests.llm.helpers import one_component_each

from tally.llm.byte_blocks import flat_bytes
from tally.llm.components import components, joined_components
from tally.llm.dart_minhash import shingles, signatures
from tally.llm.near_copies import near_copy_classes, pairs_by_rare_shingles, possibly_among


def word_sets(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 0.0


def made_up_corpus() -> list[str | None]:
    """Random word lists: a text with many edited copies, a chain of small edits, exact copies and short texts."""
    rng = random.Random(3)

    def word() -> str:
        return f"w{rng.randrange(3000)}"

    base = [word() for _ in range(400)]
    texts = [" ".join(word() for _ in range(rng.randint(1, 300))) for _ in range(60)]
    for _ in range(60):
        copy = list(base)
        for _ in range(7):
            copy[rng.randrange(400)] = word()
        texts.append(" ".join(copy))
    texts.append(" ".join(base))
    chain = [word() for _ in range(200)]
    for step in range(12):
        texts.append(" ".join(chain))
        chain[step * 15 : step * 15 + 10] = [word() for _ in range(10)]
    return [*texts, texts[0], texts[0], "one two", "one  two", "one three", "", None, " \n"]


def test_classes_match_all_pairs(spark):
    texts = made_up_corpus()
    sets = [word_sets(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if jaccard(sets[i], sets[j]) >= 0.8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()}
    assert got == one_component_each(len(texts), links)


def test_links_past_the_leaders_of_a_crowd(spark):
    """A crowd of copies of one text; the other texts are alike only to one ordinary copy each."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for copy in range(80):
        edited = list(base)
        edited[(copy * 3) % 260 : (copy * 3) % 260 + 22] = [f"c{copy}x{i}" for i in range(22)]
        texts.append(" ".join(edited))
        if copy % 4 == 0:
            start = rng.choice([i for i in range(0, 270) if abs(i - (copy * 3) % 260) > 40])
            edited[start : start + 20] = [f"d{copy}x{i}" for i in range(20)]
            texts.append(" ".join(edited))
    texts.append(" ".join(base))
    sets = [word_sets(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if jaccard(sets[i], sets[j]) >= 0.8]
    assert sum(jaccard(s, sets[-1]) < 0.8 for s in sets) == 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == one_component_each(len(texts), links)


def test_rare_shingles_find_every_pair(spark):
    rng = random.Random(5)
    cores = [rng.sample(range(500), 40) for _ in range(4)]
    sets = [set(rng.sample(core, rng.randint(34, 40))) | set(rng.sample(range(500), rng.randint(0, 5))) for core in cores for _ in range(25)]
    roots = [rng.randrange(12) for _ in sets]
    rows = [(n, len(s), shingle) for n, s in enumerate(sets) for shingle in s]
    listed = spark.createDataFrame(rows, "node long, size long, shingle long")
    rooted = spark.createDataFrame(list(enumerate(roots)), "node long, root long")
    got = [(r.a, r.b) for r in pairs_by_rare_shingles(listed, rooted, 0.8).collect()]
    apart = {(i, j) for j in range(len(sets)) for i in range(j) if roots[i] != roots[j]}
    alike = {(i, j) for i, j in apart if jaccard(sets[i], sets[j]) >= 0.8}
    assert len(got) == len(set(got)) and len(alike) > 50
    assert alike <= set(got) < apart
    assert pairs_by_rare_shingles(listed.limit(0), rooted, 0.8).count() == 0


def test_more_edges_join_components(spark):
    roots = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "node long, root long")
    edges = spark.createDataFrame([(2, 6), (3, 4), (7, 9)], "a long, b long")
    got = sorted((r.node, r.root) for r in joined_components(roots, edges).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 1), (6, 1), (7, 7), (8, 7), (9, 7)]


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", None), (None, None, None), (2, "", "y"), (1, "other", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    got = sorted((r.doc_id or 0, r.class_id or 0) for r in near_copy_classes(docs).collect())
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (2, 2)]
    assert near_copy_classes(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = random.Random(8)
    pairs = []
    for _ in range(150):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randint(8, 700))]
        edited = [w if rng.random() > 0.03 else "new" for w in words]
        pairs += [" ".join(words), " ".join(edited)]
    signed = signatures(*shingles(*flat_bytes(pa.array(pairs))), len(pairs))
    off = [(signed[k] == signed[k + 1]).mean() - jaccard(word_sets(pairs[k]), word_sets(pairs[k + 1])) for k in range(0, len(pairs), 2)]
    assert abs(np.mean(off)) < 0.02 and np.std(off) < 0.06


def test_counted_sets_weigh_repeats():
    texts = pa.array(["a b c d e " * 40, "a b c d e " * 20])
    row, element = shingles(*flat_bytes(texts))
    plain, counted = signatures(row, element, 2), signatures(row, element, 2, counted=True)
    assert (plain[0] == plain[1]).all()
    assert 0.3 < (counted[0] == counted[1]).mean() < 0.7


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_filter_keeps_every_candidate(spark):
    rows = spark.range(20_000).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("digest"), "id")
    kept = {r.id for r in possibly_among(rows, rows.where("id % 10 = 0").select("digest"), bits=1 << 18).collect()}
    assert kept >= set(range(0, 20_000, 10)) and len(kept) < 2_400
    assert possibly_among(rows, rows.limit(0)).count() == 0
