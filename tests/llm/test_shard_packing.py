"""Shard packing: the tree against a list, the packing's bounds, and whole tables."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tally.llm.shard_packing import RoomTree, pack, pack_evenly, run_document_shards, shard_documents


def test_tree_finds_the_tightest():
    rng, tree, rooms = random.Random(2), RoomTree(), []
    for shard in range(2000):
        room = rng.randrange(300)
        tree.add(room, shard)
        rooms.append((room, shard))
        size = rng.randrange(400)
        want = min((r for r in rooms if r[0] >= size), default=None)
        assert tree.take_tightest(size) == want
        if want:
            rooms.remove(want)


def test_packing_matches_a_plain_search():
    rng = random.Random(6)
    for _ in range(30):
        sizes = [rng.randint(0, 60) for _ in range(rng.randint(0, 80))]
        room, want = [], [0] * len(sizes)
        for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
            fits = [(left, shard) for shard, left in enumerate(room) if left >= sizes[k]]
            if not fits:
                room.append(100)
                fits = [(100, len(room) - 1)]
            want[k] = min(fits)[1]
            room[want[k]] -= sizes[k]
        assert pack(sizes, 100) == want
    assert pack([7, 7], 5) == [0, 1] and pack([7, 7], 7, most=1) is None
    assert sorted(pack_evenly([5, 5, 5, 5], 2)) == [0, 0, 1, 1] and pack_evenly([], 4) == []


def check_shards(rows, texts, shards, slack):
    loads, slots, of_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[data].add(r.shard)
    assert set(loads) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads[k] for k in range(shards)) <= slack
    return of_text


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = run_document_shards(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    of_text = check_shards(rows, texts, 16, 0.02 * sum(r.size for r in rows) / 16)
    assert all(len(found) == 1 for found in of_text.values())


@pytest.mark.parametrize("copies", [0, 400])
def test_group_larger_than_a_shard(spark, copies):
    texts = dict(enumerate(["same text " * 5] * copies + [f"text {k} " * (k % 9) for k in range(500)] + [None]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("shard", F.lit("x"))
    check_shards(shard_documents(docs, shards=4).collect(), texts, 4, 700)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    rows = shard_documents(docs, shards=2).collect()
    assert sorted((r.shard, r.slot) for r in rows if r.doc_id)[0][1] == 0 and len(rows) == 3
    assert shard_documents(docs.limit(0)).count() == 0
