"""Hard negatives for contrastive training: near vectors of another label, scored just below a positive.

An anchor's positives are the nearest other vectors of its label.  A vector of
another label is a hard negative of that pair if its score lies within a given
share of the positive's.  Scores are inner products of whole numbers, so
results are exact and ties are real.

Vectors are dealt to blocks, and the anchors visit every block, twice: first for
their positives, then for the negatives in reach of these.  In a block, one-bit
codes enclose each score in an interval (see ``one_bit_codes``); only vectors
whose interval can matter are scored.  Each block sends its best few per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.one_bit_codes import OneBitCodes

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: Least and greatest score of a negative, in percent of the positive's.
REACH = (80, 100)
#: A block has at least and at most so many vectors; in between, there are ``FEW_BLOCKS``.
BLOCK_VECTORS = (2048, 65536)
FEW_BLOCKS = 64

_FOUND = "anchor_id long, digest long, positive_id long, positive_score long, vec_id long, score long"


class _Block:
    """The vectors of one block, those of each length coded together."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        ids, digests, labels = (rows[name].to_numpy() for name in ("id", "digest", "label"))
        parts = rows["parts"].combine_chunks()
        sizes, values, begins = np.diff(parts.offsets), parts.values.to_numpy(), parts.offsets.to_numpy()[:-1]
        order = np.lexsort((digests, ids))
        again = (np.diff(ids[order]) == 0) & (np.diff(digests[order]) == 0)
        order = order[np.append(True, ~again)]  # repeated rows count once
        self._groups = {}
        for size in np.unique(sizes):
            own = order[sizes[order] == size]
            vectors = values[begins[own, None] + np.arange(size)]
            self._groups[size] = OneBitCodes(vectors), ids[own], labels[own]

    def best(self, query: np.ndarray, wanted: Callable, least: int | None, most: int | None, count: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores from ``least`` to ``most``, best first, of the vectors that ``wanted(ids, labels)`` admits.

        With ``count``, at least the best so many are among them.
        """
        none = np.zeros(0, np.int64)
        if len(query) not in self._groups:
            return none, none
        codes, ids, labels = self._groups[len(query)]
        rows = np.flatnonzero(wanted(ids, labels))
        low, high = codes.intervals(query, rows)
        if count and len(rows) > count:
            # So many are certainly as good as this, so nothing that stays below it is among the best.
            least = np.partition(low, -count)[-count]
        near = np.ones(len(rows), bool) if least is None else high >= least
        if most is not None:
            near &= low <= most
        rows = rows[near]
        scores = codes.products(query, rows)
        order = np.lexsort((ids[rows], -scores))
        return ids[rows][order], scores[order]


def _positives(count: int):
    def find(block: _Block, anchor: dict, query: np.ndarray) -> Iterator[tuple]:
        ids, scores = block.best(query, lambda ids, labels: (labels == anchor["label"]) & (ids != anchor["id"]), None, None, count)
        for found, score in zip(ids[:count].tolist(), scores[:count].tolist(), strict=True):
            yield anchor["id"], anchor["digest"], None, None, found, score

    return find


def _negatives(count: int, reach: tuple[int, int]):
    least, most = reach

    def find(block: _Block, anchor: dict, query: np.ndarray) -> Iterator[tuple]:
        bounds = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in anchor["positives"]]
        ids, scores = block.best(query, lambda _, labels: labels != anchor["label"], min(b[0] for b in bounds), max(b[1] for b in bounds), None)
        for positive, (low, high) in zip(anchor["positives"], bounds, strict=True):
            first = int(np.searchsorted(-scores, -high))
            for k in range(first, min(first + count, len(scores))):
                if scores[k] >= low:
                    yield anchor["id"], anchor["digest"], positive["vec_id"], positive["score"], int(ids[k]), int(scores[k])

    return find


def _visit(find: Callable[[_Block, dict, np.ndarray], Iterator[tuple]]):
    """Rows come by block, its vectors before the anchors that visit it."""
    names = [column.split()[0] for column in _FOUND.split(", ")]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, block = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                if keys[start] // 2 != current:
                    current, held, block = keys[start] // 2, [], None
                part = batch.slice(start, end - start)
                if keys[start] % 2 == 0:
                    held.append(part)
                    continue
                if not held:
                    continue
                block = block or _Block(held)
                anchors = part.select(["id", "digest", "label", "positives"]).to_pylist()
                queries = (np.array(parts, np.int64) for parts in part.column("parts").to_pylist())
                found = [row for anchor, query in zip(anchors, queries, strict=True) for row in find(block, anchor, query)]
                columns = zip(*found, strict=True) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return visit


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    reach: tuple[int, int] = REACH,
    scale: int = SCALE,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded down; it must fit
    in 64 bits.  Higher scores come first, ties by smaller id.  A pair without a negative in reach has no row.  Rows without
    an id or a label, without a vector, or with a component that is NULL or isn't finite take no part, on either side.
    Vectors are compared with those of their own length.  Repeated rows count once.  Ids and labels are whole numbers; other
    columns are not read.
    """

    def clean(rows: DataFrame) -> DataFrame:
        named = rows.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
        )
        kept = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & _finite(F.col("vector")))
        parts = kept.select("id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("parts"))
        return parts.withColumn("digest", F.xxhash64("label", "parts"))

    known = clean(vectors)
    count = known.count()
    blocks = count // min(max(count // FEW_BLOCKS, BLOCK_VECTORS[0]), BLOCK_VECTORS[1]) + 1
    none = F.lit(None).cast("array<struct<vec_id: long, score: long>>").alias("positives")
    columns = ["id", "label", "parts", "digest"]
    stored = known.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"), *columns, none)

    def visit(asked: DataFrame, find: Callable) -> DataFrame:
        every = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"), *columns, "positives")
        placed = stored.unionByName(every).repartitionById(blocks, F.col("block"))
        return placed.sortWithinPartitions("block", "asks").mapInArrow(_visit(find), _FOUND)

    def first(found: DataFrame, count: int, *by: str) -> DataFrame:
        best = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    asked = clean(anchors).dropDuplicates(["id", "digest"])
    near = first(visit(asked.select("*", none), _positives(positives)), positives, "anchor_id", "digest")
    pairs = near.groupBy(F.col("anchor_id").alias("id"), "digest").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    mined = first(visit(asked.join(pairs, ["id", "digest"]), _negatives(negatives, reach)), negatives, "anchor_id", "digest", "positive_id")
    return mined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
