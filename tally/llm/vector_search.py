"""Nearest neighbours by cosine, with one pruned graph per shard of the vectors.

Vectors are dealt to shards of about ``SHARD_VECTORS`` by hash.  A shard's
vectors and the queries, in blocks, meet in one task: it builds the graph, lets
the queries search it and keeps the best of each.  The best of all shards are
ranked at the end.  Equal vectors are indexed once with their smallest ids, so
one very common vector fills neither a shard nor a neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.pruned_graph import PrunedGraph

SHARD_VECTORS = 4096
NEIGHBOURS = 5
#: Vectors that a query compares exactly in each shard; finds 99% of the true neighbours in 64 dimensions.
SEARCH_BEAM = 160
#: Scores equal to so many digits are ties: vectors of one direction differ in the last ones by rounding.
TIE_DIGITS = 12
QUERY_BLOCK = 512


def _usable(vector: Column) -> Column:
    """Vectors with a direction: not NULL, not zero, every component a finite number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & whole & F.exists(vector, lambda x: x != 0)


def _search_shards(neighbours: int, beam: int):
    def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vectors = np.asarray(batch.column("vector").flatten(), np.float64).reshape(batch.num_rows, -1)
        return vectors, np.sqrt((vectors**2).sum(axis=1))

    def answer(shard: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        graph, vectors, lengths, ids = shard
        asked, asked_lengths = rows_of(batch)
        found, _ = graph.search((asked / asked_lengths[:, None]).astype(np.float32), min(beam, max(graph.size, 1)))
        query, rank = np.nonzero(found < graph.size)
        found = found[query, rank]
        score = np.einsum("ij,ij->i", asked[query], vectors[found]) / (asked_lengths[query] * lengths[found])
        own = np.diff(ids.offsets.to_numpy())[found]
        flat = np.repeat(ids.offsets.to_numpy()[found], own) + np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        query, score, vector = np.repeat(query, own), np.repeat(score, own), ids.values.to_numpy()[flat]
        asker = batch.column("ids").flatten().to_numpy()[query]
        other = asker != vector
        query, score, vector, asker = query[other], score[other], vector[other], asker[other]
        order = np.lexsort((vector, -score.round(TIE_DIGITS), query))
        query = query[order]
        first = np.searchsorted(query, query, side="left")
        order = order[np.arange(len(order)) - first < neighbours]
        return pa.RecordBatch.from_arrays([pa.array(asker[order]), pa.array(vector[order]), pa.array(score[order])], ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its vectors before the queries."""
        current, held, shard = None, [], None
        for batch in batches:
            keys = np.asarray(batch.column("shard")) * 2 + np.asarray(batch.column("asks"))
            cuts = np.flatnonzero(np.diff(keys)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if start == end:
                    continue
                part, number, asks = batch.slice(start, end - start), keys[start] // 2, keys[start] % 2
                if number != current:
                    current, held, shard = number, [], None
                if not asks:
                    held.append(part)
                    continue
                if shard is None and held:
                    nodes = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    vectors, lengths = rows_of(nodes)
                    ids = nodes.column("ids")
                    shard = PrunedGraph((vectors / lengths[:, None]).astype(np.float32)), vectors, lengths, ids
                for block in range(0, part.num_rows if shard else 0, QUERY_BLOCK):
                    yield answer(shard, part.slice(block, QUERY_BLOCK))

    return search


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = NEIGHBOURS,
    beam: int = SEARCH_BEAM,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the nearest vectors found for each query.

    A query is not its own neighbour, and equal scores go to the smaller id.  Vectors that are NULL or zero, that hold a
    NULL or a number that isn't finite, or that have no id take no part, on either side.  Vectors are compared with those of
    their own length.
    Repeated rows count once.  Other columns are not read.
    """

    def clean(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return kept.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("hash", F.xxhash64("vector"))

    known = clean(vectors)
    # Every length has shards of its own, numbered from ``first`` to ``last``.
    ranges, shards = [], 0
    for length, count in known.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect():
        first, shards = shards, shards + max(1, round(count / shard_vectors))
        ranges.append((length, first, shards - 1))
    numbers = F.broadcast(vectors.sparkSession.createDataFrame(ranges, "length int, first long, last long"))

    def with_shards(rows: DataFrame) -> DataFrame:
        return rows.withColumn("length", F.size("vector")).join(numbers, "length")

    smallest = Window.partitionBy("hash", "vector").orderBy("id")
    # Of equal vectors, a query can only return the smallest ids, and one more in case it is among them.
    indexed = known.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= neighbours + 1)
    nodes = indexed.groupBy("hash", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    asked = clean(queries).dropDuplicates(["id", "hash"])
    own = F.col("first") + F.pmod("hash", F.col("last") - F.col("first") + 1)
    stored = with_shards(nodes).select(own.alias("shard"), F.lit(0).alias("asks"), "ids", "vector")
    every = F.explode(F.sequence("first", "last")).alias("shard")
    asking = with_shards(asked).select(every, F.lit(1).alias("asks"), F.array("id").alias("ids"), "vector")
    found = (
        stored.unionByName(asking)
        .repartitionById(max(1, shards), F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "asks")
        .mapInArrow(_search_shards(neighbours, beam), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DIGITS)), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
