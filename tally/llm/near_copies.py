"""Group documents whose texts are equal or nearly equal.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8; a class is everything that links connect.

1. One pass over the texts gives each a digest and the band hashes of its
   DartMinHash signature.  Equal texts are one node from here on.
2. Nodes that share a band are candidates.  They are not paired with each
   other: each is paired with two leaders of the band.  One is the node whose
   bands are the most crowded, which is the text that the others were copied
   from; the other is drawn by hash, anew in every band.
3. The shingle sets of each pair are compared exactly, and components are taken
   over the links that remain.
4. Texts that share a band but no component may still be linked past the
   leaders.  Of each such text the rarest shingles are looked up: two texts that
   are alike enough must share one of them, early enough in both.  The pairs
   found so are compared exactly too, and their links join components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.byte_blocks import flat_bytes, small_batches
from tally.llm.components import components, joined_components
from tally.llm.dart_minhash import WORDS, bands, number_repeats, shingles, signatures
from tally.session import checkpoint_dir, write_snapshot

SIMILARITY = 0.8
#: 25 bands of 5 coordinates miss 1 pair in 20,000 at similarity 0.8.
BANDS = 25
BAND_WIDTH = 5
#: Size of the filter that tells most texts without a candidate apart before they are shuffled: 8 MB for any corpus.
FILTER_BITS = 1 << 26


def _sign(words: int, counted: bool):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            row, element = shingles(*flat_bytes(batch.column("text")), words)
            keys = bands(signatures(row, element, batch.num_rows, counted), BANDS, BAND_WIDTH).view(np.int64)
            filled = np.bincount(row, minlength=batch.num_rows) > 0
            offsets = np.append(0, np.cumsum(filled * BANDS)).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), column], ["id", "digest", "bands"])

    return sign


def _similarity(row: np.ndarray, element: np.ndarray, pairs: int, counted: bool) -> np.ndarray:
    """Jaccard similarity of the elements of rows ``2k`` and ``2k + 1``, as sets or as counted sets."""
    order = np.lexsort((row & 1, element, row >> 1))
    row, element = row[order], element[order]
    starts = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(element) != 0)))
    weight = np.diff(np.append(starts, len(row))) if counted else np.ones(len(starts), np.int64)
    row, element = row[starts], element[starts]
    both = np.flatnonzero((row[1:] == row[:-1] + 1) & (row[:-1] & 1 == 0) & (element[1:] == element[:-1]))
    shared = np.bincount(row[both] >> 1, np.minimum(weight[both], weight[both + 1]), pairs)
    return shared / np.maximum(np.bincount(row >> 1, weight, pairs) - shared, 1)


def _compare(words: int, counted: bool):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text_a", "text_b"):
            (left, at), (right, to) = (flat_bytes(batch.column(name)) for name in ("text_a", "text_b"))
            (row_a, a), (row_b, b) = shingles(left, at, words), shingles(right, to, words)
            likeness = _similarity(np.concatenate([row_a * 2, row_b * 2 + 1]), np.concatenate([a, b]), batch.num_rows, counted)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(likeness)], ["a", "b", "similarity"])

    return compare


def _list_shingles(words: int, counted: bool):
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            row, element = shingles(*flat_bytes(batch.column("text")), words)
            element = number_repeats(row, element) if counted else element
            order = np.lexsort((element, row))
            row, element = row[order], element[order]
            new = np.append(True, (np.diff(row) != 0) | (np.diff(element) != 0))[: len(row)]
            row, element = row[new], element[new]
            size = np.bincount(row, minlength=batch.num_rows)[row]
            node = batch.column("node").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([node, pa.array(size), pa.array(element.view(np.int64))], ["node", "size", "shingle"])

    return list_shingles


def band_members(nodes: DataFrame) -> DataFrame:
    """``node`` (a struct of digest and id), ``band`` and its ``size`` for every band that several nodes share."""
    members = nodes.select(F.struct("digest", "id").alias("node"), F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(crowded, "band")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of nodes of which one leads a band that both are in."""
    ranked = members.join(members.groupBy("node").agg(F.sum("size").alias("crowd")), "node")
    leaders = ranked.groupBy("band").agg(
        F.max_by("node", F.struct("crowd", "node")).alias("hub"), F.min_by("node", F.xxhash64("band", "node.digest")).alias("drawn")
    )
    led = members.join(leaders, "band").select("node", F.explode(F.array("hub", "drawn")).alias("leader")).where("node != leader")
    return led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def divided_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the nodes that share a band with a node of another component."""
    rooted = members.join(roots.withColumnRenamed("node", "digest"), F.col("node.digest") == F.col("digest"), "left")
    rooted = rooted.select("node", "band", F.coalesce("root", "node.digest").alias("root"))
    divided = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return rooted.join(divided, "band", "left_semi").select("node", "root").distinct()


def pairs_by_rare_shingles(listed: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of nodes with different roots that can reach ``similarity``, and few that can't.

    ``listed`` has ``node``, ``size`` and ``shingle``, ``roots`` has ``node`` and ``root``.  Shingles are put in one order for all nodes, rarest
    first.  From the first shingle that two nodes share, both must have enough left to reach the needed overlap.
    In the group of a shingle, the component with most members is not paired with itself.
    """
    uses = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    rarest_last = Window.partitionBy("node").orderBy(F.desc("uses"), F.desc("shingle"))
    early = listed.join(uses, "shingle").withColumn("left", F.row_number().over(rarest_last))
    early = early.where(F.col("left") >= F.col("size") * similarity - 1e-6).drop("uses").join(roots, "node").checkpoint()
    per_root = early.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("members"))
    mixed = per_root.groupBy("shingle").agg(F.max_by("root", F.struct("members", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    early = early.join(mixed.where("roots > 1").drop("roots"), "shingle")
    one, other = early.where("root != main").alias("x"), early.alias("y")
    needed = (F.col("x.size") + F.col("y.size")) * (similarity / (1 + similarity)) - 1e-6
    enough = F.least("x.left", "y.left") >= needed
    met = one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & enough)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def possibly_among(rows: DataFrame, keys: DataFrame, name: str = "digest", bits: int = FILTER_BITS) -> DataFrame:
    """All rows whose ``name`` is in ``keys``, and few others, without a shuffle of ``rows``.

    Every key sets one of ``bits`` bits, which are broadcast in pages.  Their size doesn't depend on the keys; the more
    there are, the more other rows pass.
    """
    place = F.pmod(F.xxhash64(name), F.lit(bits))
    page, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    pages = keys.select(page.alias("page"), bit.alias("bit")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    octet = F.conv(F.hex(F.substring("bitmap", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("getbit(octet, cast(bit % 8 as int))")
    met = rows.select("*", page.alias("page"), bit.alias("bit")).join(F.broadcast(pages), "page")
    return met.withColumn("octet", octet).where(is_set == 1).select(*rows.columns)


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``text``.  The nodes are written first, since they are read twice."""
    spark = nodes.sparkSession
    nodes = spark.read.parquet(write_snapshot(nodes, "near_copy_candidates", checkpoint_dir(spark)))
    texts = possibly_among(texts, nodes.select("node.digest"))
    same = (F.col("node.id") == texts["id"]) & (F.col("node.digest") == texts["digest"])
    return texts.join(nodes, same).select("node", "text").dropDuplicates(["node"])


def near_copy_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    words: int = WORDS,
    counted: bool = False,
) -> DataFrame:
    """``id_col`` and ``class_id`` (the smallest id of the class) of every document.

    With ``counted`` a shingle weighs as much as it has occurrences; by default a text is a plain set.  Words are what
    white space separates; a text of fewer than ``words`` words is one shingle.  A text without words, or NULL, is in a
    class of its own.  Repeated rows are returned as often as they come.  Texts whose ids are all NULL are grouped only
    with equal texts.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(_sign(words, counted), f"id {id_type}, digest binary, bands array<long>").checkpoint()
    nodes = signed.where(F.size("bands") > 0).groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))

    members = band_members(nodes).checkpoint()
    bodies = _texts_of(members.select("node").distinct(), texts).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(bodies.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
        pairs = pairs.select(F.col("a.digest").alias("a"), F.col("b.digest").alias("b"), "text_a", "text_b")
        compared = pairs.mapInArrow(_compare(words, counted), "a binary, b binary, similarity double")
        return compared.where(F.col("similarity") >= similarity).select("a", "b")

    roots = components(linked(candidate_pairs(members)))
    # A 64-bit key keeps the shingle rows small.  Texts that share a key are looked up together and compared apart.
    divided = divided_nodes(members, roots).withColumn("key", F.xxhash64("node.digest")).checkpoint()
    listed = bodies.join(divided, "node").select(F.col("key").alias("node"), "text")
    listed = listed.mapInArrow(_list_shingles(words, counted), "node long, size long, shingle long")
    late = pairs_by_rare_shingles(listed, divided.select(F.col("key").alias("node"), F.xxhash64("root").alias("root")), similarity)
    for side in ("a", "b"):
        late = late.withColumnRenamed(side, "key").join(divided.select("key", F.col("node").alias(side)), "key").drop("key")
    roots = joined_components(roots, linked(late))

    rooted = signed.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "id", F.coalesce("root", "digest").alias("root"), (F.size("bands") > 0).alias("has_words")
    )
    smallest = rooted.where("has_words").groupBy("root").agg(F.min("id").alias("class_id"))
    classed = rooted.join(smallest, "root", "left")
    return classed.select(F.col("id").alias(id_col), F.when(F.col("has_words"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"))


def run_near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, named by its smallest document id."""
    return near_copy_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
