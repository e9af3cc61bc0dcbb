"""Mix documents of several sources to target weights.

Sources share a budget of words by weight, but none gives more than
``max_epochs`` times what it has; the excess goes to the others by weight until
every share is feasible.  That is water-filling: sources are full up to one
level of words per weight, and the level follows from cumulative sums over the
sources ordered by how soon they are full.

A share of 1.3 times a source repeats every document once and takes three tenths
of the words again.  Documents are taken whole, in a seeded random order, until
the extra words are reached.  The order is cut at a histogram of its hash, so
only one small slice of a source is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2.0
#: Slices of a source's random order; the last one taken is sorted, about 1 in so many documents.
SLICES = 4096


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` words to each row of ``sources`` (``source``, ``source_size``), one row per source.

    Weights repeat over the sources by code point, a NULL source last.
    """
    listed = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (listed % len(weights) + 1).cast("int")).cast("double"))
    limited = weighted.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    rest = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.lit(float(budget)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    # Full sources come first; the first source that its share doesn't fill sets the level for all after it.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct("cap_rank", "level"))).over(whole)["level"]
    ranked = limited.withColumn("level", level).withColumn("cap_rank", F.row_number().over(fullest)).withColumn("open_level", open_level)
    share = F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap")))
    return ranked.select("source", "source_size", share.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """``id_col``, ``size`` (words), ``source_size``, ``target`` (words of its source) and ``copies`` of every document.

    ``copies`` is how often the mix holds the document: the whole part of ``target / source_size`` or one more, never
    above ``max_epochs``.  The words taken from a source miss its target by less than its longest document.
    The order is a hash of id, text and ``seed``, so reruns agree; repeated rows stand together in it and are counted
    one by one.  A NULL text has no words and a NULL source is a source of its own.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"), draw.alias("draw")
    )
    sized = sized.withColumn("slice", F.shiftright("draw", 63 - SLICES.bit_length() + 1)).checkpoint()
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, budget, max_epochs)

    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    plan = (
        slices.withColumn("before", F.coalesce(F.sum("slice_size").over(order), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("epochs", epochs)
        .withColumn("extra", F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before"))  # words still wanted here
        .select("of", F.col("slice").alias("at"), "source_size", "target", "epochs", "extra", "slice_size")
    )
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    result = [F.col("id").alias(id_col), "size", "source_size", "target"]
    settled = (F.col("extra") <= 0) | (F.col("extra") >= F.col("slice_size"))
    whole = placed.where(settled).select(*result, (F.col("epochs") + (F.col("extra") > 0).cast("int")).cast("int").alias("copies"))
    running = Window.partitionBy("source", "slice").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("size").over(running) - F.col("size") / 2  # taken if most of the document lies before the cut
    split = placed.where(~settled).withColumn("more", (middle < F.col("extra")).cast("int"))
    return whole.unionByName(split.select(*result, (F.col("epochs") + F.col("more")).cast("int").alias("copies")))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
