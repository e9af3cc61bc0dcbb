"""Join every document with the one that follows it by id, however the ids are spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir


def following_ids(ids: DataFrame) -> DataFrame:
    """Add ``next_id`` to rows with a column ``id``: the next larger id, and after the largest the smallest.

    Spark deals the ids to ranges by their quantiles, so sparse or negative ids make no range large.  Only the first id of
    each range is looked at across ranges.
    """
    checkpoint_dir(ids.sparkSession)
    dealt = ids.repartitionByRange("id").withColumn("range", F.spark_partition_id()).checkpoint()
    follows = F.lead("id").over(Window.orderBy("range"))
    firsts = dealt.groupBy("range").agg(F.min("id").alias("id")).select("range", F.coalesce(follows, F.min("id").over(Window.partitionBy())).alias("first"))
    within = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return dealt.withColumn("next_id", within).join(firsts, "range").select(*ids.columns, F.coalesce("next_id", "first").alias("next_id"))


def with_next(docs: DataFrame, id_col: str, text_col: str, head: Column, *others: str) -> DataFrame:
    """``docs`` with ``next_<column>`` for ``text_col`` and ``others`` of the document that follows by id.

    Of the next text only the first ``head`` characters are carried, an expression of the row itself.  A single document
    follows itself.  Rows without an id have no place in the order and are left out.  Ids should be unique: rows that share
    one are each joined with every row of the next id.
    """
    known = docs.where(F.col(id_col).isNotNull())
    asked = following_ids(known.groupBy(F.col(id_col).alias("id")).agg(F.max(head).alias("head")))
    start = F.col(text_col).substr(F.lit(1), F.col("asked.head")).alias(f"next_{text_col}")
    # Both joins deal the documents by id, so they are computed and shuffled only once.
    answers = known.alias("doc").join(asked.hint("merge").alias("asked"), F.col(f"doc.{id_col}") == F.col("asked.next_id"))
    answers = answers.select("asked.id", start, *(F.col(f"doc.{c}").alias(f"next_{c}") for c in others)).alias("answer")
    joined = known.alias("doc").join(answers.hint("merge"), F.col(f"doc.{id_col}") == F.col("answer.id"))
    return joined.select("doc.*", *(f"answer.next_{c}" for c in (text_col, *others)))
