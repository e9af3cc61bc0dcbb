"""Ranks and running totals over a whole table, without bringing it to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir


def running_total(df: DataFrame, value: str, order: list[Column], rank: str, running: str, total: str) -> DataFrame:
    """Add each row's ``rank`` from 1, the ``running`` sum of ``value`` up to it, and the ``total`` of all rows.

    Rows are dealt to ranges of ``order``, which must tell all rows apart.  Each range counts and sums its own rows, and
    the sums of the ranges before it, one row each, are added.  The ranges are checkpointed, so that both steps see the same.
    """
    checkpoint_dir(df.sparkSession)
    kind = df.schema[value].dataType.simpleString()
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).cast(kind).alias(total),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    summed = F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = dealt.select("*", F.row_number().over(within).alias("_place"), summed.alias("_own"))
    return own.join(offsets, "_range").select(
        *df.columns, (F.col("_rows_before") + F.col("_place")).cast("bigint").alias(rank), (F.col("_sum_before") + F.col("_own")).cast(kind).alias(running), total
    )


def sum_sorted(df: DataFrame, keys: list[str], order: str, value: Column, name: str) -> DataFrame:
    """The sum of ``value`` per ``keys``, for rows that already lie together and sorted by ``keys`` and ``order``.

    Gives what ``groupBy`` gives, but reads each group in passing and builds no hash table of all groups.
    """
    group = Window.partitionBy(*keys).orderBy(order)
    total = F.sum(value).over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    summed = df.select(*keys, total.alias(name), F.row_number().over(group).alias("row number"))
    return summed.where(F.col("row number") == 1).drop("row number")
