"""Skew-resistant equi-joins by salting only the hot keys.

A handful of keys can hold a large share of a fact table; a plain shuffle join
sends each key to one task, so that task gets all of its rows.  Salting gives
every row of a hot key one of ``factor`` salt values and copies the matching
dimension row once per salt, so the hot key is spread over ``factor`` tasks.
Other keys keep salt 0 and a single dimension row.

* The hot-key set is the ``top`` keys by distinct rows, ties broken by key.
  It is bounded by ``top``, so it is the only thing brought to the driver,
  and both sides see exactly the same set.
* A fact row's salt is a hash of a column that varies within the key (such as
  an order id), so reruns give the same salts and salts are close to uniform.
* The join is on ``(key, salt)`` as two columns, so a salted key can never
  collide with a real key that happens to look like ``key-salt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

DEFAULT_TOP = 100
DEFAULT_FACTOR = 101


def key_counts(df: DataFrame, key: str, distinct_on: str | None = None, name: str = "cnt") -> DataFrame:
    """Rows (or distinct ``distinct_on`` values) per non-NULL key.

    A distinct count is planned on (key, distinct_on) first, so even a key
    holding a third of all rows is spread over many tasks before it is summed.
    """
    kept = df.where(F.col(key).isNotNull())
    agg = F.count_distinct(distinct_on) if distinct_on else F.count(F.lit(1))
    return kept.groupBy(key).agg(agg.cast("bigint").alias(name))


def hot_keys(df: DataFrame, key: str, top: int = DEFAULT_TOP, distinct_on: str | None = None, name: str = "cnt") -> DataFrame:
    """The ``top`` most frequent keys, ranked by count descending then key ascending, with ``rank_no``.

    ``orderBy().limit()`` is a top-k: each task keeps its own best ``top`` and
    only those are merged, so no task sees every key.
    """
    counts = key_counts(df, key, distinct_on, name)
    best = counts.orderBy(F.desc(name), F.asc(key)).limit(top)
    return best.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc(name), F.asc(key))))


def collect_hot_set(hot: DataFrame, key: str, top: int) -> list:
    """Bring the hot keys to the driver; at most ``top`` values, checked."""
    values = [r[0] for r in hot.select(key).collect()]
    if len(values) > top:
        raise ValueError(f"hot-key set has {len(values)} keys, more than top={top}")
    return values


def salt_column(key: str, hot_values: list, salt_source: list[str], factor: int = DEFAULT_FACTOR) -> Column:
    """Salt of a fact row: a hash of ``salt_source`` modulo ``factor`` for hot keys, else 0."""
    if not hot_values:
        return F.lit(0)
    h = F.pmod(F.xxhash64(*salt_source), F.lit(factor)).cast("int")
    return F.when(F.col(key).isin(hot_values), h).otherwise(F.lit(0))


def salt_fact(fact: DataFrame, key: str, hot_values: list, salt_source: list[str], factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Tag each fact row with its salt."""
    return fact.withColumn("salt", salt_column(key, hot_values, salt_source, factor))


def replicate_hot_keys(dim: DataFrame, key: str, hot_values: list, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Copy each hot dimension row once per salt 0..factor-1; other rows once with salt 0."""
    if not hot_values:
        return dim.withColumn("salt", F.lit(0))
    salts = F.when(F.col(key).isin(hot_values), F.sequence(F.lit(0), F.lit(factor - 1))).otherwise(F.array(F.lit(0)))
    return dim.withColumn("salt", F.explode(salts))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    salt_source: list[str],
    top: int = DEFAULT_TOP,
    factor: int = DEFAULT_FACTOR,
    hot_values: list | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` with hot keys salted; equal, as a multiset, to the plain join.

    ``dim`` must be unique on ``key``.  NULL keys never match, as in a plain
    equi-join.  The salt column is dropped from the result.
    """
    if hot_values is None:
        hot_values = collect_hot_set(hot_keys(fact, key, top), key, top)
    salted_fact = salt_fact(fact, key, hot_values, salt_source, factor)
    salted_dim = replicate_hot_keys(dim, key, hot_values, factor)
    return salted_fact.join(salted_dim, [key, "salt"], how).drop("salt")


def heavy_hitters(df: DataFrame, key: str, distinct_on: str, share: float = 0.01, lg_k: int = 18) -> DataFrame:
    """Keys holding at least about ``share`` of all distinct ``distinct_on`` values, with estimated counts, in one pass.

    One HyperLogLog sketch per key is built and merged map-side (a key with
    few rows keeps a small exact list; only big keys grow to ``2**lg_k``
    registers), so no raw row is shuffled.  With ``lg_k=18`` an estimate is
    within about 0.2% of the exact count (one standard error).  The cut is at
    ``0.75 * share`` of the estimated total, so every key at or above
    ``share`` is kept and none below ``share / 2`` is.
    """
    checkpoint_dir(df.sparkSession)
    sketches = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.hll_sketch_agg(distinct_on, lg_k).alias("sk"))
    # One pass over the raw rows: the per-key estimates are saved, then both the
    # total and the cut read the saved estimates.
    est = sketches.select(key, F.hll_sketch_estimate("sk").cast("double").alias("est_cnt")).checkpoint()
    total = est.agg(F.sum("est_cnt")).scalar()
    return est.where(F.col("est_cnt") >= F.lit(0.75 * share) * total)


def frequent_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys holding at least ``share`` of the rows with a key, brought to the driver: at most ``2 / share`` values.

    Meant for choosing how rows are dealt out, not for results: a key a little
    below ``share`` may be among them, as counts are estimated.  Every task
    counts a bounded number of keys, so what is merged does not grow with the
    number of keys or rows.
    """
    most = round(2 / share)
    counted = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(2 * most))
    found, total = df.where(F.col(key).isNotNull()).agg(counted, F.count(F.lit(1))).first()
    return [item for item, count in found if count >= share * total]
