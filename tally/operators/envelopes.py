"""Iterative upper and lower envelopes of many price series at once.

Per series: while more than two points remain, fit a least-squares line and
keep only the points strictly above it (upper) or strictly below it (lower).

All series and both sides advance together.  Points are never moved: each
carries an ``alive`` flag, and one round is a set of window sums over the
alive points of its (series, side) group followed by an exact side test, so a
round needs no shuffle beyond the first partitioning on the series key.
``rounds_per_job`` rounds are chained in one Spark job; then the state is
checkpointed to the cluster's checkpoint folder (short lineage, and a lost
executor recomputes at most one job) and the driver checks whether any group
still has more than two points.  Each round removes at least one point of
every group still running (least-squares residuals sum to zero, so not all
can lie strictly on one side), so the search ends after at most ``n - 2``
rounds for the longest series; groups that are done are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import checkpoint_dir

_WIDE = "decimal(38,0)"


def _alive_sum(value: Column, w) -> Column:
    return F.sum(F.when(F.col("_alive"), value)).over(w)


def _one_round(df: DataFrame, by: list[str], side: str, x: str) -> DataFrame:
    w = Window.partitionBy(*by)
    xs = F.col(x).cast(_WIDE)
    ys = F.col("_y")
    staged = df.select(
        "*",
        _alive_sum(F.lit(1).cast(_WIDE), w).alias("_n"),
        _alive_sum(xs, w).alias("_sx"),
        _alive_sum(xs * xs, w).alias("_sxx"),
        _alive_sum(ys, w).alias("_sy"),
        _alive_sum(xs * ys, w).alias("_sxy"),
    )
    n, sx, sxx, sy, sxy = (F.col(c) for c in ("_n", "_sx", "_sxx", "_sy", "_sxy"))
    offset = (n * ys - sy) * (n * sxx - sx * sx) - (n * sxy - sx * sy) * (n * xs - sx)
    sign = F.when(F.col(side) == "lower", F.lit(-1)).otherwise(F.lit(1))
    running = F.coalesce(n, F.lit(0)) > 2
    return staged.select(
        *[c for c in df.columns if c not in ("_alive", "_prev", "rounds")],
        F.when(running, F.col("_alive") & (offset * sign > 0)).otherwise(F.col("_alive")).alias("_alive"),
        F.when(running, F.col("_alive")).otherwise(F.col("_prev")).alias("_prev"),
        F.when(running, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
    )


def envelope_search(
    points: DataFrame, by: list[str], side: str = "side", x: str = "x", y: str = "y", rounds_per_job: int = 10
) -> DataFrame:
    """Run the envelope search on ``points`` grouped by ``by`` (which must include ``side``).

    ``side`` holds ``'upper'`` or ``'lower'``; ``y`` is a decimal with at most
    two places (tested exactly as an integer number of hundredths), ``x`` an
    integer that is never renumbered.  Returns the rows of the final set and of
    the fallback set (the last set of the search with at least two points),
    with ``rounds`` (fits done for the group), ``in_final`` and ``in_fallback``.
    """
    checkpoint_dir(points.sparkSession)
    base_cols = points.columns
    w = Window.partitionBy(*by)
    state = points.select(
        "*",
        (F.col(y) * 100).cast(_WIDE).alias("_y"),
        F.lit(True).alias("_alive"),
        F.lit(True).alias("_prev"),
        F.lit(0).alias("rounds"),
    )
    while True:
        for _ in range(rounds_per_job):
            state = _one_round(state, by, side, x)
        state = state.where(F.col("_alive") | F.col("_prev")).checkpoint()  # dropped points no longer matter
        alive_cnt = F.sum(F.col("_alive").cast("int")).over(w)
        if state.select(alive_cnt.alias("_left")).where(F.col("_left") > 2).isEmpty():
            break
    final_cnt = F.sum(F.col("_alive").cast("int")).over(w)
    out = state.withColumn("_final_cnt", final_cnt)
    return (
        out.withColumn("in_final", F.col("_alive"))
        .withColumn("in_fallback", F.when(F.col("_final_cnt") >= 2, F.col("_alive")).otherwise(F.col("_prev")))
        .where(F.col("in_final") | F.col("in_fallback"))
        .select(*base_cols, "rounds", "in_final", "in_fallback")
    )
