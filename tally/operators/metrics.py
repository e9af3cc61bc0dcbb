"""Exact ratios and period-over-period change.

Percentages are rounded half up to two places on exact integers, so a value
such as 23 of 160 gives 14.38 and never suffers from binary floating point or
a second rounding of a truncated decimal quotient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column, scale: int) -> Column:
    return (c * F.lit(10**scale)).cast(_WIDE) if scale else c.cast(_WIDE)


def ratio_pct(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """``100 * num / den`` rounded half up (away from zero) to 2 places, as ``decimal(20,2)``.

    ``scale`` is the number of decimals of both inputs (2 for money); the
    inputs are turned into exact integers first.  NULL when ``den`` is 0 or NULL.
    """
    n = _unscaled(_col(num), scale)
    d = _unscaled(_col(den), scale)
    an, ad = F.abs(n), F.abs(d)
    top = an * F.lit(20000).cast(_WIDE) + ad
    bottom = ad * F.lit(2).cast(_WIDE)
    hundredths = ((top - F.pmod(top, bottom)) / bottom).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed / F.lit(100)).cast("decimal(20,2)"))


def mean_half_up(total: Column | str, count: Column | str, scale: int = 2, out: str = "decimal(22,2)") -> Column:
    """``total / count`` rounded half up to ``scale`` places, exactly; NULL when count is 0."""
    t = _unscaled(_col(total), scale)
    c = _col(count).cast(_WIDE)
    top = F.abs(t) * F.lit(2).cast(_WIDE) + c
    bottom = c * F.lit(2).cast(_WIDE)
    units = ((top - F.pmod(top, bottom)) / bottom).cast(_WIDE)
    signed = F.when(t < 0, -units).otherwise(units)
    return F.when(c > 0, (signed / F.lit(10**scale)).cast(out))


def pct_change(df: DataFrame, cols: dict[str, str], order: str, by: list[str] | None = None, scale: int = 0) -> DataFrame:
    """Add ``100 * (x - prev) / prev`` for each ``{source: target}`` column.

    ``prev`` is the value on the nearest earlier row in ``order`` within ``by``
    (missing periods are skipped, not zero-filled).  NULL on the first row and
    when ``prev`` is 0.  Without ``by`` the window is a single partition, so use
    it only on already-aggregated rows such as one row per week.
    """
    w = Window.orderBy(order) if not by else Window.partitionBy(*by).orderBy(order)
    prev = {src: f"_prev_{src}" for src in cols}
    # Each previous value is taken once, then used by the exact ratio.
    out = df.select("*", *[F.lag(src).over(w).alias(p) for src, p in prev.items()])
    out = out.select(
        *df.columns, *[ratio_pct(F.col(src) - F.col(prev[src]), F.col(prev[src]), scale).alias(dst) for src, dst in cols.items()]
    )
    return out


def conditional_count(cond: Column, weight: Column | None = None) -> Column:
    """Count (or weight) of rows meeting ``cond``; a NULL condition counts as false."""
    w = F.lit(1) if weight is None else weight
    return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("bigint")


def arrival_delay(
    df: DataFrame, event: str, arrival: str, by: list[Column], late_days: int = 2, accuracy: int = 10000
) -> DataFrame:
    """How long rows take to arrive after their event, per group: rows, late rows, mean, p95 and max delay in days.

    Delays are whole days between the event date and the arrival date.  All
    figures are aggregates that combine map-side (the 95th percentile through
    ``percentile_approx``), so a group holding most rows never lands whole in
    one task.  ``late_cnt`` counts rows arriving more than ``late_days`` days after.
    """
    delay = F.datediff(F.to_date(arrival), F.to_date(event))
    return df.withColumn("_delay", delay).groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_cnt"),
        conditional_count(F.col("_delay") > late_days).alias("late_cnt"),
        F.round(F.avg("_delay"), 2).alias("mean_delay_days"),
        F.percentile_approx("_delay", 0.95, accuracy).alias("p95_delay_days"),
        F.max("_delay").alias("max_delay_days"),
    )
