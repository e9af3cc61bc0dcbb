"""Least-squares fits over many series at once.

Fits are grouped aggregates (``regr_*``), one row per series, so any number of
series is fitted in one pass with map-side partial sums.  The p-value of the
slope is the two-sided t-test, computed from ``r`` through the regularised
incomplete beta function ``I(1 - r^2; (n - 2) / 2, 1 / 2)`` of the Commons
Math library that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)``, evaluated per row by the JVM (no Python)."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def ols_columns(y: Column | str, x: Column | str) -> list[Column]:
    """Aggregate expressions: n, slope, intercept and the centred sums of squares and products."""
    yc, xc = _col(y).cast("double"), _col(x).cast("double")
    return [
        F.regr_count(yc, xc).alias("n"),
        F.regr_slope(yc, xc).alias("slope"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
    ]


def fit_statistics(fit: DataFrame) -> DataFrame:
    """Add r, r_squared, std_err and p_value to a frame holding the columns of ``ols_columns``.

    r is NULL when the slope is NULL or all y are equal; std_err and p_value
    are NULL when r is NULL or n < 3.
    """
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    r = F.when(F.col("slope").isNotNull() & (syy > 0), sxy / F.sqrt(sxx * syy))
    out = fit.withColumn("r", r).withColumn("r_squared", F.col("r") * F.col("r"))
    one_minus = F.least(F.greatest(F.lit(1.0) - F.col("r_squared"), F.lit(0.0)), F.lit(1.0))
    ok = F.col("r").isNotNull() & (n >= 3)
    std_err = F.sqrt(one_minus * syy / sxx / (n - 2))
    p = regularized_beta(one_minus, (n - 2) / 2.0, F.lit(0.5))
    return out.withColumn("std_err", F.when(ok, std_err)).withColumn("p_value", F.when(ok, p))


def ols_fit(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Simple OLS of ``y`` on ``x`` per ``by`` group: n, slope, intercept, r, r_squared, p_value, std_err."""
    fit = df.groupBy(*by).agg(*ols_columns(y, x))
    return fit_statistics(fit).select(*by, "n", "slope", "intercept", "r", "r_squared", "p_value", "std_err")


def fitted_line(df: DataFrame, model: DataFrame, x: str, by: list[str], name: str = "fitted") -> DataFrame:
    """Evaluate each group's line ``slope * x + intercept`` at every row (NULL without a fit)."""
    m = model.select(*by, "slope", "intercept")
    joined = df.join(m, by, "left")
    return joined.withColumn(name, F.col("slope") * F.col(x) + F.col("intercept")).drop("slope", "intercept")


def side_of_line(x: Column | str, y_unscaled: Column | str, by: list[str]) -> Column:
    """Exact sign of a point's offset from its group's least-squares line, times a positive factor.

    ``(n*y - Sy) * (n*Sxx - Sx^2) - (n*Sxy - Sx*Sy) * (n*x - Sx)`` in 38-digit
    integer arithmetic, for integer ``x`` and integer-valued ``y_unscaled``
    (decimal prices times 100).  Positive above the line, negative below, zero
    on it.  The sums are window aggregates over ``by``.
    """
    w = Window.partitionBy(*by)
    xs = _col(x).cast(_WIDE)
    ys = _col(y_unscaled).cast(_WIDE)
    n = F.count(F.lit(1)).over(w).cast(_WIDE)
    sx = F.sum(xs).over(w).cast(_WIDE)
    sxx = F.sum(xs * xs).over(w).cast(_WIDE)
    sy = F.sum(ys).over(w).cast(_WIDE)
    sxy = F.sum(xs * ys).over(w).cast(_WIDE)
    return (n * ys - sy) * (n * sxx - sx * sx) - (n * sxy - sx * sy) * (n * xs - sx)
