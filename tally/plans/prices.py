"""Price-series analysis: range scans, bar ordinals, closing-price trends and the upper/lower trend channel.

Bars are numbered per ticker 1..n in day order, so weekends, holidays and
missing days leave no gaps in x.  Per-ticker windows are bounded: a ticker has
at most one bar per calendar day.  The ordinal window and the copy removal
share one shuffle on ``ticker``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.envelopes import envelope_search
from tally.operators.regression import ols_fit, side_of_line
from tally.sources.tables import distinct_by_key, read_table

RANGE_START = "2020-03-01"
RANGE_END = "2020-04-13"
LATEST_N = 5


def price_range_scan(bars: DataFrame, start: str = RANGE_START, end: str = RANGE_END, tickers: list[str] | None = None) -> DataFrame:
    """Bars of ``tickers`` (all when None) with ``start <= day <= end``, copies removed, without the adjusted close."""
    cond = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if tickers:
        cond = cond & F.col("ticker").isin(tickers)
    return distinct_by_key(bars.where(cond).select("ticker", "day", "open", "high", "low", "close", "volume"), "price_bars")


def bar_ordinals(bars: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per (ticker, day) with ``x``, the day's 1-based position among the ticker's days.

    ``dense_rank`` gives copies the same x and leaves no gap, and removing the
    copies afterwards reuses the window's partitioning on ``ticker``.
    """
    w = Window.partitionBy("ticker").orderBy("day")
    ranked = bars.select("ticker", "day", *cols).withColumn("x", F.dense_rank().over(w).cast("int"))
    return ranked.dropDuplicates(["ticker", "day"]).select("ticker", "day", "x", *cols)


def latest_bars(bars: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The ``n`` latest bars of every ticker (copies count once)."""
    w = Window.partitionBy("ticker").orderBy(F.desc("day"))
    distinct = bars.select("ticker", "day", "high", "low", "close").withColumn("_r", F.dense_rank().over(w))
    return distinct.where(F.col("_r") <= n).dropDuplicates(["ticker", "day"]).drop("_r")


def close_trend_fit(bars: DataFrame) -> DataFrame:
    """OLS of close on bar ordinal per ticker, with r, R squared, p-value and slope standard error.

    Bars without a close take no part; a ticker that has none at all keeps its row, with n = 0.
    """
    return ols_fit(bar_ordinals(bars, ("close",)), "x", "close", ["ticker"])


def price_bar_gaps(bars: DataFrame) -> DataFrame:
    """Weekdays without a bar between a ticker's first and last bar, told apart by whether any other ticker traded.

    Each bar looks only at the next one, and only gaps are expanded into days.
    A copy of a bar has the same day as its neighbour and so leaves no gap.
    """
    following = F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))
    gaps = bars.select("ticker", F.col("day").alias("prev_day"), following.alias("next_day")).where(F.datediff("next_day", "prev_day") > 1)
    between = F.sequence(F.date_add("prev_day", 1), F.date_sub("next_day", 1))
    missed = gaps.select("ticker", F.explode(between).alias("day"), "prev_day", "next_day").where(F.weekday("day") < 5)
    # At most one row per calendar day, however many tickers there are.
    traded = F.broadcast(bars.select("day").distinct().withColumn("kind", F.lit("missing")))
    return missed.join(traded, "day", "left").select("ticker", "day", F.coalesce("kind", F.lit("closed")).alias("kind"), "prev_day", "next_day")


def close_trend_line(bars: DataFrame) -> DataFrame:
    """The close trend evaluated at every bar; the fit is a window aggregate on the ordinals' partitioning."""
    w = Window.partitionBy("ticker")
    ords = bar_ordinals(bars, ("close",))
    y, x = F.col("close").cast("double"), F.col("x").cast("double")
    return ords.select(
        "ticker", "day", "x", (F.regr_slope(y, x).over(w) * F.col("x") + F.regr_intercept(y, x).over(w)).alias("fitted")
    )


def bars_above_high_trend(bars: DataFrame) -> DataFrame:
    """One round of the channel search: bars strictly above their ticker's least-squares line through the highs (exact test)."""
    pts = bar_ordinals(bars, ("high",)).where(F.col("high").isNotNull())
    side = side_of_line("x", (F.col("high") * 100).cast("decimal(38,0)"), ["ticker"])
    return pts.withColumn("_side", side).where(F.col("_side") > 0).select("ticker", "day", "x", "high")


def _envelope_points(bars: DataFrame, sides: tuple[str, ...]) -> DataFrame:
    """Highs (upper side), lows (lower side) or both of every bar, generated from one row so the
    ticker partitioning of the ordinals carries into the search."""
    ords = bar_ordinals(bars, ("high", "low", "close"))
    column = {"upper": "high", "lower": "low"}
    values = F.array(*[F.struct(F.lit(side).alias("side"), F.col(column[side]).alias("y")) for side in sides])
    points = ords.select("ticker", "day", "x", "close", F.inline(values))
    return points.where(F.col("y").isNotNull()).select("ticker", "side", "day", "x", "y", "close")


def envelopes(bars: DataFrame, sides: tuple[str, ...] = ("upper", "lower")) -> DataFrame:
    """Upper and lower envelope search, or one of them, over every ticker at once (see ``envelope_search``)."""
    return envelope_search(_envelope_points(bars, sides), ["ticker", "side"])


def upper_envelope(bars: DataFrame, search: DataFrame | None = None) -> DataFrame:
    """Bars left by the upper envelope search, with the rounds it took (``search`` reuses a finished search)."""
    s = envelopes(bars, ("upper",)) if search is None else search
    return s.where((F.col("side") == "upper") & F.col("in_final")).select(
        "ticker", "day", "x", F.col("y").alias("high"), F.col("rounds").cast("int").alias("rounds")
    )


def lower_envelope(bars: DataFrame, search: DataFrame | None = None) -> DataFrame:
    """Bars left by the lower envelope search, with the rounds it took (``search`` reuses a finished search)."""
    s = envelopes(bars, ("lower",)) if search is None else search
    return s.where((F.col("side") == "lower") & F.col("in_final")).select(
        "ticker", "day", "x", F.col("y").alias("low"), F.col("rounds").cast("int").alias("rounds")
    )


def trend_channel(bars: DataFrame, on_degenerate: str = "null", search: DataFrame | None = None) -> DataFrame:
    """Every bar with its uptrend and downtrend: closes fitted on the upper and lower envelope survivors.

    ``on_degenerate="null"`` fits the final sets, so a side whose search ends
    with fewer than two bars has a NULL line.  ``"previous"`` fits the last set
    of the search that still had two bars.
    """
    s = envelopes(bars) if search is None else search
    member = {"null": "in_final", "previous": "in_fallback"}[on_degenerate]
    fits = (
        s.where(F.col(member) & F.col("close").isNotNull())
        .groupBy("ticker")
        .agg(
            *[
                F.regr_slope(F.when(F.col("side") == sd, F.col("close").cast("double")), F.col("x").cast("double")).alias(f"{sd}_slope")
                for sd in ("upper", "lower")
            ],
            *[
                F.regr_intercept(F.when(F.col("side") == sd, F.col("close").cast("double")), F.col("x").cast("double")).alias(f"{sd}_icpt")
                for sd in ("upper", "lower")
            ],
        )
    )
    ords = bar_ordinals(bars, ("close",))
    joined = ords.join(fits, "ticker", "left")
    return joined.select(
        "ticker", "day", "x", "close",
        (F.col("upper_slope") * F.col("x") + F.col("upper_icpt")).alias("uptrend"),
        (F.col("lower_slope") * F.col("x") + F.col("lower_icpt")).alias("downtrend"),
    )


def channel_breakouts(channel: DataFrame) -> DataFrame:
    """Bars whose close is above the uptrend ('above') or below the downtrend ('below'); a bar can give both.

    Both sides come from one pass over the channel rows.
    """
    c = F.col("close").cast("double")
    sides = F.array(
        F.struct(F.lit("above").alias("side"), (c > F.col("uptrend")).alias("out"), F.col("uptrend").alias("bound")),
        F.struct(F.lit("below").alias("side"), (c < F.col("downtrend")).alias("out"), F.col("downtrend").alias("bound")),
    )
    return (
        channel.select("ticker", "day", "close", F.inline(sides))
        .where(F.col("out"))
        .select("ticker", "day", "side", "close", "bound")
    )


# ---------------------------------------------------------------- jobs


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


def run_price_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``price_range_scan`` over the raw tables in ``tables_dir``."""
    return price_range_scan(_bars(spark, tables_dir))


def run_bar_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bar_ordinals`` over the raw tables in ``tables_dir``."""
    return bar_ordinals(_bars(spark, tables_dir))


def run_latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``latest_bars`` over the raw tables in ``tables_dir``."""
    return latest_bars(_bars(spark, tables_dir))


def run_price_bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekday without a bar per ticker: missing from the feed, or a day without any trading."""
    return price_bar_gaps(read_table(spark, tables_dir, "price_bars"))


def run_close_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``close_trend_fit`` over the raw tables in ``tables_dir``."""
    return close_trend_fit(_bars(spark, tables_dir))


def run_close_trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``close_trend_line`` over the raw tables in ``tables_dir``."""
    return close_trend_line(_bars(spark, tables_dir))


def run_bars_above_high_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bars_above_high_trend`` over the raw tables in ``tables_dir``."""
    return bars_above_high_trend(_bars(spark, tables_dir))


def run_upper_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``upper_envelope`` over the raw tables in ``tables_dir``."""
    return upper_envelope(_bars(spark, tables_dir))


def run_lower_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lower_envelope`` over the raw tables in ``tables_dir``."""
    return lower_envelope(_bars(spark, tables_dir))


def run_trend_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``trend_channel`` over the raw tables in ``tables_dir``."""
    return trend_channel(_bars(spark, tables_dir))


def run_trend_channel_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend channel, degenerate sides falling back to the last envelope set with two or more bars."""
    return trend_channel(_bars(spark, tables_dir), on_degenerate="previous")


def run_channel_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``channel_breakouts`` over the raw tables in ``tables_dir``."""
    return channel_breakouts(trend_channel(_bars(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

PRICE_RANGE_SCAN_SQL = """
SELECT DISTINCT ticker, day, open, high, low, close, volume FROM price_bars
WHERE day BETWEEN DATE '2020-03-01' AND DATE '2020-04-13'
"""

BAR_ORDINALS_SQL = """
SELECT ticker, day, CAST(row_number() OVER (PARTITION BY ticker ORDER BY day) AS INTEGER) AS x
FROM (SELECT DISTINCT ticker, day FROM price_bars)
"""

LATEST_BARS_SQL = """
SELECT ticker, day, high, low, close FROM (SELECT DISTINCT ticker, day, high, low, close FROM price_bars)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY day DESC) <= 5
"""

BARS_ABOVE_HIGH_TREND_SQL = """
WITH o AS (SELECT ticker, day, high, row_number() OVER (PARTITION BY ticker ORDER BY day) AS x
           FROM (SELECT DISTINCT ticker, day, high FROM price_bars)),
p AS (SELECT ticker, day, CAST(x AS HUGEINT) AS x, high, CAST(high * 100 AS HUGEINT) AS y FROM o WHERE high IS NOT NULL),
s AS (SELECT *, CAST(count(*) OVER w AS HUGEINT) AS n, sum(x) OVER w AS sx, sum(x * x) OVER w AS sxx,
             sum(y) OVER w AS sy, sum(x * y) OVER w AS sxy FROM p WINDOW w AS (PARTITION BY ticker))
SELECT ticker, day, CAST(x AS INTEGER) AS x, high FROM s
WHERE (n * y - sy) * (n * sxx - sx * sx) - (n * sxy - sx * sy) * (n * x - sx) > 0
"""

PRICE_BAR_GAPS_SQL = """
WITH b AS (SELECT DISTINCT ticker, day FROM price_bars),
n AS (SELECT ticker, day AS prev_day, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS next_day FROM b),
g AS (SELECT ticker, CAST(unnest(range(prev_day + 1, next_day, INTERVAL 1 DAY)) AS DATE) AS day, prev_day, next_day
      FROM n WHERE next_day > prev_day + 1)
SELECT ticker, day, CASE WHEN day IN (SELECT day FROM b) THEN 'missing' ELSE 'closed' END AS kind, prev_day, next_day
FROM g WHERE isodow(day) <= 5
"""
