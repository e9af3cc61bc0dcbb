"""Least-squares fits, the exact side test and the envelope search against a brute-force version."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tally.operators.regression import ols_fit
from tally.plans import prices

BAR_SCHEMA = "ticker string, day date, open decimal(18,2), high decimal(18,2), low decimal(18,2), close decimal(18,2), adj_close decimal(18,2), volume bigint"


def test_ols_nine_points(spark):
    xs = [23, 26, 30, 34, 43, 48, 52, 57, 58]
    ys = [651, 762, 856, 1063, 1190, 1298, 1421, 1440, 1518]
    df = spark.createDataFrame([("s", float(x), float(y)) for x, y in zip(xs, ys)], "k string, x double, y double")
    r = ols_fit(df, "x", "y", ["k"]).first()
    assert r["n"] == 9
    assert r["slope"] == pytest.approx(23.422786, abs=1e-6)
    assert r["intercept"] == pytest.approx(167.682949, abs=1e-6)
    assert r["r_squared"] == pytest.approx(0.976713, abs=1e-6)
    assert r["std_err"] == pytest.approx(1.366983, abs=1e-6)
    assert r["p_value"] == pytest.approx(5.659818e-07, rel=1e-5)


def test_ols_degenerate(spark):
    df = spark.createDataFrame([("one", 1.0, 5.0), ("flat", 1.0, 2.0), ("flat", 2.0, 2.0), ("flat", 3.0, 2.0), ("two", 1.0, 1.0), ("two", 2.0, 3.0)],
                               "k string, x double, y double")
    got = {r["k"]: r for r in ols_fit(df, "x", "y", ["k"]).collect()}
    assert got["one"]["slope"] is None and got["one"]["r"] is None
    assert got["flat"]["slope"] == 0 and got["flat"]["r"] is None and got["flat"]["p_value"] is None
    assert got["two"]["r"] == pytest.approx(1.0) and got["two"]["std_err"] is None


def _bars(spark, series: dict[str, list[tuple]]):
    rows = []
    start = dt.date(2021, 1, 4)
    for t, pts in series.items():
        for i, (h, lo, c) in enumerate(pts):
            d = start + dt.timedelta(days=i + (i // 5) * 2)  # weekdays only, so days have gaps
            dec = lambda v: None if v is None else Decimal(str(v))
            rows.append((t, d, dec(c), dec(h), dec(lo), dec(c), None, 100))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _brute_envelope(points: list[tuple[int, Fraction]], upper: bool):
    cur = list(points)
    sets = [cur]
    rounds = 0
    while len(cur) > 2:
        n = len(cur)
        sx = sum(x for x, _ in cur)
        sy = sum(y for _, y in cur)
        sxx = sum(x * x for x, _ in cur)
        sxy = sum(x * y for x, y in cur)
        keep = []
        for x, y in cur:
            v = (n * y - sy) * (n * sxx - sx * sx) - (n * sxy - sx * sy) * (n * x - sx)
            if (v > 0) if upper else (v < 0):
                keep.append((x, y))
        cur = keep
        sets.append(cur)
        rounds += 1
    fallback = next((s for s in reversed(sets) if len(s) >= 2), sets[-1])
    return cur, rounds, fallback


def _line(points, closes):
    pts = [(x, closes[x]) for x, _ in points if closes.get(x) is not None]
    if len(pts) < 2:
        return None
    n = len(pts)
    sx = sum(Fraction(x) for x, _ in pts)
    sy = sum(y for _, y in pts)
    sxx = sum(Fraction(x * x) for x, _ in pts)
    sxy = sum(x * y for x, y in pts)
    slope = (n * sxy - sx * sy) / (n * sxx - sx * sx)
    return slope, (sy - slope * sx) / n


def test_channel_fixture(spark):
    high = [11, 15, 12, 14, 13, 18, 15, 16]
    low = [9, 11, 8, 12, 11, 14, 11, 14]
    close = [10, 14, 9, 13, 12, 16, 12, 15]
    bars = _bars(spark, {"T": list(zip(high, low, close)), "D1": [(1, 1, 1), (5, 5, 5), (1, 1, 1)], "D0": [(1, 1, 1), (2, 2, 2), (3, 3, 3)]})
    search = prices.envelopes(bars)
    up = sorted((r["ticker"], r["x"], r["rounds"]) for r in prices.upper_envelope(bars, search).collect())
    assert [u for u in up if u[0] == "T"] == [("T", 2, 2), ("T", 6, 2)]
    assert [u for u in up if u[0] == "D1"] == [("D1", 2, 1)]
    assert [u for u in up if u[0] == "D0"] == []
    lo = sorted((r["ticker"], r["x"]) for r in prices.lower_envelope(bars, search).collect() if r["ticker"] == "T")
    assert lo == [("T", 3), ("T", 7)]
    ch = {(r["ticker"], r["x"]): r for r in prices.trend_channel(bars, search=search).collect()}
    assert ch[("T", 1)]["uptrend"] == pytest.approx(13.5) and ch[("T", 1)]["downtrend"] == pytest.approx(7.5)
    assert ch[("T", 8)]["uptrend"] == pytest.approx(17.0) and ch[("T", 8)]["downtrend"] == pytest.approx(12.75)
    assert ch[("D1", 1)]["uptrend"] is None and ch[("D0", 1)]["uptrend"] is None


def test_envelopes_match_brute_force(spark):
    rng = random.Random(7)
    series = {}
    for t in range(12):
        n = rng.choice([1, 2, 3, 4, 7, 15, 40, 90])
        pts = []
        for _ in range(n):
            base = rng.randint(1000, 1200) / 100
            h = None if rng.random() < 0.05 else round(base + rng.randint(0, 300) / 100, 2)
            lo = None if rng.random() < 0.05 else round(base - rng.randint(0, 300) / 100, 2)
            c = None if rng.random() < 0.05 else base
            pts.append((h, lo, c))
        if t == 0:
            pts = [(10.0, 9.0, 9.5)] * 6  # all equal: no point is strictly off the line
        series[f"S{t:02d}"] = pts
    bars = _bars(spark, series)
    bars = bars.unionByName(bars.limit(5))  # extract copies
    search = prices.envelopes(bars)
    up = {(r["ticker"], r["x"]): r["rounds"] for r in prices.upper_envelope(bars, search).collect()}
    low = {(r["ticker"], r["x"]): r["rounds"] for r in prices.lower_envelope(bars, search).collect()}
    chan = {(r["ticker"], r["x"]): r for r in prices.trend_channel(bars, search=search).collect()}
    fall = {(r["ticker"], r["x"]): r for r in prices.trend_channel(bars, "previous", search=search).collect()}
    for t, pts in series.items():
        closes = {i + 1: (None if c is None else Fraction(str(c))) for i, (_, _, c) in enumerate(pts)}
        for side, idx, got in (("upper", 0, up), ("lower", 1, low)):
            points = [(i + 1, Fraction(str(p[idx]))) for i, p in enumerate(pts) if p[idx] is not None]
            final, rounds, fallback = _brute_envelope(points, side == "upper")
            assert sorted(x for (tk, x) in got if tk == t) == sorted(x for x, _ in final), (t, side)
            assert all(got[(t, x)] == rounds for x, _ in final)
            for name, chosen, table in (("final", final, chan), ("fallback", fallback, fall)):
                line = _line(chosen, closes)
                col = "uptrend" if side == "upper" else "downtrend"
                for x in closes:
                    v = table[(t, x)][col]
                    if line is None:
                        assert v is None, (t, side, name)
                    else:
                        assert v == pytest.approx(float(line[0] * x + line[1]), rel=1e-9, abs=1e-9), (t, side, name)


def test_bar_ordinals_and_latest(spark, odd_dir):
    from tally.sources.tables import read_table

    bars = read_table(spark, odd_dir, "price_bars")
    ords = prices.bar_ordinals(bars)
    assert ords.count() == bars.select("ticker", "day").distinct().count()
    gaps = ords.groupBy("ticker").agg(F.max("x").alias("m"), F.count("*").alias("n"), F.min("x").alias("lo"))
    assert gaps.where((F.col("m") != F.col("n")) | (F.col("lo") != 1)).isEmpty()
    latest = prices.latest_bars(bars)
    assert latest.groupBy("ticker").count().where("count > 5").isEmpty()
