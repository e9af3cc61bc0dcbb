"""Queries without reference SQL, checked against plain-Python versions over the sf0.01 tables."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import defaultdict

import pytest

from tally.plans import prices
from tally.sources.tables import read_table


def _ols(points):
    n = len(points)
    if n < 2:
        return None
    mx = sum(x for x, _ in points) / n
    my = sum(y for _, y in points) / n
    sxx = sum((x - mx) ** 2 for x, _ in points)
    syy = sum((y - my) ** 2 for _, y in points)
    sxy = sum((x - mx) * (y - my) for x, y in points)
    if sxx == 0:
        return None
    slope = sxy / sxx
    r = sxy / math.sqrt(sxx * syy) if syy > 0 else None
    se = math.sqrt(max(0.0, 1 - r * r) * syy / sxx / (n - 2)) if r is not None and n >= 3 else None
    return slope, my - slope * mx, r, se


def _bars_by_ticker(spark, d):
    rows = read_table(spark, d, "price_bars").select("ticker", "day", "close").distinct().collect()
    by = defaultdict(list)
    for r in rows:
        by[r["ticker"]].append((r["day"], r["close"]))
    return {t: sorted(v) for t, v in by.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_close_trend_fit_and_line(spark, request, folder):
    d = request.getfixturevalue(folder)
    bars = _bars_by_ticker(spark, d)
    fit = {r["ticker"]: r for r in prices.run_close_trend_fit(spark, d).collect()}
    line = {(r["ticker"], r["day"]): r["fitted"] for r in prices.run_close_trend_line(spark, d).collect()}
    for t, days in bars.items():
        pts = [(float(i + 1), float(c)) for i, (_, c) in enumerate(days) if c is not None]
        want = _ols(pts)
        got = fit[t]
        assert got["n"] == len(pts)
        if want is None:
            assert got["slope"] is None
            continue
        assert got["slope"] == pytest.approx(want[0], rel=1e-9, abs=1e-12)
        assert got["intercept"] == pytest.approx(want[1], rel=1e-9, abs=1e-9)
        if want[2] is None:
            assert got["r"] is None
        else:
            assert got["r"] == pytest.approx(want[2], rel=1e-9)
        if want[3] is not None:
            assert got["std_err"] == pytest.approx(want[3], rel=1e-7)
        for i, (day, _) in enumerate(days):
            assert line[(t, day)] == pytest.approx(want[0] * (i + 1) + want[1], rel=1e-9, abs=1e-9)


def test_channel_breakouts(spark, sf001):
    channel = prices.run_trend_channel(spark, sf001).collect()
    want = set()
    for r in channel:
        if r["close"] is None:
            continue
        if r["uptrend"] is not None and float(r["close"]) > r["uptrend"]:
            want.add((r["ticker"], r["day"], "above"))
        if r["downtrend"] is not None and float(r["close"]) < r["downtrend"]:
            want.add((r["ticker"], r["day"], "below"))
    got = {(r["ticker"], r["day"], r["side"]) for r in prices.run_channel_breakouts(spark, sf001).collect()}
    assert got == want


def _py_split(rows, year=2021):
    out = set()
    for fid, lines in rows.items():
        lines.sort()
        latest = lines[0][2] if lines else None
        seen, current = set(), []
        for _, label, wk, cnt in lines:
            if wk is not None and wk not in seen:
                seen.add(wk)
                if latest is not None and wk <= latest:
                    current.append((label, wk, cnt))
        cur_pairs = {(label, cnt) for label, _, cnt in current}
        for label, wk, cnt in current:
            if wk != latest:
                out.add((fid, year, label, wk, cnt))
        for _, label, wk, cnt in lines:
            if (label, cnt) not in cur_pairs:
                m = re.match(r"\s*(-?\d+)\s*:", label) if ":" in label else None
                out.add((fid, year - 1, label, int(m.group(1)) if m else None, cnt))
    return out
