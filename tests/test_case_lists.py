"""Case lists and rankings: payment waits, spells, overpaid weeks, top sellers, missing bars, outliers and paged messages
against plain-Python versions over whole tables, and their rules on rows made up for the tests."""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tally.plans import certifications, first_payments, payments, prices, sales
from tally.plans.claims import weekly_claims_report
from tally.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, duck

SUNDAY = date(2020, 3, 1)


@pytest.fixture(params=["sf001", "odd_dir"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


def rows_of(spark, tables_dir, name, key):
    """The table's rows without copies."""
    return list({tuple(r[k] for k in key): r for r in read_table(spark, tables_dir, name).collect()}.values())


def table(spark, name, rows):
    """A table of the given rows, made up for the test, with NULL in columns they don't name."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def week(moment) -> date:
    day = moment.date() if isinstance(moment, datetime) else moment
    return day - timedelta(days=(day.weekday() + 1) % 7)


def share(part, total) -> Decimal | None:
    return (Decimal(100) * part / total).quantize(Decimal("0.01"), ROUND_HALF_UP) if total else None


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize(
    "job,sql",
    [
        (first_payments.run_first_payment_timeliness, first_payments.FIRST_PAYMENT_TIMELINESS_SQL),
        (certifications.run_certification_spells, certifications.CERTIFICATION_SPELLS_SQL),
        (payments.run_concurrent_program_payments, payments.CONCURRENT_PROGRAM_PAYMENTS_SQL),
        (sales.run_product_top_sellers, sales.PRODUCT_TOP_SELLERS_SQL),
        (prices.run_price_bar_gaps, prices.PRICE_BAR_GAPS_SQL),
    ],
)
def test_matches_reference_sql(spark, tables_dir, job, sql):
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    assert_same_rows(job(spark, tables_dir), want, [d[0] for d in con.description])


def test_first_payment_timeliness(spark, tables_dir):
    posted = defaultdict(list)
    for p in read_table(spark, tables_dir, "benefit_payments").collect():
        if p.source_cd == "STATE" and p.status_cd == "PROC" and (p.auth_am or 0) > 0:
            posted[p.claim_id].append(p.posted_at)
    weeks = defaultdict(list)
    for c in read_table(spark, tables_dir, "claims").collect():
        if c.filed_dt >= datetime(2020, 3, 1):
            after = [t for t in posted[c.claim_id] if t >= c.filed_dt]
            weeks[week(c.filed_dt)].append((min(after).date() - c.filed_dt.date()).days if after else None)
    want = set()
    for start, waits in weeks.items():
        paid = [w for w in waits if w is not None]
        timely = sum(w <= 21 for w in paid)
        want.add((start, len(waits), len(paid), timely, share(timely, len(waits)), float(statistics.median(paid)) if paid else None))
    assert rows(first_payments.run_first_payment_timeliness(spark, tables_dir)) == want


def test_only_payments_after_the_filing_count(spark):
    filed = datetime(2020, 3, 14, 20, 30)
    claims = table(spark, "claims", [{"claim_id": k, "filed_dt": filed + timedelta(minutes=k)} for k in (0, 40, 50)])
    paid = {"source_cd": "STATE", "status_cd": "PROC", "auth_am": Decimal("10.00")}
    moments = [(40, filed), (40, filed - timedelta(days=3)), (50, filed), (50, filed + timedelta(minutes=50)), (40, filed + timedelta(days=22))]
    made = [{"payment_id": i, "claim_id": c, "posted_at": t, **paid} for i, (c, t) in enumerate(moments)]
    made.append({**made[0], "payment_id": 99, "posted_at": filed + timedelta(days=1), "auth_am": Decimal("0.00")})
    waits = first_payments.first_payment_waits(claims, table(spark, "benefit_payments", made), "14-MAR-2020 21")
    assert {(r.claim_id, r.wait_days) for r in waits.collect()} == {(40, 22), (50, 0)}
    report = first_payments.first_payment_timeliness(claims, table(spark, "benefit_payments", []), "29-MAR-2020")
    assert report.count() == 0


def py_spells(weeks: set[date]):
    spells, previous = [], None
    for start in sorted(weeks):
        if start - timedelta(7) in weeks:
            continue
        end = start
        while end + timedelta(7) in weeks:
            end += timedelta(7)
        spells.append((start, end, (end - start).days // 7 + 1, None if previous is None else (start - previous).days // 7 - 1))
        previous = end
    return spells


def test_certification_spells(spark, tables_dir):
    weeks = defaultdict(set)
    for r in read_table(spark, tables_dir, "claim_records").collect():
        if r.record_sub_type_cd == "WCRT":
            weeks[r.claimant_id].add(week(r.create_dt))
    got = rows(certifications.run_certification_spells(spark, tables_dir))
    assert got == {(claimant, *spell) for claimant, found in weeks.items() for spell in py_spells(found)}
    for claimant, found in weeks.items():
        assert sum(r[3] for r in got if r[0] == claimant) == len(found)


def test_spell_across_the_end_of_a_year(spark):
    days = [date(2020, 12, 20), date(2020, 12, 29), date(2021, 1, 9), date(2021, 1, 9), date(2021, 1, 24)]
    records = [{"record_id": i, "claimant_id": 1, "create_dt": datetime(d.year, d.month, d.day, 23, 59), "record_sub_type_cd": "WCRT"} for i, d in enumerate(days)]
    got = rows(certifications.certification_spells(table(spark, "claim_records", [*records, {**records[0], "create_dt": datetime(2021, 1, 12), "record_sub_type_cd": "wcrt"}])))
    assert got == {(1, date(2020, 12, 20), date(2021, 1, 3), 3, None), (1, date(2021, 1, 24), date(2021, 1, 24), 1, 2)}


def test_concurrent_program_payments(spark, tables_dir):
    weeks = defaultdict(list)
    for p in rows_of(spark, tables_dir, "benefit_payments", ["payment_id"]):
        if p.status_cd == "PROC" and (p.auth_am or 0) > 0:
            external = p.source_cd == "EXT"
            weeks[p.claimant_id, p.rqst_wk_dt - timedelta(6 if external else 0)].append((p.program_id, p.auth_am, external))
    want = set()
    for key, found in weeks.items():
        sums = defaultdict(Decimal)
        for program, amount, _ in found:
            sums[program] += amount
        if len(sums) > 1:
            total = sum(sums.values())
            want.add((*key, len(sums), len(found), total, total - max(sums.values()), any(e for *_, e in found)))
    assert rows(payments.run_concurrent_program_payments(spark, tables_dir)) == want


def test_concurrent_payments_shuffle_rows_once(spark, sf001):
    plan = payments.run_concurrent_program_payments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_product_top_sellers(spark, tables_dir):
    pieces = defaultdict(lambda: defaultdict(int))
    for s in rows_of(spark, tables_dir, "product_sales", ["order_id"]):
        if s.product_id is not None and s.num_pieces_sold is not None:
            pieces[s.product_id][s.seller_id] += s.num_pieces_sold
    names = {p.product_id: p.product_name for p in read_table(spark, tables_dir, "products").collect()}
    want = set()
    for product, sellers in pieces.items():
        best = sorted(sellers.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for rank, (seller, sold) in enumerate(best, start=1):
            want.add((product, rank, names.get(product), seller, sold, share(sold, sum(sellers.values()))))
    got = sales.run_product_top_sellers(spark, tables_dir)
    assert rows(got) == want
    # Tasks pass on only the best sellers of a product before the ranking's shuffle.
    assert "WindowGroupLimit" in got._jdf.queryExecution().executedPlan().toString()


def test_top_sellers_of_busy_and_other_products(spark):
    # Made-up sales: one product has about a fifth of them, 800 others too few each to be spread; every seventh row comes twice.
    made = [{"order_id": i, "product_id": "busy" if i % 5 == 0 else f"P{i % 801}", "seller_id": i * i % 11 or None, "num_pieces_sold": i % 13} for i in range(8000)]
    made += [{**s, "product_id": None} for s in made[:9]] + [{**s, "num_pieces_sold": None} for s in made[:9]] + made[::7]
    # A repeated order id with another seller is a sale of its own.
    made += [{**made[0], "seller_id": 99, "num_pieces_sold": 5}, {**made[1], "seller_id": 99, "num_pieces_sold": 5}]
    pieces = defaultdict(lambda: defaultdict(int))
    for order, product, seller, sold in {tuple(s.values()) for s in made}:
        if product is not None and sold is not None:
            pieces[product][seller] += sold
    want = set()
    for product, sellers in pieces.items():
        best = sorted(sellers.items(), key=lambda kv: (-kv[1], kv[0] or 0))[:3]
        want |= {(product, n, None, seller, sold, share(sold, sum(sellers.values()))) for n, (seller, sold) in enumerate(best, start=1)}
    got = sales.product_top_sellers(table(spark, "product_sales", made), table(spark, "products", []))
    # Sales of the other products are dealt out by product, once.
    assert got._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    assert rows(got) == want
    assert sales.product_top_sellers(table(spark, "product_sales", []), table(spark, "products", [])).count() == 0


def test_price_bar_gaps(spark, tables_dir):
    days = defaultdict(set)
    for b in read_table(spark, tables_dir, "price_bars").collect():
        days[b.ticker].add(b.day)
    traded = set().union(*days.values())
    want = set()
    for ticker, own in days.items():
        for day in (min(own) + timedelta(i) for i in range((max(own) - min(own)).days)):
            if day not in own and day.weekday() < 5:
                kind = "missing" if day in traded else "closed"
                want.add((ticker, day, kind, max(d for d in own if d < day), min(d for d in own if d > day)))
    assert rows(prices.run_price_bar_gaps(spark, tables_dir)) == want


def test_ticker_without_any_close(spark):
    bars = [{"ticker": "NONE", "day": SUNDAY + timedelta(i), "open": Decimal("1.00")} for i in range(3)]
    bars += [{"ticker": "SOME", "day": SUNDAY + timedelta(i), "close": Decimal(i)} for i in range(3)]
    fit = {r.ticker: (r.n, r.slope, r.intercept, r.r, r.r_squared, r.p_value, r.std_err) for r in prices.close_trend_fit(table(spark, "price_bars", bars)).collect()}
    assert fit["NONE"] == (0, None, None, None, None, None, None)
    assert fit["SOME"][:2] == (3, pytest.approx(1.0))
    assert prices.price_bar_gaps(table(spark, "price_bars", bars[:1] * 2)).count() == 0


def test_overpaid_benefit_weeks(spark, tables_dir):
    paid, found = defaultdict(Decimal), defaultdict(list)
    for p in rows_of(spark, tables_dir, "benefit_payments", ["payment_id"]):
        if p.source_cd == "STATE" and p.status_cd == "PROC" and p.claim_id is not None:
            paid[p.claimant_id, p.claim_id, p.program_id, p.rqst_wk_dt] += p.auth_am or 0
    for d in read_table(spark, tables_dir, "determinations").collect():
        if d.mon_det_status_cd == "ACTV":
            found[d.claimant_id, d.claim_id, d.program_id].append((d.det_dt, d.det_id, d.wba_am))
    want = set()
    for (*keys, day), amount in paid.items():
        _, det_id, benefit = max((d for d in found[tuple(keys)] if d[0] <= day), key=lambda d: d[:2], default=(None, None, None))
        if benefit is not None and amount > benefit:
            want.add((*keys, day, amount, det_id, benefit, amount - benefit))
    assert want and rows(payments.run_overpaid_benefit_weeks(spark, tables_dir)) == want


def test_overpaid_weeks_shuffle_payments_once_before_the_ranking(spark, sf001):
    plan = payments.run_overpaid_benefit_weeks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Payments by claim week, determinations by day, and both by claim.
    assert plan.count("Exchange ") == 3


def test_overpaid_weeks_with_copies_and_missing_values(spark):
    # Made-up payments of one week: a copy, one without amount, a repeated id with another amount, and a claimant that is missing.
    paid = {"payment_id": 1, "claimant_id": 1, "claim_id": 5, "program_id": 1, "rqst_wk_dt": SUNDAY, "auth_am": Decimal("70.00"), "status_cd": "PROC", "source_cd": "STATE"}
    found = [paid, paid, {**paid, "payment_id": 2, "auth_am": None}, {**paid, "auth_am": Decimal("50.00")}]
    found += [{**p, "claimant_id": None} for p in found] + [{**paid, "claim_id": None}, {**paid, "status_cd": None}]
    det = {"det_id": 8, "claimant_id": 1, "claim_id": 5, "program_id": 1, "mon_det_status_cd": "ACTV", "wba_am": Decimal("100.00"), "det_dt": SUNDAY}
    dets = [det, det, {**det, "claimant_id": None}, {**det, "det_id": 9, "det_dt": SUNDAY + timedelta(1)}]
    got = rows(payments.overpaid_benefit_weeks(table(spark, "benefit_payments", found), table(spark, "determinations", dets)))
    assert got == {(c, 5, 1, SUNDAY, Decimal("120.00"), 8, Decimal("100.00"), Decimal("20.00")) for c in (1, None)}
    assert payments.overpaid_benefit_weeks(table(spark, "benefit_payments", []), table(spark, "determinations", dets)).count() == 0


def test_product_revenue_classes(spark, tables_dir):
    earned = [(r.product_id, r.revenue) for r in sales.run_product_revenue(spark, tables_dir).collect() if (r.revenue or 0) > 0]
    total, running, want = sum(r for _, r in earned), Decimal(0), set()
    for rank, (product, revenue) in enumerate(sorted(earned, key=lambda e: (-e[1], e[0].encode())), start=1):
        grade = "A" if running < total * Decimal("0.8") else "B" if running < total * Decimal("0.95") else "C"
        running += revenue
        want.add((product, revenue, rank, running, grade))
    assert rows(sales.run_product_revenue_classes(spark, tables_dir)) == want
    assert sales.product_revenue_classes(spark.createDataFrame([], "product_id string, revenue decimal(38,2)")).count() == 0
