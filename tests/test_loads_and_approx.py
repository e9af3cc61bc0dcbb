"""Loads split rows without loss; approximate aggregates stay within their promised error."""

from __future__ import annotations

from tally.plans import payments
from tally.sources.tables import read_table


def test_approx_weekly_claimants_within_five_percent(spark, sf001):
    p = read_table(spark, sf001, "benefit_payments")
    exact = {r["rqst_wk_dt"]: r["claimant_cnt"] for r in payments.supplement_payment_report(p).collect()}
    est = {r["rqst_wk_dt"]: r["est_claimants"] for r in payments.approx_weekly_claimants(p).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_arrival_delays_match_duckdb(spark, odd_dir):
    import duckdb

    from tally.plans.claims import record_arrival_delay

    got = {r["week_start"]: r for r in record_arrival_delay(read_table(spark, odd_dir, "claim_records")).collect()}
    want = duckdb.sql(f"""
        WITH r AS (SELECT DISTINCT record_id, create_dt, loaded_at FROM read_parquet('{odd_dir}/claim_records.parquet')
                   WHERE create_dt >= TIMESTAMP '2020-03-01'),
        d AS (SELECT CAST(create_dt AS DATE) - CAST(dayofweek(CAST(create_dt AS DATE)) AS INTEGER) AS ws,
                     CAST(loaded_at AS DATE) - CAST(create_dt AS DATE) AS delay FROM r)
        SELECT ws, count(*), count(*) FILTER (WHERE delay > 2), max(delay), quantile_disc(delay, 0.95) FROM d GROUP BY ws""").fetchall()
    assert len(got) == len(want)
    for ws, n, late, mx, p95 in want:
        r = got[ws]
        assert (r["row_cnt"], r["late_cnt"], r["max_delay_days"]) == (n, late, mx)
        assert abs(r["p95_delay_days"] - p95) <= max(1, 0.05 * mx)


def test_payment_posting_delay_counts(spark, sf001):
    from tally.plans.payments import payment_posting_delay

    p = read_table(spark, sf001, "benefit_payments")
    rows = payment_posting_delay(p).collect()
    assert sum(r["row_cnt"] for r in rows) == p.select("payment_id").distinct().count()
    assert all(r["late_cnt"] <= r["row_cnt"] and r["p95_delay_days"] <= r["max_delay_days"] for r in rows)
