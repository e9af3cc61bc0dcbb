"""Reports on small hand-made inputs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tally.plans.claims import daily_verification_report, weekly_claims_report
from tally.plans.payments import program_overlap_report, supplement_payment_report

RECORD_SCHEMA = "record_id bigint, claimant_id bigint, claim_id bigint, create_dt timestamp_ntz, record_sub_type_cd string, office_cd string, loaded_at timestamp_ntz"


def _records(spark):
    weeks = [
        (dt.date(2020, 3, 1), 2, 1, 4),
        (dt.date(2020, 3, 8), 3, 1, 2),
        (dt.date(2020, 3, 22), 1, 0, 2),
        (dt.date(2020, 12, 27), 1, 2, 3),
    ]
    rows, rid = [], 0
    for start, incm, rocm, wcrt in weeks:
        for code, n in (("INCM", incm), ("ROCM", rocm), ("WCRT", wcrt)):
            for i in range(n):
                rid += 1
                ts = dt.datetime.combine(start + dt.timedelta(days=i % 7), dt.time(9, 30))
                rows.append((rid, 1, 1, ts, code, "OF001", ts))
    ts = dt.datetime(2020, 3, 2, 8, 0)
    rows.append(rows[0])  # an extract copy
    rows.append((900, 1, 1, dt.datetime(2020, 2, 29, 12, 0), "INCM", "OF001", ts))  # before the cutoff
    rows.append((901, 1, 1, ts, "OTHR", "OF001", ts))  # another code
    rows.append((902, 1, 1, ts, "incm", "OF001", ts))  # dirt, not a synonym
    rows.append((903, 1, None, ts, None, "OF001", ts))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_weekly_claims_report_fixture(spark):
    rows = {r["week_start"]: r for r in weekly_claims_report(_records(spark)).collect()}
    assert sorted(rows) == [dt.date(2020, 3, 1), dt.date(2020, 3, 8), dt.date(2020, 3, 22), dt.date(2020, 12, 27)]
    first = rows[dt.date(2020, 3, 1)]
    assert (first["week_label"], first["initial_cnt"], first["reopened_cnt"], first["continued_cnt"]) == ("10: {03/01 - 03/07}", 2, 1, 4)
    assert (first["init_pct"], first["reop_pct"], first["cont_pct"]) == (None, None, None)
    second = rows[dt.date(2020, 3, 8)]
    assert (second["week_label"], second["init_pct"], second["reop_pct"], second["cont_pct"]) == (
        "11: {03/08 - 03/14}", Decimal("50.00"), Decimal("0.00"), Decimal("-50.00"))
    third = rows[dt.date(2020, 3, 22)]
    assert (third["week_label"], third["init_pct"], third["reop_pct"], third["cont_pct"]) == (
        "13: {03/22 - 03/28}", Decimal("-66.67"), Decimal("-100.00"), Decimal("0.00"))
    last = rows[dt.date(2020, 12, 27)]
    assert (last["week_no"], last["week_label"], last["init_pct"], last["reop_pct"], last["cont_pct"]) == (
        0, "0: {12/27 - 01/02}", Decimal("0.00"), None, Decimal("50.00"))


def _claims(spark):
    claimants = spark.createDataFrame(
        [
            (1, dt.datetime(2020, 3, 14, 21, 0), "Y", "OF001"),
            (2, dt.datetime(2020, 3, 14, 22, 0), None, "OF001"),
            (3, dt.datetime(2020, 3, 14, 20, 59), "Y", "OF002"),
            (4, dt.datetime(2020, 3, 15, 9, 0), "N", "OF002"),
            (5, dt.datetime(2020, 3, 15, 10, 0), "N", "OF002"),
        ],
        "claimant_id bigint, create_dt timestamp_ntz, ssa_auth_in string, office_cd string",
    )
    claims = spark.createDataFrame(
        [(10, 1), (11, 1), (20, 2), (30, 3), (50, 5)], "claim_id bigint, claimant_id bigint"
    )
    issues = spark.createDataFrame(
        [(100, 1, 10, "ISOC", "PEND"), (101, 1, 10, "ISOC", "PEND"), (102, 2, 20, "ISOC", "DONE"), (103, 5, 50, "OTHR", "PEND"),
         (104, 2, 10, "ISOC", "PEND")],
        "issue_id bigint, claimant_id bigint, claim_id bigint, sub_type_cd string, status_cd string",
    )
    return claimants, claims, issues


def test_daily_verification_report_both_grains(spark):
    claimants, claims, issues = _claims(spark)
    joined = {r["day"]: tuple(r)[1:] for r in daily_verification_report(claimants, claims, issues).collect()}
    assert joined[dt.date(2020, 3, 14)] == (4, 3, 1, Decimal("25.00"), 2, Decimal("50.00"))
    assert joined[dt.date(2020, 3, 15)] == (1, 0, 1, Decimal("100.00"), 0, Decimal("0.00"))
    entity = {r["day"]: tuple(r)[1:] for r in daily_verification_report(claimants, claims, issues, grain="entity").collect()}
    assert entity[dt.date(2020, 3, 14)] == (2, 1, 1, Decimal("50.00"), 1, Decimal("50.00"))
    assert entity[dt.date(2020, 3, 15)] == (1, 0, 1, Decimal("100.00"), 0, Decimal("0.00"))


PAYMENT_SCHEMA = (
    "payment_id bigint, claimant_id bigint, claim_id bigint, rqst_wk_dt date, auth_am decimal(18,2), status_cd string,"
    " section30_in string, fac_am int, program_id int, source_cd string, posted_at timestamp_ntz"
)


def _payments(spark):
    d = dt.date
    posted = dt.datetime(2020, 4, 10)
    state = [
        (1, d(2020, 3, 29), "100.00", "PROC", "N", 600, 3949),
        (1, d(2020, 3, 29), None, "PROC", "N", 600, 3949),
        (2, d(2020, 3, 29), "250.50", "PROC", "N", 600, 3949),
        (5, d(2020, 3, 29), "70.00", "PROC", "Y", 600, 3949),
        (2, d(2020, 4, 5), "0.00", "PROC", "N", 600, 3949),
        (1, d(2020, 4, 5), "30.00", "HOLD", "N", 600, 3949),
        (2, d(2020, 3, 22), "40.00", "PROC", "N", 600, 1),
        (3, d(2020, 3, 29), "20.00", "PROC", "N", 0, 1),
    ]
    rows = [
        (i + 1, c, None, w, Decimal(a) if a else None, s, s30, fac, prog, "STATE", posted)
        for i, (c, w, a, s, s30, fac, prog) in enumerate(state)
    ]
    rows.append(rows[2])  # an extract copy of a payment
    rows += [
        (50, 1, None, d(2020, 4, 4), None, None, None, None, 8000, "EXT", posted),
        (51, 2, None, d(2020, 3, 29), None, None, None, None, 8000, "EXT", posted),
        (52, 2, None, d(2020, 4, 4), None, None, None, None, 8000, "EXT", posted),
        (52, 2, None, d(2020, 4, 4), None, None, None, None, 8000, "EXT", posted),
    ]
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


def _determinations(spark):
    return spark.createDataFrame(
        [(1, 1, 10, 3949, "ACTV"), (2, 1, 10, 3949, "ACTV"), (3, 1, 11, 3949, "ACTV"), (4, 2, 20, 3949, "ACTV"), (5, 5, 50, 3949, "INAC"),
         (6, 2, 20, 3949, "actv")],
        "det_id bigint, claimant_id bigint, claim_id bigint, program_id int, mon_det_status_cd string",
    )


def test_supplement_payment_report_fixture(spark):
    rows = {r["rqst_wk_dt"]: (r["claimant_cnt"], r["total_auth_am"]) for r in supplement_payment_report(_payments(spark)).collect()}
    assert rows == {dt.date(2020, 4, 5): (1, Decimal("0.00")), dt.date(2020, 3, 29): (2, Decimal("350.50"))}


def test_program_overlap_report_both_grains(spark):
    _, claims, _ = _claims(spark)
    claims = claims.withColumn("claim_type_cd", claims.claim_id.cast("string"))
    payments, dets = _payments(spark), _determinations(spark)
    joined = {r["rqst_wk_dt"]: tuple(r)[1:] for r in program_overlap_report(payments, claims, dets).collect()}
    # Claimant 1 has two qualifying claims, so 100.00 counts twice; both claimants have an external
    # week dated six days later (claimant 2's arrives twice as a copy and counts once).
    assert joined == {dt.date(2020, 3, 29): (2, Decimal("450.50"), 2)}
    entity = {r["rqst_wk_dt"]: tuple(r)[1:] for r in program_overlap_report(payments, claims, dets, grain="entity").collect()}
    assert entity == {dt.date(2020, 3, 29): (2, Decimal("350.50"), 2)}


def test_office_claims_trend_matches_duckdb(spark, sf001):
    import duckdb

    from tally.plans.claims import office_claims_trend
    from tally.sources.tables import read_table

    got = {r["office_cd"]: r for r in office_claims_trend(read_table(spark, sf001, "claim_records")).collect()}
    want = duckdb.sql(f"""
        WITH r AS (SELECT DISTINCT record_id, office_cd, CAST(create_dt AS DATE) AS d, record_sub_type_cd AS code
                   FROM read_parquet('{sf001}/claim_records.parquet')
                   WHERE record_sub_type_cd IN ('INCM','ROCM','WCRT') AND create_dt >= TIMESTAMP '2020-03-01'),
        w AS (SELECT office_cd, d - CAST(dayofweek(d) AS INTEGER) AS ws, count(*) FILTER (WHERE code = 'INCM') AS y FROM r GROUP BY ALL)
        SELECT office_cd, count(*), regr_slope(y, (ws - DATE '1970-01-04') / 7.0), regr_intercept(y, (ws - DATE '1970-01-04') / 7.0)
        FROM w GROUP BY office_cd""").fetchall()
    assert len(want) == len(got)
    for office, n, slope, icpt in want:
        assert got[office]["n"] == n
        if slope is not None:
            assert abs(got[office]["slope"] - slope) <= 1e-9 * max(1.0, abs(slope))
            assert abs(got[office]["intercept"] - icpt) <= 1e-6 * max(1.0, abs(icpt))
