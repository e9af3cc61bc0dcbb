"""Exports against the report, and output that must not depend on settings or paging."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tally.functions.text import format_percent
from tally.plans.claims import weekly_claims_report
from tally.plans.reconciliation import export_vs_report_check, export_week_start, run_export_vs_report_check
from tally.sources.tables import read_table


def test_planted_difference_is_found(spark, sf001):
    records = read_table(spark, sf001, "claim_records")
    report = {r.week_start: r for r in weekly_claims_report(records).collect()}
    week = sorted(report)[20]
    row = report[week]
    label = f"1: {{{week:%m/%d} - x}}"
    lines = [f'"{label}","{row.initial_cnt + extra}","","{row.reopened_cnt}","","{row.continued_cnt}",""' for extra in (0, 3)]
    content = "\n".join(["WEEK,INITIAL,INIT_PCT,REOPENED,REOP_PCT,CONTINUED,CONT_PCT", *lines, '"none","1","","1","","1",""'])
    file = [(1, bytearray(content.encode()), dt.datetime.combine(week, dt.time()) + dt.timedelta(days=300))]
    files = spark.createDataFrame(file, "file_id long, content binary, received_at timestamp_ntz")
    got = export_vs_report_check(files, records).orderBy("line_no").collect()
    assert [(r.week_start, r.initial_diff, r.is_match) for r in got] == [(week, 0, True), (week, 3, False), (None, None, None)]


def test_label_dates(spark):
    rows = [("10: {03/01 - 03/07}", "2021-01-10"), ("9 {02/28 - 03/06}", "2021-05-02"), ("1: {02/29 - x}", "2021-05-02"), ("x", "2021-05-02"), (None, None)]
    weeks = spark.createDataFrame(rows, "label string, day string").select(export_week_start(F.col("label"), F.col("day").cast("date")))
    assert [r[0] for r in weeks.collect()] == [dt.date(2020, 3, 1), dt.date(2021, 2, 28), None, None, None]


def test_percent_text_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        values = spark.createDataFrame([("0",), ("0.50",), ("-66.67",)], "v string").select(format_percent(F.col("v").cast("decimal(20,2)")))
        assert [r[0] for r in values.collect()] == ["0%", ".5%", "-66.67%"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_cutoff_in_report_date_form(spark, sf001):
    records = read_table(spark, sf001, "claim_records")
    want = weekly_claims_report(records, "2020-03-14 21:00:00").collect()
    assert sorted(weekly_claims_report(records, "14-MAR-2020 21").collect()) == sorted(want)
