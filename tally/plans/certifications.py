"""Spells of weekly certification: how long claimants stay on benefits and when they return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.weeks import week_start
from tally.sources.tables import read_table

CERTIFICATION_CODE = "WCRT"


def _spells(weeks: Column) -> Column:
    """Runs of consecutive weeks in a sorted array of Sundays, as structs with the Sunday the previous run ended on."""

    def apart(i: Column, j: Column) -> Column:
        return F.datediff(F.get(weeks, j), F.get(weeks, i)) > 7

    firsts = F.filter(weeks, lambda _, i: (i == 0) | apart(i - 1, i))
    lasts = F.filter(weeks, lambda _, i: (i == F.size(weeks) - 1) | apart(i, i + 1))
    return F.transform(
        firsts,
        lambda first, i: F.struct(first.alias("first_week"), F.get(lasts, i).alias("last_week"), F.get(lasts, i - 1).alias("previous_week")),
    )


def certification_spells(records: DataFrame) -> DataFrame:
    """Every claimant's unbroken runs of certified weeks, with the weeks missed since the run before.

    Each claimant's different weeks are gathered in one shuffle; the sets merge
    map-side and hold at most one date per week of the log, so neither copies
    nor a claimant with very many records make a group large.
    """
    certified = records.where(F.col("record_sub_type_cd") == CERTIFICATION_CODE).select("claimant_id", week_start("create_dt").alias("week"))
    weeks = certified.groupBy("claimant_id").agg(F.array_sort(F.collect_set("week")).alias("weeks"))
    spells = weeks.select("claimant_id", F.inline(_spells(F.col("weeks"))))
    return spells.select(
        "claimant_id", "first_week", "last_week",
        (F.datediff("last_week", "first_week") / 7 + 1).cast("int").alias("week_cnt"),
        (F.datediff("first_week", "previous_week") / 7 - 1).cast("int").alias("gap_weeks"),
    )


def run_certification_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claimant's unbroken spells of weekly certification and the weeks missed between them."""
    return certification_spells(read_table(spark, tables_dir, "claim_records"))


# Reference SQL (DuckDB) used by the tests.
CERTIFICATION_SPELLS_SQL = """
WITH w AS (SELECT DISTINCT claimant_id, CAST(create_dt AS DATE) - CAST(dayofweek(create_dt) AS INTEGER) AS week
           FROM claim_records WHERE record_sub_type_cd = 'WCRT'),
g AS (SELECT *, week - 7 * CAST(row_number() OVER (PARTITION BY claimant_id ORDER BY week) AS INTEGER) AS island FROM w),
s AS (SELECT claimant_id, min(week) AS first_week, max(week) AS last_week, CAST(count(*) AS INTEGER) AS week_cnt
      FROM g GROUP BY claimant_id, island)
SELECT claimant_id, first_week, last_week, week_cnt,
  CAST((first_week - lag(last_week) OVER (PARTITION BY claimant_id ORDER BY first_week)) // 7 - 1 AS INTEGER) AS gap_weeks FROM s
"""
