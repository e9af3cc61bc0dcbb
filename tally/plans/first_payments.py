"""How long claimants wait for their first payment, per filing week.

A claim can hold a large share of all payments.  Payments are therefore first
reduced to one row per claim and posting day, with partial sums in the tasks
that read them, so a claim meets at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.weeks import week_start
from tally.operators.metrics import conditional_count, ratio_pct
from tally.plans.claims import since_ts
from tally.sources.tables import read_table

FILED_SINCE = "1 MAR 2020"
TIMELY_DAYS = 21


def paid_days(payments: DataFrame) -> DataFrame:
    """Days on which a processed state payment above zero was posted to a claim, with the day's last posting time.

    Whether a day counts for a claim depends only on its last posting: on the
    filing day itself that is the one that can still come after the filing.
    Copies of a payment change nothing.
    """
    cond = (F.col("source_cd") == "STATE") & (F.col("status_cd") == "PROC") & (F.col("auth_am") > 0) & F.col("claim_id").isNotNull()
    paid = payments.where(cond).select("claim_id", F.to_date("posted_at").alias("paid_day"), "posted_at")
    return paid.groupBy("claim_id", "paid_day").agg(F.max("posted_at").alias("last_posted_at"))


def first_payment_waits(claims: DataFrame, payments: DataFrame, since: str = FILED_SINCE) -> DataFrame:
    """Every claim filed since ``since`` with the days until its first payment (NULL if none followed the filing)."""
    filed = claims.where(F.col("filed_dt") >= since_ts(since)).select("claim_id", "filed_dt")
    days = paid_days(payments)
    after_filing = (filed.claim_id == days.claim_id) & (days.last_posted_at >= filed.filed_dt)
    joined = filed.join(days, after_filing, "left").select(filed.claim_id, "filed_dt", "paid_day")
    first = joined.groupBy("claim_id", "filed_dt").agg(F.min("paid_day").alias("first_day"))
    return first.select("claim_id", "filed_dt", F.datediff("first_day", F.to_date("filed_dt")).alias("wait_days"))


def first_payment_timeliness(claims: DataFrame, payments: DataFrame, since: str = FILED_SINCE, limit: int = TIMELY_DAYS) -> DataFrame:
    """Per filing week: claims, claims paid, claims paid within ``limit`` days, their share, and the exact median wait.

    ``since`` is a cutoff as text, such as ``1 MAR 2020`` or ``14-MAR-2020 21``
    (with an hour).  The median keeps one counter per different wait and merges
    them map-side, so a week is never gathered in one task.
    """
    waits = first_payment_waits(claims, payments, since)
    wait = F.col("wait_days")
    weekly = waits.groupBy(week_start("filed_dt").alias("week_start")).agg(
        F.count(F.lit(1)).alias("claim_cnt"),
        F.count(wait).alias("paid_cnt"),
        conditional_count(wait <= limit).alias("timely_cnt"),
        F.median(wait).alias("median_wait"),
    )
    timely = ratio_pct("timely_cnt", "claim_cnt").alias("timely_pct")
    return weekly.select("week_start", "claim_cnt", "paid_cnt", "timely_cnt", timely, "median_wait")


def run_first_payment_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing week: how many claims got a first payment, how many within 21 days, and the median wait."""
    return first_payment_timeliness(read_table(spark, tables_dir, "claims"), read_table(spark, tables_dir, "benefit_payments"))


# Reference SQL (DuckDB) used by the tests.
FIRST_PAYMENT_TIMELINESS_SQL = """
WITH c AS (SELECT claim_id, filed_dt FROM claims WHERE filed_dt >= TIMESTAMP '2020-03-01 00:00:00'),
w AS (SELECT c.claim_id, c.filed_dt, (SELECT CAST(min(p.posted_at) AS DATE) FROM benefit_payments p
        WHERE p.claim_id = c.claim_id AND p.posted_at >= c.filed_dt AND p.source_cd = 'STATE'
          AND p.status_cd = 'PROC' AND p.auth_am > 0) - CAST(c.filed_dt AS DATE) AS wait FROM c)
SELECT CAST(filed_dt AS DATE) - CAST(dayofweek(filed_dt) AS INTEGER) AS week_start, CAST(count(*) AS BIGINT) AS claim_cnt,
  CAST(count(wait) AS BIGINT) AS paid_cnt, CAST(count(*) FILTER (WHERE wait <= 21) AS BIGINT) AS timely_cnt,
  CAST((20000 * count(*) FILTER (WHERE wait <= 21) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(20,2)) AS timely_pct,
  CAST(median(wait) AS DOUBLE) AS median_wait
FROM w GROUP BY 1
"""
