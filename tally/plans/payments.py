"""Benefit payment reports: the federal supplement report, the extended-programme overlap report and their relatives.

Payments are deduplicated on ``payment_id`` after the cheap filters, so the
one shuffle that removes extract copies moves only the kept, projected rows.
The overlap report's fan-out (a payment times its claimant's qualifying claims
times matching external weeks) is computed as a multiplicity on one row per
claimant and week, never by materialising the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import parse_report_date
from tally.operators.metrics import conditional_count, pct_change
from tally.operators.running import sum_sorted
from tally.plans.claims import EXTENDED_PROGRAM, active_determination_keys
from tally.sources.sinks import write_report
from tally.sources.tables import distinct_by_key, read_table

SUPPLEMENT_SINCE = "2020-03-29"
SUPPLEMENT_AMOUNT = 600
EXTERNAL_WEEK_OFFSET_DAYS = 6
MONEY_SUM = "decimal(28,2)"


def _amount() -> Column:
    return F.coalesce(F.col("auth_am"), F.lit(0).cast("decimal(18,2)"))


def state_payments(
    payments: DataFrame,
    cond: Column | None = None,
    cols: tuple[str, ...] = ("payment_id", "claimant_id", "rqst_wk_dt", "auth_am"),
    together: list[str] | None = None,
) -> DataFrame:
    """State payments meeting ``cond``, one row per ``payment_id`` (copies removed after filtering; ``together`` as in ``distinct_by_key``)."""
    c = F.col("source_cd") == "STATE"
    if cond is not None:
        c = c & cond
    return distinct_by_key(payments.where(c).select(*cols), "benefit_payments", together)


def external_weeks(payments: DataFrame) -> DataFrame:
    """External-programme rows, one per ``payment_id``."""
    return distinct_by_key(payments.where(F.col("source_cd") == "EXT").select("payment_id", "claimant_id", "rqst_wk_dt"), "benefit_payments")


def supplement_payments(payments: DataFrame, since: str = SUPPLEMENT_SINCE, supplement: int = SUPPLEMENT_AMOUNT) -> DataFrame:
    """Processed state payments with section-30 flag ``N`` and the given supplement, since ``since``."""
    cond = (
        (F.col("status_cd") == "PROC")
        & (F.col("section30_in") == "N")
        & (F.col("fac_am") == supplement)
        & (F.col("rqst_wk_dt") >= parse_report_date(F.lit(since)).cast("date"))
    )
    return state_payments(payments, cond)


def supplement_payment_report(payments: DataFrame, since: str = SUPPLEMENT_SINCE, supplement: int = SUPPLEMENT_AMOUNT) -> DataFrame:
    """Per request week: distinct claimants and total authorised amount (NULL as 0) of supplement payments."""
    kept = supplement_payments(payments, since, supplement)
    return kept.groupBy("rqst_wk_dt").agg(
        F.count_distinct("claimant_id").alias("claimant_cnt"),
        F.sum(_amount()).cast(MONEY_SUM).alias("total_auth_am"),
    )


def approx_weekly_claimants(payments: DataFrame, since: str = SUPPLEMENT_SINCE, supplement: int = SUPPLEMENT_AMOUNT, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct claimants per week of supplement payments.

    A HyperLogLog sketch per week is merged map-side, so no payment row is
    shuffled; copies of a row hash alike and never change the estimate.  With
    ``rsd=0.01`` the estimate is within 5% of the exact count by a wide margin.
    """
    cond = (
        (F.col("source_cd") == "STATE")
        & (F.col("status_cd") == "PROC")
        & (F.col("section30_in") == "N")
        & (F.col("fac_am") == supplement)
        & (F.col("rqst_wk_dt") >= parse_report_date(F.lit(since)).cast("date"))
    )
    return (
        payments.where(cond)
        .groupBy("rqst_wk_dt")
        .agg(F.approx_count_distinct("claimant_id", rsd).cast("double").alias("est_claimants"))
    )


def weekly_payment_change(payments: DataFrame, since: str = SUPPLEMENT_SINCE, supplement: int = SUPPLEMENT_AMOUNT) -> DataFrame:
    """The supplement report with week-over-week change of claimants and amount (one row per week, small window)."""
    report = supplement_payment_report(payments, since, supplement)
    with_claimants = pct_change(report, {"claimant_cnt": "claimant_pct"}, "rqst_wk_dt")
    with_amount = pct_change(with_claimants, {"total_auth_am": "amount_pct"}, "rqst_wk_dt", scale=2)
    return with_amount.select("rqst_wk_dt", "claimant_cnt", "claimant_pct", "total_auth_am", "amount_pct")


def payments_by_program_week(payments: DataFrame) -> DataFrame:
    """Distinct claimants, payments and total amount of processed state payments per programme and week."""
    kept = state_payments(
        payments, F.col("status_cd") == "PROC", cols=("payment_id", "claimant_id", "rqst_wk_dt", "auth_am", "program_id")
    )
    return kept.groupBy("program_id", "rqst_wk_dt").agg(
        F.count_distinct("claimant_id").alias("claimant_cnt"),
        F.count(F.lit(1)).alias("payment_cnt"),
        F.sum(_amount()).cast(MONEY_SUM).alias("total_auth_am"),
    )


def external_week_counts(payments: DataFrame) -> DataFrame:
    """External weeks per claimant and week date (partially aggregated before its shuffle)."""
    return external_weeks(payments).groupBy("claimant_id", "rqst_wk_dt").agg(F.count(F.lit(1)).alias("ext_cnt"))


def external_week_matches(payments: DataFrame, offset_days: int = EXTERNAL_WEEK_OFFSET_DAYS) -> DataFrame:
    """For each state payment, the external weeks of its claimant dated ``offset_days`` after its request week.

    External weeks are counted per (claimant, date) first, so each payment meets
    one row at most.  Spark broadcasts the counts only if they turn out small,
    and splits the join partition of a claimant-week that holds many payments.
    """
    ext = external_week_counts(payments).withColumnRenamed("rqst_wk_dt", "ext_wk_dt")
    pays = state_payments(payments, cols=("payment_id", "claimant_id", "rqst_wk_dt")).withColumn(
        "ext_wk_dt", F.date_add("rqst_wk_dt", offset_days)
    )
    joined = pays.join(ext, ["claimant_id", "ext_wk_dt"], "left")
    return joined.select(
        "payment_id", "claimant_id", "rqst_wk_dt", F.coalesce("ext_cnt", F.lit(0)).cast("bigint").alias("ext_match_cnt")
    )


def qualifying_claim_counts(claims: DataFrame, determinations: DataFrame, program: int = EXTENDED_PROGRAM) -> DataFrame:
    """Per claimant, the claims with an active determination of the same claimant and claim in ``program``."""
    keys = active_determination_keys(determinations, program)
    qualifying = claims.select("claimant_id", "claim_id").join(keys, ["claimant_id", "claim_id"], "left_semi")
    return qualifying.groupBy("claimant_id").agg(F.count(F.lit(1)).alias("qualifying_cnt"))


def program_overlap_report(
    payments: DataFrame,
    claims: DataFrame,
    determinations: DataFrame,
    program: int = EXTENDED_PROGRAM,
    grain: str = "joined",
    offset_days: int = EXTERNAL_WEEK_OFFSET_DAYS,
) -> DataFrame:
    """Per request week: claimants paid under ``program`` who have an active determination in it,
    their total amount, and how many also had an external-programme week ``offset_days`` later.

    ``grain="joined"`` sums a payment once per qualifying claim of its claimant
    and once per matching external row, as the report is defined.
    ``grain="entity"`` sums each payment once.  Weeks whose total is not above
    zero are dropped.
    """
    pays = state_payments(
        payments, (F.col("program_id") == program) & (F.col("status_cd") == "PROC")
    )
    per_week = pays.groupBy("claimant_id", "rqst_wk_dt").agg(F.sum(_amount()).alias("amount"))
    qualifying = qualifying_claim_counts(claims, determinations, program)
    ext = external_week_counts(payments).withColumnRenamed("rqst_wk_dt", "ext_wk_dt")
    with_claims = per_week.join(qualifying, "claimant_id")
    joined = with_claims.join(
        ext,
        (with_claims.claimant_id == ext.claimant_id) & (F.date_add(with_claims.rqst_wk_dt, offset_days) == ext.ext_wk_dt),
        "left",
    ).select(with_claims["*"], F.coalesce(ext.ext_cnt, F.lit(0)).alias("ext_cnt"))
    if grain == "joined":
        weight = F.col("qualifying_cnt") * F.greatest(F.col("ext_cnt"), F.lit(1))
        amount = F.col("amount") * weight
    elif grain == "entity":
        amount = F.col("amount")
    else:
        raise ValueError(f"grain must be 'joined' or 'entity', not {grain!r}")
    report = joined.groupBy("rqst_wk_dt").agg(
        F.count(F.lit(1)).alias("claimant_cnt"),
        F.sum(amount).cast(MONEY_SUM).alias("total_auth_am"),
        conditional_count(F.col("ext_cnt") > 0).alias("overlap_cnt"),
    )
    return report.where(F.col("total_auth_am") > 0).select("rqst_wk_dt", "claimant_cnt", "total_auth_am", "overlap_cnt")


def concurrent_program_payments(payments: DataFrame, offset_days: int = EXTERNAL_WEEK_OFFSET_DAYS) -> DataFrame:
    """Claimants paid by several programmes for the same week, with what lies above the largest programme's sum.

    External weeks are dated ``offset_days`` later than the state's.  Payments
    are dealt out once, by claimant and week: copies, the sums per programme and
    the largest of them are then found where the rows are.
    """
    external = F.col("source_cd") == "EXT"
    week = F.when(external, F.date_sub("rqst_wk_dt", offset_days)).otherwise(F.col("rqst_wk_dt"))
    cond = F.col("source_cd").isin("STATE", "EXT") & (F.col("status_cd") == "PROC") & (F.col("auth_am") > 0)
    paid = payments.where(cond).select("payment_id", "claimant_id", week.alias("week_start"), "program_id", "auth_am", external.alias("external"))
    distinct = distinct_by_key(paid.repartition("claimant_id", "week_start"), "benefit_payments")
    per_program = distinct.groupBy("claimant_id", "week_start", "program_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("auth_am").alias("amount"), F.max("external").alias("external")
    )
    weeks = per_program.groupBy("claimant_id", "week_start").agg(
        F.count(F.lit(1)).alias("program_cnt"),
        F.sum("payments").alias("payment_cnt"),
        F.sum("amount").cast(MONEY_SUM).alias("total_am"),
        (F.sum("amount") - F.max("amount")).cast(MONEY_SUM).alias("excess_am"),
        F.max("external").alias("has_external"),
    )
    return weeks.where(F.col("program_cnt") > 1)


def overpaid_benefit_weeks(payments: DataFrame, determinations: DataFrame) -> DataFrame:
    """Claim weeks paid above the weekly benefit of the determination in force on the week's date.

    In force is the latest active determination up to that date; of one day's the largest ``det_id``.  Payments are dealt
    out by claim week, so copies and sums are found where the rows are, and a claim with many payments is spread over its
    weeks.  Paid weeks and determinations, one row per date, are then put in one order per claim and programme, so a week
    finds its determination without meeting the others.
    """
    keys = ["claimant_id", "claim_id", "program_id"]
    week = [*keys, "rqst_wk_dt"]
    paid = (F.col("status_cd") == "PROC") & F.col("claim_id").isNotNull()
    pays = state_payments(payments, paid, cols=(*week, "payment_id", "auth_am"), together=week)
    sums = sum_sorted(pays, week, "payment_id", _amount(), "paid_am")
    weeks = sums.select(*keys, F.col("rqst_wk_dt").alias("day"), F.col("paid_am").cast(MONEY_SUM))
    active = determinations.where(F.col("mon_det_status_cd") == "ACTV")
    last_of_day = active.groupBy(*keys, F.col("det_dt").alias("day")).agg(F.max_by(F.struct("det_id", "wba_am"), "det_id").alias("det"))
    # On the same date the determination comes first, as its row has no amount.
    order = Window.partitionBy(*keys).orderBy("day", F.asc_nulls_first("paid_am"))
    dated = weeks.unionByName(last_of_day, allowMissingColumns=True)
    judged = dated.withColumn("in_force", F.last("det", ignorenulls=True).over(order)).where(F.col("paid_am") > F.col("in_force.wba_am"))
    excess = (F.col("paid_am") - F.col("in_force.wba_am")).cast(MONEY_SUM).alias("excess_am")
    return judged.select(*keys, F.col("day").alias("rqst_wk_dt"), "paid_am", "in_force.det_id", "in_force.wba_am", excess)


# ---------------------------------------------------------------- jobs


def run_overpaid_benefit_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit list of claim weeks paid above the weekly benefit amount in force at the time."""
    return overpaid_benefit_weeks(read_table(spark, tables_dir, "benefit_payments"), read_table(spark, tables_dir, "determinations"))


def run_concurrent_program_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case list of claimants paid by more than one programme for the same week."""
    return concurrent_program_payments(read_table(spark, tables_dir, "benefit_payments"))


def run_supplement_payment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the supplement payment report and write it as a table, newest week first."""
    report = supplement_payment_report(read_table(spark, tables_dir, "benefit_payments"))
    return write_report(report, "supplement_payment_report", [F.desc("rqst_wk_dt")])


def run_approx_weekly_claimants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``approx_weekly_claimants`` over the raw tables in ``tables_dir``."""
    return approx_weekly_claimants(read_table(spark, tables_dir, "benefit_payments"))


def run_weekly_payment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekly_payment_change`` over the raw tables in ``tables_dir``."""
    return weekly_payment_change(read_table(spark, tables_dir, "benefit_payments"))


def payment_posting_delay(payments: DataFrame) -> DataFrame:
    """Per source and request week: distinct payments, how many were posted more than two days after the
    week's request date, and the mean, 95th percentile and maximum posting delay in days."""
    from tally.operators.metrics import arrival_delay

    distinct = distinct_by_key(payments.select("payment_id", "source_cd", "rqst_wk_dt", "posted_at"), "benefit_payments")
    return arrival_delay(distinct, "rqst_wk_dt", "posted_at", [F.col("source_cd"), F.col("rqst_wk_dt")])


def run_payment_posting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting delay of payments per source and request week."""
    return payment_posting_delay(read_table(spark, tables_dir, "benefit_payments"))


def run_payments_by_program_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``payments_by_program_week`` over the raw tables in ``tables_dir``."""
    return payments_by_program_week(read_table(spark, tables_dir, "benefit_payments"))


def run_external_week_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``external_week_matches`` over the raw tables in ``tables_dir``."""
    return external_week_matches(read_table(spark, tables_dir, "benefit_payments"))


def _overlap_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "benefit_payments"),
        read_table(spark, tables_dir, "claims"),
        read_table(spark, tables_dir, "determinations"),
    )


def run_program_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the programme overlap report and write it as a table, newest week first."""
    report = program_overlap_report(*_overlap_inputs(spark, tables_dir))
    return write_report(report, "program_overlap_report", [F.desc("rqst_wk_dt")])


def run_program_overlap_report_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The programme overlap report with each payment counted once."""
    return program_overlap_report(*_overlap_inputs(spark, tables_dir), grain="entity")


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests


def _pct_sql(n: str, d: str) -> str:
    return (
        f"CASE WHEN ({d}) <> 0 THEN CAST(sign({n}) * sign({d}) * ((20000 * abs({n}) + abs({d})) // (2 * abs({d})))"
        f" / 100.0 AS DECIMAL(20,2)) END"
    )


_SUPPLEMENT_ROWS_SQL = """
  SELECT DISTINCT payment_id, claimant_id, rqst_wk_dt, auth_am FROM benefit_payments
  WHERE source_cd = 'STATE' AND status_cd = 'PROC' AND section30_in = 'N' AND fac_am = 600
    AND rqst_wk_dt >= DATE '2020-03-29'
"""

SUPPLEMENT_PAYMENT_REPORT_SQL = f"""
SELECT rqst_wk_dt, CAST(count(DISTINCT claimant_id) AS BIGINT) AS claimant_cnt,
  CAST(sum(coalesce(auth_am, 0)) AS DECIMAL(28,2)) AS total_auth_am
FROM ({_SUPPLEMENT_ROWS_SQL}) GROUP BY rqst_wk_dt
"""

WEEKLY_PAYMENT_CHANGE_SQL = f"""
WITH r AS ({SUPPLEMENT_PAYMENT_REPORT_SQL}),
u AS (SELECT *, CAST(total_auth_am * 100 AS HUGEINT) AS cents FROM r)
SELECT rqst_wk_dt, claimant_cnt,
  {_pct_sql("claimant_cnt - lag(claimant_cnt) OVER w", "lag(claimant_cnt) OVER w")} AS claimant_pct,
  total_auth_am,
  {_pct_sql("cents - lag(cents) OVER w", "lag(cents) OVER w")} AS amount_pct
FROM u WINDOW w AS (ORDER BY rqst_wk_dt)
"""

PAYMENTS_BY_PROGRAM_WEEK_SQL = """
SELECT program_id, rqst_wk_dt, CAST(count(DISTINCT claimant_id) AS BIGINT) AS claimant_cnt,
  CAST(count(*) AS BIGINT) AS payment_cnt, CAST(sum(coalesce(auth_am, 0)) AS DECIMAL(28,2)) AS total_auth_am
FROM (SELECT DISTINCT payment_id, claimant_id, rqst_wk_dt, auth_am, program_id FROM benefit_payments
      WHERE source_cd = 'STATE' AND status_cd = 'PROC')
GROUP BY ALL
"""

EXTERNAL_WEEK_MATCHES_SQL = """
WITH p AS (SELECT DISTINCT payment_id, claimant_id, rqst_wk_dt FROM benefit_payments WHERE source_cd = 'STATE'),
e AS (SELECT DISTINCT payment_id, claimant_id, rqst_wk_dt FROM benefit_payments WHERE source_cd = 'EXT')
SELECT p.payment_id, p.claimant_id, p.rqst_wk_dt, CAST(count(e.payment_id) AS BIGINT) AS ext_match_cnt
FROM p LEFT JOIN e ON e.claimant_id = p.claimant_id AND e.rqst_wk_dt = p.rqst_wk_dt + 6
GROUP BY ALL
"""

PROGRAM_OVERLAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, claimant_id, rqst_wk_dt, auth_am FROM benefit_payments
           WHERE source_cd = 'STATE' AND program_id = 3949 AND status_cd = 'PROC'),
q AS (SELECT claimant_id, claim_id FROM claims c WHERE EXISTS (
        SELECT 1 FROM determinations d WHERE d.claimant_id = c.claimant_id AND d.claim_id = c.claim_id
        AND d.program_id = 3949 AND d.mon_det_status_cd = 'ACTV')),
e AS (SELECT DISTINCT payment_id, claimant_id, rqst_wk_dt FROM benefit_payments WHERE source_cd = 'EXT')
SELECT p.rqst_wk_dt, CAST(count(DISTINCT p.claimant_id) AS BIGINT) AS claimant_cnt,
  CAST(sum(coalesce(p.auth_am, 0)) AS DECIMAL(28,2)) AS total_auth_am,
  CAST(count(DISTINCT e.claimant_id) AS BIGINT) AS overlap_cnt
FROM p JOIN q ON q.claimant_id = p.claimant_id
LEFT JOIN e ON e.claimant_id = p.claimant_id AND e.rqst_wk_dt = p.rqst_wk_dt + 6
GROUP BY p.rqst_wk_dt HAVING sum(coalesce(p.auth_am, 0)) > 0
"""

PROGRAM_OVERLAP_REPORT_ENTITY_SQL = """
WITH p AS (SELECT DISTINCT payment_id, claimant_id, rqst_wk_dt, auth_am FROM benefit_payments b
           WHERE source_cd = 'STATE' AND program_id = 3949 AND status_cd = 'PROC'
             AND EXISTS (SELECT 1 FROM claims c JOIN determinations d ON d.claimant_id = c.claimant_id AND d.claim_id = c.claim_id
                         WHERE c.claimant_id = b.claimant_id AND d.program_id = 3949 AND d.mon_det_status_cd = 'ACTV')),
e AS (SELECT DISTINCT claimant_id, rqst_wk_dt FROM benefit_payments WHERE source_cd = 'EXT')
SELECT rqst_wk_dt, CAST(count(DISTINCT claimant_id) AS BIGINT) AS claimant_cnt,
  CAST(sum(coalesce(auth_am, 0)) AS DECIMAL(28,2)) AS total_auth_am,
  CAST(count(DISTINCT claimant_id) FILTER (WHERE EXISTS (
      SELECT 1 FROM e WHERE e.claimant_id = p.claimant_id AND e.rqst_wk_dt = p.rqst_wk_dt + 6)) AS BIGINT) AS overlap_cnt
FROM p GROUP BY rqst_wk_dt HAVING sum(coalesce(auth_am, 0)) > 0
"""

CONCURRENT_PROGRAM_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, claimant_id, program_id, auth_am, source_cd,
             CASE source_cd WHEN 'EXT' THEN rqst_wk_dt - 6 ELSE rqst_wk_dt END AS week_start
           FROM benefit_payments WHERE status_cd = 'PROC' AND auth_am > 0),
g AS (SELECT claimant_id, week_start, program_id, sum(auth_am) AS am FROM p GROUP BY ALL)
SELECT p.claimant_id, p.week_start, CAST(count(DISTINCT p.program_id) AS BIGINT) AS program_cnt, CAST(count(*) AS BIGINT) AS payment_cnt,
  CAST(sum(p.auth_am) AS DECIMAL(28,2)) AS total_am,
  CAST(sum(p.auth_am) - (SELECT max(am) FROM g WHERE g.claimant_id = p.claimant_id AND g.week_start = p.week_start) AS DECIMAL(28,2)) AS excess_am,
  bool_or(p.source_cd = 'EXT') AS has_external
FROM p GROUP BY p.claimant_id, p.week_start HAVING count(DISTINCT p.program_id) > 1
"""
