"""Claims activity reports: weekly claim counts, daily identity verification, claim lookups.

One-to-many joins (claimant to claims to issues) are never expanded row by
row.  Issues are first counted per claim, claims per claimant, and the joined
row counts the reports are defined by are rebuilt from those counts.  Every join is
then one-to-one on a unique key, so a claim that carries most of the issues
cannot overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import parse_report_date
from tally.functions.weeks import week_label, week_number, week_start
from tally.operators.metrics import conditional_count, pct_change, ratio_pct
from tally.sources.sinks import write_report
from tally.sources.tables import distinct_by_key, read_table

# Record sub-type codes counted by the weekly report, with their output columns.
CLAIM_TYPE_COLUMNS = {"INCM": "initial_cnt", "ROCM": "reopened_cnt", "WCRT": "continued_cnt"}
PCT_COLUMNS = {"initial_cnt": "init_pct", "reopened_cnt": "reop_pct", "continued_cnt": "cont_pct"}

WEEKLY_SINCE = "2020-03-01"
VERIFICATION_SINCE = "2020-03-14 21:00:00"
EXTENDED_PROGRAM = 3949


def since_ts(value: str) -> Column:
    """A cutoff such as ``2020-03-01`` or ``14-MAR-2020 21`` as a constant that reaches the scan of the raw column."""
    return parse_report_date(F.lit(value))


# ---------------------------------------------------------------- records


def distinct_claim_records(records: DataFrame) -> DataFrame:
    """The record log with extract copies (equal ``record_id``) removed; nothing else changes."""
    return distinct_by_key(records, "claim_records")


def kept_claim_records(records: DataFrame, since: str | None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records of the three counted codes, compared exactly as stored, created since ``since``."""
    cond = F.col("record_sub_type_cd").isin(*CLAIM_TYPE_COLUMNS)
    if since is not None:
        cond = cond & (F.col("create_dt") >= since_ts(since))
    kept = records.select("record_id", "create_dt", "record_sub_type_cd", *extra).where(cond)
    return distinct_by_key(kept, "claim_records")


def _distinct_weekly_records(records: DataFrame, since: str | None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept records reduced to (record_id, week_start, code, extra) before copy removal.

    Copies are whole-row identical, so any value derived from a row is too;
    shuffling the derived week (a date) instead of the creation timestamp
    moves fewer bytes through the copy-removal shuffle.
    """
    cond = F.col("record_sub_type_cd").isin(*CLAIM_TYPE_COLUMNS)
    if since is not None:
        cond = cond & (F.col("create_dt") >= since_ts(since))
    return (
        records.where(cond)
        .select("record_id", week_start("create_dt").alias("week_start"), "record_sub_type_cd", *extra)
        .distinct()
    )


def weekly_claim_counts(records: DataFrame, since: str | None = WEEKLY_SINCE, by: tuple[str, ...] = ()) -> DataFrame:
    """Records of each counted code per Sunday week (and per ``by`` columns)."""
    kept = _distinct_weekly_records(records, since, extra=by)
    code = F.col("record_sub_type_cd")
    return kept.groupBy(*by, "week_start").agg(
        *[conditional_count(code == c).alias(name) for c, name in CLAIM_TYPE_COLUMNS.items()]
    )


def with_week_columns(df: DataFrame) -> DataFrame:
    """Add the week number and label of each row's ``week_start``."""
    return df.withColumn("week_no", week_number("week_start")).withColumn("week_label", week_label("week_start"))


REPORT_COLUMNS = [
    "week_start", "week_no", "week_label",
    "initial_cnt", "init_pct", "reopened_cnt", "reop_pct", "continued_cnt", "cont_pct",
]


def weekly_claims_report(records: DataFrame, since: str = WEEKLY_SINCE) -> DataFrame:
    """Weekly initial, reopened and continued claim counts with their change from the previous reported week.

    The change is ``100 * (count - prev) / prev`` rounded half up, where
    ``prev`` comes from the nearest earlier week in the report; it is NULL for
    the first week and when ``prev`` is 0.  The window runs over one row per
    week, so its single partition stays small whatever the input size.
    """
    counts = with_week_columns(weekly_claim_counts(records, since))
    return pct_change(counts, PCT_COLUMNS, "week_start").select(*REPORT_COLUMNS)


def weekly_claims_report_by_office(records: DataFrame, since: str = WEEKLY_SINCE) -> DataFrame:
    """The weekly claims report per office, changes taken within each office."""
    counts = with_week_columns(weekly_claim_counts(records, since, by=("office_cd",)))
    return pct_change(counts, PCT_COLUMNS, "week_start", by=["office_cd"]).select("office_cd", *REPORT_COLUMNS)


def weekly_claim_type_pivot(records: DataFrame) -> DataFrame:
    """Record counts by Sunday week with the three claim types as columns; NULL where a week has none."""
    kept = _distinct_weekly_records(records, None)
    pivoted = (
        kept.groupBy("week_start")
        .pivot("record_sub_type_cd", list(CLAIM_TYPE_COLUMNS))
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select("week_start", *[F.col(c).cast("bigint").alias(c.lower()) for c in CLAIM_TYPE_COLUMNS])


def daily_record_type_counts(records: DataFrame) -> DataFrame:
    """Distinct records per calendar day and sub-type code as stored (NULL is its own code)."""
    distinct = distinct_by_key(records.select("record_id", F.to_date("create_dt").alias("day"), "record_sub_type_cd"), "claim_records")
    return distinct.groupBy("day", "record_sub_type_cd").agg(
        F.count(F.lit(1)).alias("record_cnt")
    )


def claim_week_calendar(records: DataFrame) -> DataFrame:
    """Week start, number and label of every day on which a record was created."""
    days = records.select(F.to_date("create_dt").alias("day")).distinct()
    return days.select(
        "day", week_start("day").alias("week_start"), week_number("day").alias("week_no"),
        week_label("day").alias("week_label"),
    )


def office_claims_trend(records: DataFrame, since: str = WEEKLY_SINCE) -> DataFrame:
    """Per office: least-squares trend of weekly initial claims on the week (x = weeks since 1970-01-04).

    One point per office and reported week; the slope is the change in initial
    claims per week, with r squared, p-value and standard error of the slope.
    """
    from tally.operators.regression import ols_fit

    counts = weekly_claim_counts(records, since, by=("office_cd",))
    points = counts.select(
        "office_cd", (F.datediff("week_start", F.lit("1970-01-04").cast("date")) / 7).alias("x"), F.col("initial_cnt").alias("y")
    )
    return ols_fit(points, "x", "y", ["office_cd"])


# ---------------------------------------------------------------- claims and issues


def pending_identity_issue_counts(issues: DataFrame) -> DataFrame:
    """Pending identity-check issues (``ISOC`` / ``PEND`` exactly) per claimant and claim.

    A partial aggregate before the shuffle, so a claim holding most issues
    sends one row per task, not all its issues.
    """
    cond = (F.col("sub_type_cd") == "ISOC") & (F.col("status_cd") == "PEND")
    return issues.where(cond).groupBy("claimant_id", "claim_id").agg(F.count(F.lit(1)).alias("pending_isoc_cnt"))


def pending_identity_issues_per_claim(claims: DataFrame, issues: DataFrame) -> DataFrame:
    """Every claim with its pending identity-check issues filed under the same claimant and claim."""
    counts = pending_identity_issue_counts(issues)
    return (
        claims.select("claim_id", "claimant_id")
        .join(counts, ["claimant_id", "claim_id"], "left")
        .select("claim_id", "claimant_id", F.coalesce("pending_isoc_cnt", F.lit(0)).cast("bigint").alias("pending_isoc_cnt"))
    )


def active_determination_keys(determinations: DataFrame, program: int = EXTENDED_PROGRAM) -> DataFrame:
    """Distinct (claimant, claim) pairs with an ``ACTV`` determination in ``program``."""
    cond = (F.col("program_id") == program) & (F.col("mon_det_status_cd") == "ACTV")
    return determinations.where(cond).select("claimant_id", "claim_id").distinct()


def active_extended_claims(claims: DataFrame, determinations: DataFrame, program: int = EXTENDED_PROGRAM) -> DataFrame:
    """Claims with at least one active determination of the same claimant and claim in ``program``."""
    keys = active_determination_keys(determinations, program)
    return claims.join(keys, ["claimant_id", "claim_id"], "left_semi").select(
        "claim_id", "claimant_id", "claim_type_cd", "filed_dt"
    )


def _claimant_claim_weights(claims: DataFrame, issues: DataFrame) -> DataFrame:
    """Per claimant: joined rows of claim x pending issue (a claim without issue counts once),
    rows with an issue, number of claims, and whether any claim has a pending issue."""
    counts = pending_identity_issue_counts(issues)
    per_claim = claims.select("claimant_id", "claim_id").join(counts, ["claimant_id", "claim_id"], "left")
    k = F.coalesce("pending_isoc_cnt", F.lit(0))
    return per_claim.groupBy("claimant_id").agg(
        F.sum(F.greatest(k, F.lit(1))).cast("bigint").alias("joined_rows"),
        F.sum(k).cast("bigint").alias("pending_rows"),
        F.max(k > 0).alias("has_pending"),
    )


VERIFICATION_COLUMNS = ["day", "total_cnt", "verified_cnt", "unverified_cnt", "unverified_pct", "pending_cnt", "pending_pct"]


def daily_verification_report(
    claimants: DataFrame, claims: DataFrame, issues: DataFrame, since: str = VERIFICATION_SINCE, grain: str = "joined"
) -> DataFrame:
    """New claimants per creation day since ``since``, split by identity verification, with pending identity issues.

    ``grain="joined"`` counts rows of claimant x claim x pending issue, as the
    report is defined (a claimant counts once per claim and again per extra
    issue; claimants without a claim drop out).  ``grain="entity"`` counts each
    claimant once.  A NULL or any other flag than ``Y`` counts as unverified.
    """
    weights = _claimant_claim_weights(claims, issues)
    people = claimants.select("claimant_id", "create_dt", "ssa_auth_in").where(F.col("create_dt") >= since_ts(since))
    joined = people.join(weights, "claimant_id")
    verified = F.col("ssa_auth_in") == "Y"
    if grain == "joined":
        total = F.sum("joined_rows")
        ver = conditional_count(verified, F.col("joined_rows"))
        pend = F.sum("pending_rows")
    elif grain == "entity":
        total = F.count(F.lit(1))
        ver = conditional_count(verified)
        pend = conditional_count(F.col("has_pending"))
    else:
        raise ValueError(f"grain must be 'joined' or 'entity', not {grain!r}")
    daily = joined.groupBy(F.to_date("create_dt").alias("day")).agg(
        total.cast("bigint").alias("total_cnt"), ver.cast("bigint").alias("verified_cnt"), pend.cast("bigint").alias("pending_cnt")
    )
    return daily.select(
        "day",
        "total_cnt",
        "verified_cnt",
        (F.col("total_cnt") - F.col("verified_cnt")).alias("unverified_cnt"),
        ratio_pct(F.col("total_cnt") - F.col("verified_cnt"), "total_cnt").alias("unverified_pct"),
        "pending_cnt",
        ratio_pct("pending_cnt", "total_cnt").alias("pending_pct"),
    )


def verification_share_by_office(claimants: DataFrame, claims: DataFrame, since: str = VERIFICATION_SINCE) -> DataFrame:
    """Per office: claimants created since ``since`` who have a claim, verified ones, and the unverified share."""
    with_claim = claims.select("claimant_id").distinct()
    people = (
        claimants.select("claimant_id", "create_dt", "ssa_auth_in", "office_cd")
        .where(F.col("create_dt") >= since_ts(since))
        .join(with_claim, "claimant_id", "left_semi")
    )
    per_office = people.groupBy("office_cd").agg(
        F.count(F.lit(1)).alias("claimant_cnt"), conditional_count(F.col("ssa_auth_in") == "Y").alias("verified_cnt")
    )
    return per_office.withColumn(
        "unverified_pct", ratio_pct(F.col("claimant_cnt") - F.col("verified_cnt"), "claimant_cnt")
    )


# ---------------------------------------------------------------- jobs over the raw tables


def run_distinct_claim_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``distinct_claim_records`` over the raw tables in ``tables_dir``."""
    return distinct_claim_records(read_table(spark, tables_dir, "claim_records"))


def run_weekly_claims_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the weekly claims report and write it as a table, newest week first."""
    report = weekly_claims_report(read_table(spark, tables_dir, "claim_records"))
    return write_report(report, "weekly_claims_report", [F.desc("week_start")])


def run_weekly_claims_report_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekly_claims_report_by_office`` over the raw tables in ``tables_dir``."""
    return weekly_claims_report_by_office(read_table(spark, tables_dir, "claim_records"))


def run_weekly_claim_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekly_claim_type_pivot`` over the raw tables in ``tables_dir``."""
    return weekly_claim_type_pivot(read_table(spark, tables_dir, "claim_records"))


def run_daily_record_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``daily_record_type_counts`` over the raw tables in ``tables_dir``."""
    return daily_record_type_counts(read_table(spark, tables_dir, "claim_records"))


def run_claim_week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``claim_week_calendar`` over the raw tables in ``tables_dir``."""
    return claim_week_calendar(read_table(spark, tables_dir, "claim_records"))


def run_office_claims_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``office_claims_trend`` over the raw tables in ``tables_dir``."""
    return office_claims_trend(read_table(spark, tables_dir, "claim_records"))


def record_arrival_delay(records: DataFrame, since: str | None = WEEKLY_SINCE) -> DataFrame:
    """Per Sunday week of creation: distinct records, how many were loaded more than two days late,
    and the mean, 95th percentile and maximum load delay in days (the lateness streams must allow for)."""
    from tally.operators.metrics import arrival_delay

    kept = records.select("record_id", "create_dt", "loaded_at")
    if since is not None:
        kept = kept.where(F.col("create_dt") >= since_ts(since))
    distinct = distinct_by_key(kept, "claim_records")
    return arrival_delay(distinct, "create_dt", "loaded_at", [week_start("create_dt").alias("week_start")])


def run_record_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delay of claim records per week of creation."""
    return record_arrival_delay(read_table(spark, tables_dir, "claim_records"))


def run_pending_identity_issues_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pending_identity_issues_per_claim`` over the raw tables in ``tables_dir``."""
    return pending_identity_issues_per_claim(read_table(spark, tables_dir, "claims"), read_table(spark, tables_dir, "claim_issues"))


def run_active_extended_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``active_extended_claims`` over the raw tables in ``tables_dir``."""
    return active_extended_claims(read_table(spark, tables_dir, "claims"), read_table(spark, tables_dir, "determinations"))


def _verification_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "claimants"),
        read_table(spark, tables_dir, "claims"),
        read_table(spark, tables_dir, "claim_issues"),
    )


def run_daily_verification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily verification report and write it as a table, newest day first."""
    report = daily_verification_report(*_verification_inputs(spark, tables_dir))
    return write_report(report, "daily_verification_report", [F.desc("day")])


def run_daily_verification_report_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily verification report counting each claimant once."""
    return daily_verification_report(*_verification_inputs(spark, tables_dir), grain="entity")


def run_verification_share_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``verification_share_by_office`` over the raw tables in ``tables_dir``."""
    return verification_share_by_office(read_table(spark, tables_dir, "claimants"), read_table(spark, tables_dir, "claims"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests
# Each statement states a report the naive way, joins expanded row by row, over
# views named after the raw tables.  Percentages use the exact integer form of
# half-up rounding: sign * ((20000*|n| + |d|) // (2*|d|)) / 100.

WEEK_SQL_COLUMNS = """
    (2 * dayofyear(week_start + 7) + 7) // 14 AS week_no,
    CAST((2 * dayofyear(week_start + 7) + 7) // 14 AS VARCHAR) || ': {' || strftime(week_start, '%m/%d')
        || ' - ' || strftime(week_start + 6, '%m/%d') || '}' AS week_label"""


def _pct_sql(n: str, d: str) -> str:
    return (
        f"CASE WHEN ({d}) <> 0 THEN CAST(sign({n}) * sign({d}) * ((20000 * abs({n}) + abs({d})) // (2 * abs({d})))"
        f" / 100.0 AS DECIMAL(20,2)) END"
    )


def _weekly_sql(by: str) -> str:
    part = f"PARTITION BY {by} " if by else ""
    sel_by = f"{by}, " if by else ""
    pcts = ",\n    ".join(
        _pct_sql(f"{c} - lag({c}) OVER w", f"lag({c}) OVER w") + f" AS {p}"
        for c, p in [("initial_cnt", "init_pct"), ("reopened_cnt", "reop_pct"), ("continued_cnt", "cont_pct")]
    )
    return f"""
WITH r AS (
  SELECT DISTINCT record_id, {sel_by}CAST(create_dt AS DATE) AS d, record_sub_type_cd AS code FROM claim_records
  WHERE record_sub_type_cd IN ('INCM', 'ROCM', 'WCRT') AND create_dt >= TIMESTAMP '2020-03-01 00:00:00'
), c AS (
  SELECT {sel_by}d - CAST(dayofweek(d) AS INTEGER) AS week_start,
    CAST(count(*) FILTER (WHERE code = 'INCM') AS BIGINT) AS initial_cnt,
    CAST(count(*) FILTER (WHERE code = 'ROCM') AS BIGINT) AS reopened_cnt,
    CAST(count(*) FILTER (WHERE code = 'WCRT') AS BIGINT) AS continued_cnt
  FROM r GROUP BY ALL
)
SELECT {sel_by}week_start, {WEEK_SQL_COLUMNS},
    initial_cnt, {_pct_sql("initial_cnt - lag(initial_cnt) OVER w", "lag(initial_cnt) OVER w")} AS init_pct,
    reopened_cnt, {_pct_sql("reopened_cnt - lag(reopened_cnt) OVER w", "lag(reopened_cnt) OVER w")} AS reop_pct,
    continued_cnt, {_pct_sql("continued_cnt - lag(continued_cnt) OVER w", "lag(continued_cnt) OVER w")} AS cont_pct
FROM c WINDOW w AS ({part}ORDER BY week_start)
"""


WEEKLY_CLAIMS_REPORT_SQL = _weekly_sql("")
WEEKLY_CLAIMS_REPORT_BY_OFFICE_SQL = _weekly_sql("office_cd")

WEEKLY_CLAIM_TYPE_PIVOT_SQL = """
WITH r AS (
  SELECT DISTINCT record_id, CAST(create_dt AS DATE) AS d, record_sub_type_cd AS code FROM claim_records
  WHERE record_sub_type_cd IN ('INCM', 'ROCM', 'WCRT')
)
SELECT d - CAST(dayofweek(d) AS INTEGER) AS week_start,
  CAST(nullif(count(*) FILTER (WHERE code = 'INCM'), 0) AS BIGINT) AS incm,
  CAST(nullif(count(*) FILTER (WHERE code = 'ROCM'), 0) AS BIGINT) AS rocm,
  CAST(nullif(count(*) FILTER (WHERE code = 'WCRT'), 0) AS BIGINT) AS wcrt
FROM r GROUP BY 1
"""

DAILY_RECORD_TYPE_COUNTS_SQL = """
SELECT CAST(create_dt AS DATE) AS day, record_sub_type_cd, CAST(count(*) AS BIGINT) AS record_cnt
FROM (SELECT DISTINCT record_id, create_dt, record_sub_type_cd FROM claim_records) GROUP BY ALL
"""

CLAIM_WEEK_CALENDAR_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(create_dt AS DATE) AS day FROM claim_records),
w AS (SELECT day, day - CAST(dayofweek(day) AS INTEGER) AS week_start FROM d)
SELECT day, week_start, {WEEK_SQL_COLUMNS} FROM w
"""

DISTINCT_CLAIM_RECORDS_SQL = """
SELECT DISTINCT record_id, claimant_id, claim_id, create_dt, record_sub_type_cd, office_cd, loaded_at FROM claim_records
"""

PENDING_IDENTITY_ISSUES_PER_CLAIM_SQL = """
SELECT c.claim_id, c.claimant_id, CAST(count(i.issue_id) AS BIGINT) AS pending_isoc_cnt
FROM claims c LEFT JOIN claim_issues i
  ON i.claimant_id = c.claimant_id AND i.claim_id = c.claim_id AND i.sub_type_cd = 'ISOC' AND i.status_cd = 'PEND'
GROUP BY c.claim_id, c.claimant_id
"""

ACTIVE_EXTENDED_CLAIMS_SQL = """
SELECT claim_id, claimant_id, claim_type_cd, filed_dt FROM claims c
WHERE EXISTS (SELECT 1 FROM determinations d WHERE d.claimant_id = c.claimant_id AND d.claim_id = c.claim_id
              AND d.program_id = 3949 AND d.mon_det_status_cd = 'ACTV')
"""

DAILY_VERIFICATION_REPORT_SQL = f"""
WITH j AS (
  SELECT CAST(a.create_dt AS DATE) AS day, a.ssa_auth_in, i.issue_id
  FROM claimants a JOIN claims c ON c.claimant_id = a.claimant_id
  LEFT JOIN claim_issues i ON i.claimant_id = c.claimant_id AND i.claim_id = c.claim_id
    AND i.sub_type_cd = 'ISOC' AND i.status_cd = 'PEND'
  WHERE a.create_dt >= TIMESTAMP '2020-03-14 21:00:00'
), g AS (
  SELECT day, CAST(count(*) AS BIGINT) AS total_cnt,
    CAST(count(*) FILTER (WHERE ssa_auth_in = 'Y') AS BIGINT) AS verified_cnt,
    CAST(count(issue_id) AS BIGINT) AS pending_cnt
  FROM j GROUP BY day
)
SELECT day, total_cnt, verified_cnt, total_cnt - verified_cnt AS unverified_cnt,
  {_pct_sql("total_cnt - verified_cnt", "total_cnt")} AS unverified_pct,
  pending_cnt, {_pct_sql("pending_cnt", "total_cnt")} AS pending_pct
FROM g
"""

DAILY_VERIFICATION_REPORT_ENTITY_SQL = f"""
WITH p AS (
  SELECT a.claimant_id, CAST(a.create_dt AS DATE) AS day, a.ssa_auth_in,
    EXISTS (SELECT 1 FROM claims c JOIN claim_issues i ON i.claimant_id = c.claimant_id AND i.claim_id = c.claim_id
            WHERE c.claimant_id = a.claimant_id AND i.sub_type_cd = 'ISOC' AND i.status_cd = 'PEND') AS pend
  FROM claimants a
  WHERE a.create_dt >= TIMESTAMP '2020-03-14 21:00:00'
    AND EXISTS (SELECT 1 FROM claims c WHERE c.claimant_id = a.claimant_id)
), g AS (
  SELECT day, CAST(count(*) AS BIGINT) AS total_cnt,
    CAST(count(*) FILTER (WHERE ssa_auth_in = 'Y') AS BIGINT) AS verified_cnt,
    CAST(count(*) FILTER (WHERE pend) AS BIGINT) AS pending_cnt
  FROM p GROUP BY day
)
SELECT day, total_cnt, verified_cnt, total_cnt - verified_cnt AS unverified_cnt,
  {_pct_sql("total_cnt - verified_cnt", "total_cnt")} AS unverified_pct,
  pending_cnt, {_pct_sql("pending_cnt", "total_cnt")} AS pending_pct
FROM g
"""

VERIFICATION_SHARE_BY_OFFICE_SQL = f"""
WITH g AS (
  SELECT office_cd, CAST(count(*) AS BIGINT) AS claimant_cnt,
    CAST(count(*) FILTER (WHERE ssa_auth_in = 'Y') AS BIGINT) AS verified_cnt
  FROM claimants a
  WHERE a.create_dt >= TIMESTAMP '2020-03-14 21:00:00' AND EXISTS (SELECT 1 FROM claims c WHERE c.claimant_id = a.claimant_id)
  GROUP BY office_cd
)
SELECT office_cd, claimant_cnt, verified_cnt, {_pct_sql("claimant_cnt - verified_cnt", "claimant_cnt")} AS unverified_pct FROM g
"""

WEEKLY_CLAIM_COUNTS_SQL = """
SELECT d - CAST(dayofweek(d) AS INTEGER) AS week_start,
  CAST(count(*) FILTER (WHERE code = 'INCM') AS BIGINT) AS initial_cnt,
  CAST(count(*) FILTER (WHERE code = 'ROCM') AS BIGINT) AS reopened_cnt,
  CAST(count(*) FILTER (WHERE code = 'WCRT') AS BIGINT) AS continued_cnt
FROM (SELECT DISTINCT record_id, CAST(create_dt AS DATE) AS d, record_sub_type_cd AS code FROM claim_records
      WHERE record_sub_type_cd IN ('INCM', 'ROCM', 'WCRT') AND create_dt >= TIMESTAMP '2020-03-01 00:00:00')
GROUP BY 1
"""
