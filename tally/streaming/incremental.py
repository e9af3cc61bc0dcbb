"""Keep the weekly claims report current by merging batches of newly loaded records.

State lives in four append-only tables under one folder:

* ``seen``: (record_id, week_start, code) of every counted record by week, so a copy
  loaded in a later batch is recognised with an anti-join and never counts twice;
* ``counts``: weekly counts, one changelog row per touched week and batch;
* ``report``: report rows, one changelog row per week whose values changed;
* ``commits``: (version, attempt, last_loaded_at), written last.

Every row carries the batch ``version`` and a random ``attempt`` id.  Readers
only see rows of committed (version, attempt) pairs, so the leftovers of an
attempt that stopped before its commit are ignored and the batch is simply
merged again on resume, from the last committed ``loaded_at``.

Only the weeks a batch touches are recounted, and only their report rows and
those of the week after each (whose change from the previous week moves) are
rewritten.  The change computation itself runs on one row per week.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.claims import (
    CLAIM_TYPE_COLUMNS,
    PCT_COLUMNS,
    REPORT_COLUMNS,
    WEEKLY_SINCE,
    kept_claim_records,
    with_week_columns,
)
from tally.functions.weeks import week_start
from tally.operators.metrics import conditional_count, pct_change
from tally.session import is_missing_path

COUNT_COLUMNS = list(CLAIM_TYPE_COLUMNS.values())


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A state table read with its declared schema (no footer inference as files accumulate); empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def committed(spark: SparkSession, state_dir: str) -> DataFrame:
    """The commit log: one row per merged batch."""
    return _read(spark, f"{state_dir}/commits", "version int, attempt string, last_loaded_at timestamp_ntz")


def last_commit(spark: SparkSession, state_dir: str) -> tuple[int, dt.datetime | None]:
    """(last committed version, last merged loaded_at); (0, None) before the first merge."""
    row = committed(spark, state_dir).orderBy(F.desc("version")).first()
    return (0, None) if row is None else (row["version"], row["last_loaded_at"])


def _visible(spark: SparkSession, state_dir: str, table: str, schema: str, extra: list[tuple[int, str]] = ()) -> DataFrame:
    """Rows of committed attempts (plus ``extra`` in-progress ones) of a state table."""
    commits = committed(spark, state_dir).select("version", "attempt")
    if extra:
        commits = commits.unionByName(spark.createDataFrame(list(extra), "version int, attempt string"))
    return _read(spark, f"{state_dir}/{table}", schema).join(commits, ["version", "attempt"], "left_semi")


SEEN_SCHEMA = "record_id bigint, week_start date, code string, version int, attempt string"
COUNTS_SCHEMA = "week_start date, initial_cnt bigint, reopened_cnt bigint, continued_cnt bigint, version int, attempt string"
REPORT_SCHEMA = (
    "week_start date, week_no int, week_label string, initial_cnt bigint, init_pct decimal(20,2), reopened_cnt bigint,"
    " reop_pct decimal(20,2), continued_cnt bigint, cont_pct decimal(20,2), version int, attempt string"
)


def _latest(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    latest = df.groupBy(key).agg(F.max_by(F.struct(*values), F.col("version")).alias("v"))
    return latest.select(key, *[F.col("v")[c].alias(c) for c in values])


def unseen_records(spark: SparkSession, batch: DataFrame, state_dir: str, since: str = WEEKLY_SINCE) -> DataFrame:
    """The batch's counted records that no earlier batch held: ``record_id``, ``week_start`` and ``code``.

    Copies of a record share its week, so only the weeks in the batch are looked up.
    """
    kept = kept_claim_records(batch, since).select(
        "record_id", week_start("create_dt").alias("week_start"), F.col("record_sub_type_cd").alias("code")
    )
    weeks = [row["week_start"] for row in kept.select("week_start").distinct().collect()]
    seen = _visible(spark, state_dir, "seen", SEEN_SCHEMA).where(F.col("week_start").isin(weeks)).select("record_id", "week_start")
    return kept.join(seen, ["record_id", "week_start"], "left_anti")


def merge_batch(
    spark: SparkSession, batch: DataFrame, state_dir: str, upto: dt.datetime, since: str = WEEKLY_SINCE, after_version: int | None = None
) -> int:
    """Merge one batch of records into the report state; returns the committed version.

    ``after_version`` is the last committed version when the caller knows it
    (saves reading the commit log again).
    """
    version = (last_commit(spark, state_dir)[0] if after_version is None else after_version) + 1
    attempt = uuid.uuid4().hex
    tag = [F.lit(version).alias("version"), F.lit(attempt).alias("attempt")]
    mine = [(version, attempt)]

    new = unseen_records(spark, batch, state_dir, since)
    new.select("*", *tag).write.mode("append").partitionBy("week_start").parquet(f"{state_dir}/seen")

    added = _visible(spark, state_dir, "seen", SEEN_SCHEMA, mine).where(
        (F.col("version") == version) & (F.col("attempt") == attempt)
    )
    delta = added.groupBy("week_start").agg(
        *[conditional_count(F.col("code") == c).alias(f"d_{n}") for c, n in CLAIM_TYPE_COLUMNS.items()]
    )
    current = _latest(_visible(spark, state_dir, "counts", COUNTS_SCHEMA), "week_start", COUNT_COLUMNS)
    updated = delta.join(current, "week_start", "left").select(
        "week_start", *[(F.coalesce(F.col(n), F.lit(0)) + F.col(f"d_{n}")).cast("bigint").alias(n) for n in COUNT_COLUMNS]
    )
    # One row per touched week: a single file keeps the state folder small.
    updated.select("*", *tag).coalesce(1).write.mode("append").parquet(f"{state_dir}/counts")

    counts = _latest(_visible(spark, state_dir, "counts", COUNTS_SCHEMA, mine), "week_start", COUNT_COLUMNS + ["version"])
    report = pct_change(with_week_columns(counts), PCT_COLUMNS, "week_start")
    # Touched weeks and the week after each: one ordered row per week, so the window is small.
    w = Window.orderBy("week_start")
    touched = F.col("version") == version
    affected = report.withColumn("_prev_touched", F.lag(touched).over(w)).where(touched | F.coalesce("_prev_touched", F.lit(False)))
    affected.select(*REPORT_COLUMNS, *tag).coalesce(1).write.mode("append").parquet(f"{state_dir}/report")

    spark.createDataFrame([(version, attempt, upto)], "version int, attempt string, last_loaded_at timestamp_ntz").coalesce(1).write.mode(
        "append"
    ).parquet(f"{state_dir}/commits")
    return version


def read_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current report: the latest committed row of every week."""
    rows = _visible(spark, state_dir, "report", REPORT_SCHEMA)
    return _latest(rows, "week_start", REPORT_COLUMNS[1:])


def batch_bounds(records: DataFrame, after: dt.datetime | None, batch_days: int) -> list[dt.datetime]:
    """Upper ``loaded_at`` bounds of the batches still to merge, ``batch_days`` apart, ending at the newest record."""
    pending = records if after is None else records.where(F.col("loaded_at") > F.lit(after).cast("timestamp_ntz"))
    row = pending.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    bounds, step = [], dt.timedelta(days=batch_days)
    cur = row["lo"] + step
    while cur < row["hi"]:
        bounds.append(cur)
        cur += step
    bounds.append(row["hi"])
    return bounds


def merge_new_records(
    spark: SparkSession, records: DataFrame, state_dir: str, batch_days: int = 91, max_batches: int | None = None
) -> int:
    """Merge all records not merged yet, in ``loaded_at`` batches; returns batches merged.

    A batch starts at the last merged ``loaded_at`` itself, since more records
    can arrive with that same time; those merged before are recognised.
    ``max_batches`` stops early (the next call resumes where this one stopped).
    """
    version, after = last_commit(spark, state_dir)
    done = 0
    bounds = batch_bounds(records, after, batch_days)
    if not bounds and after is not None:
        same_time = records.where(F.col("loaded_at") == F.lit(after).cast("timestamp_ntz"))
        bounds = [] if unseen_records(spark, same_time, state_dir).isEmpty() else [after]
    for upto in bounds:
        if max_batches is not None and done >= max_batches:
            break
        lo = after
        cond = F.col("loaded_at") <= F.lit(upto).cast("timestamp_ntz")
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lo).cast("timestamp_ntz"))
        version = merge_batch(spark, records.where(cond), state_dir, upto, after_version=version)
        after = upto
        done += 1
    return done


def run_weekly_claims_report_incremental(spark: SparkSession, tables_dir: str, state_dir: str | None = None, batch_days: int = 120) -> DataFrame:
    """Merge the claim record log into the report state in load-time batches and return the current report.

    Without ``state_dir`` a new state folder is made under the output folder;
    pass an existing one to resume where its last committed batch ended.
    """
    from tally.session import new_run_id, output_dir
    from tally.sources.tables import read_table

    state = state_dir or f"{output_dir(spark)}/weekly_claims_report_state/run={new_run_id()}"
    merge_new_records(spark, read_table(spark, tables_dir, "claim_records"), state, batch_days=batch_days)
    return read_report(spark, state)
