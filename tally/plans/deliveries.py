"""Jobs over a folder of delivered export files: one dated history per office, and files that hold the same text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.digests import digest, normalized_text
from tally.functions.text import parse_grouped_int
from tally.session import checkpoint_dir
from tally.sources.deliveries import scan_delivered_exports, scan_delivered_files

HISTORY_VIEW = "office_export_history"
OLDEST_WEEK_DAYS = 730


def dated_week(label: Column, received: Column, oldest_days: int = OLDEST_WEEK_DAYS) -> Column:
    """The Sunday that a year-less label such as ``10: {03/01 - 03/07}`` means in a file received on ``received``.

    It is the one year in which the label's first date is a Sunday and lies at
    most ``oldest_days`` before receipt.  A date's weekday moves by one or two
    a year, so two years never qualify.  NULL if none does.
    """
    month_day = F.regexp_extract(label, r"^[^{]*\{(\d\d/\d\d)", 1)
    days = [
        F.try_to_date(F.concat((F.year(received) - back).cast("string"), F.lit("/"), month_day), "yyyy/MM/dd")
        for back in range(oldest_days // 365 + 1)
    ]
    fits = [F.when((F.dayofweek(d) == 1) & F.datediff(received, d).between(0, oldest_days), d) for d in days]
    return F.coalesce(*fits)


def office_export_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per office and week from overlapping exports: the latest received file that gives the week decides.

    ``lines`` are those of ``scan_delivered_exports``, ``files`` the delivery
    records.  A file's latest week was unfinished when it was exported and is
    left out.  Of files received at the same time the larger ``file_id``
    counts, within a file the first line.  The first window runs over one
    file's few dozen lines; offices are merged with partial aggregates, so an
    office with most of the files isn't gathered in one task.
    """
    records = files.select("file_id", "office_cd", "received_at")
    dated = lines.join(records, "file_id").withColumn("week_start", dated_week(F.col("WEEK"), F.to_date("received_at")))
    dated = dated.where(F.col("week_start").isNotNull())
    finished = dated.withColumn("latest", F.max("week_start").over(Window.partitionBy("file_id"))).where("week_start < latest")
    counts = F.struct(
        parse_grouped_int("INITIAL").alias("initial_cnt"),
        parse_grouped_int("REOPENED").alias("reopened_cnt"),
        parse_grouped_int("CONTINUED").alias("continued_cnt"),
    )
    per_file = finished.groupBy("file_id", "office_cd", "received_at", "week_start").agg(F.min_by(counts, "arrival").alias("counts"))
    newest = F.struct("received_at", "file_id")
    merged = per_file.groupBy("office_cd", "week_start").agg(
        F.max_by(F.struct("counts.*", "file_id"), newest).alias("line"), F.count(F.lit(1)).alias("file_cnt")
    )
    return merged.select("office_cd", "week_start", "line.*", "file_cnt")


def register_office_export_history(spark: SparkSession, folder: str, files: DataFrame, view: str = HISTORY_VIEW) -> DataFrame:
    """Offer the history of a delivery folder as the temporary view ``view`` and return it."""
    office_export_history(scan_delivered_exports(spark, folder), files).createOrReplaceTempView(view)
    return spark.table(view)


def duplicate_delivered_files(files: DataFrame) -> DataFrame:
    """Every file with the smallest ``file_id`` among the files of equal text and their number, itself included.

    Texts are equal if they differ in nothing but line endings.  Bytes are read
    as Latin-1, which maps each to a character of its own, so files that aren't
    valid UTF-8 are told apart too.  Files are hashed where they are read; only
    their digests are kept, and a text that most files share is counted with
    partial aggregates and joined back.
    """
    checkpoint_dir(files.sparkSession)
    text = normalized_text("content", "ISO-8859-1")
    hashed = files.select("file_id", F.octet_length("content").cast("bigint").alias("byte_cnt"), digest(text, "SHA256").alias("digest"))
    hashed = hashed.checkpoint()
    classes = hashed.groupBy("digest").agg(F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("copy_cnt"))
    return hashed.join(classes, "digest").select("file_id", "byte_cnt", "first_file_id", "copy_cnt")


def find_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """``duplicate_delivered_files`` over a delivery folder."""
    return duplicate_delivered_files(scan_delivered_files(spark, folder))
