"""Delivery folders: exported files as they arrived, each below a folder ``file_id=<number>``.

The folder name carries the file's number, so rows read from a file can be
joined back to its delivery record (office, store, time of receipt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.exports import scan_files
from tally.sources.files import scan_csv, with_arrival_order

# Columns of the weekly claims-statistics export, all read as text; the last two are added by the reader.
WEEKLY_EXPORT_COLUMNS = ["WEEK", "INITIAL", "INIT_PCT", "REOPENED", "REOP_PCT", "CONTINUED", "CONT_PCT"]
WEEKLY_EXPORT_SCHEMA = ", ".join(f"{c} string" for c in [*WEEKLY_EXPORT_COLUMNS, "malformed"]) + ", file_id bigint"


def scan_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a delivery folder as (file_id, path, content), empty ones included."""
    files = scan_files(spark, folder, recursive=True)
    number = F.regexp_extract("path", r"/file_id=(\d+)/", 1).try_cast("bigint")
    return files.select(number.alias("file_id"), "path", "content")


def scan_delivered_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every delivered weekly export, as text columns with ``file_id`` and ``arrival``, a tag that sorts in file order.

    Lines with more or fewer fields than the header are left out.
    """
    options = {"escape": '"', "columnNameOfCorruptRecord": "malformed", "columnPruning": "false"}
    lines = with_arrival_order(scan_csv(spark, folder, WEEKLY_EXPORT_SCHEMA, **options))
    return lines.where(F.col("malformed").isNull()).drop("malformed")
