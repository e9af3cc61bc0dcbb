"""Check delivered export files against the report computed from the record log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.claims import CLAIM_TYPE_COLUMNS, weekly_claim_counts
from tally.sources.exports import parse_weekly_export
from tally.sources.tables import read_table

COUNTS = list(CLAIM_TYPE_COLUMNS.values())
LONGEST_AGE_DAYS = 730


def export_week_start(label: Column, received: Column) -> Column:
    """The Sunday that a year-less label such as ``10: {03/01 - 03/07}`` means in a file received then.

    It is the one up to two years before the file came; NULL if the label has no such date.
    """
    month_day = F.regexp_extract(label, r"^[^{]*\{(\d\d/\d\d)", 1)
    received = received.cast("date")
    years = F.array(*[F.year(received) - back for back in range(3)])
    days = F.transform(years, lambda year: F.try_to_timestamp(F.concat_ws("/", year.cast("string"), month_day), F.lit("yyyy/MM/dd")).cast("date"))
    fits = F.filter(days, lambda day: (F.dayofweek(day) == 1) & F.datediff(received, day).between(0, LONGEST_AGE_DAYS))
    return F.get(fits, 0)


def export_vs_report_check(files: DataFrame, records: DataFrame) -> DataFrame:
    """Every exported week with the same week of the weekly claims report, and the differences of their counts.

    ``is_match`` is false if any count differs, and NULL if none does but some can't be compared.
    """
    rows, _ = parse_weekly_export(files)
    dated = rows.join(files.select("file_id", "received_at"), "file_id").withColumn("week_start", export_week_start(F.col("week_label"), F.col("received_at")))
    report = weekly_claim_counts(records).select("week_start", *[F.col(c).alias(f"report_{c}") for c in COUNTS])
    joined = dated.join(report, "week_start", "left")
    columns, differences = [], []
    for count in COUNTS:
        difference = F.col(count) - F.col(f"report_{count}")
        differences.append(difference)
        columns += [count, f"report_{count}", difference.alias(count.replace("_cnt", "_diff"))]
    # Spark's AND is false as soon as one side is, and else NULL if one side is.
    match = (differences[0] == 0) & (differences[1] == 0) & (differences[2] == 0)
    return joined.select("file_id", "line_no", "week_start", *columns, match.alias("is_match"))


def run_export_vs_report_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``export_vs_report_check`` over the raw tables in ``tables_dir``."""
    return export_vs_report_check(read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "claim_records"))
