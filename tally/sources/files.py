"""Delimited and whole-file sources on shared storage.

* ``scan_csv``: header CSV, with a declared schema (types inferred only when none is given, which costs an extra pass).
* ``with_arrival_order``: a sortable (file, block, row) tag, so order-dependent logic sees rows in file order
  even when a file is read in several splits.
* ``parse_export_folder``: weekly export files delivered into a folder, parsed like the export table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.sources.exports import parse_export_lines, scan_files, staged_export_lines


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Read header CSV files; with ``schema`` no inference pass is made."""
    reader = spark.read.option("header", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def with_arrival_order(df: DataFrame, name: str = "arrival") -> DataFrame:
    """Tag rows of a file-based DataFrame with (file path, split start, row id), which sorts in file order.

    ``monotonically_increasing_id`` alone follows partition order, which need
    not be file order; prefixing the file and the split's byte offset fixes that.
    Call it directly on the scan, before any shuffle.
    """
    tag = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.withColumn(name, tag)


def export_files_from_folder(spark: SparkSession, path: str, glob: str | None = "*.csv") -> DataFrame:
    """Delivered export files in a folder as (file_id, path, content) rows; ``file_id`` is a hash of the path."""
    files = scan_files(spark, path, glob)
    return files.select(F.xxhash64("path").alias("file_id"), "path", "content")


def parse_export_folder(spark: SparkSession, path: str, glob: str | None = "*.csv") -> DataFrame:
    """Every data line of the export files in a folder, typed and tagged ``load_status`` (see ``staged_export_lines``)."""
    files = export_files_from_folder(spark, path, glob)
    return staged_export_lines(parse_export_lines(files)).join(files.select("file_id", "path"), "file_id")
