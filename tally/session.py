"""Session and storage locations.

The caller owns the SparkSession: library code reads settings from it and
never changes them.  ``build_session`` exists for command-line use and tests.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "tally.output.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tally", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session tuned for batch reporting: adaptive execution, skew-join splitting, UTC, no web UI.

    ``conf`` adds or overrides settings (see the README's tuning notes for large inputs).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Whether executors run inside the driver's process and so share its folders."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage-cutting checkpoints.

    Taken from the running context or from ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a private temporary folder;
    on a cluster the setting is required, since a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tally-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Base folder for written report tables: ``tally.output.dir``, else the SQL warehouse folder.

    On a cluster every executor must be able to reach it, as with any table
    that Spark keeps in its warehouse.
    """
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written to its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    df: DataFrame, name: str, base: str | None = None, spark: SparkSession | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new Parquet table snapshot and return its path.

    Each run writes a fresh folder ``<base>/<name>/run=<id>``, so nothing
    written earlier is ever replaced or removed.
    """
    spark = spark or df.sparkSession
    root = (base or output_dir(spark)).rstrip("/")
    path = f"{root}/{name}/run={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
