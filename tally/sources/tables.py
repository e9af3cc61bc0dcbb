"""Declared schemas of the raw extract tables and a reader that enforces them.

Reading with a declared schema (never inferring) keeps types stable across
deliveries and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _D, _TS, _DT, _B, _DBL = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DecimalType(18, 2),
    T.TimestampNTZType(),
    T.DateType(),
    T.BinaryType(),
    T.DoubleType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "claimants": _schema(
        ("claimant_id", _L), ("create_dt", _TS), ("ssa_auth_in", _S), ("office_cd", _S),
        ("birth_year", _I), ("updated_at", _TS),
    ),
    "claims": _schema(
        ("claim_id", _L), ("claimant_id", _L), ("claim_type_cd", _S), ("filed_dt", _TS),
        ("benefit_yr_end_dt", _DT), ("status_cd", _S),
    ),
    "claim_issues": _schema(
        ("issue_id", _L), ("claimant_id", _L), ("claim_id", _L), ("sub_type_cd", _S),
        ("status_cd", _S), ("created_dt", _TS),
    ),
    "claim_records": _schema(
        ("record_id", _L), ("claimant_id", _L), ("claim_id", _L), ("create_dt", _TS),
        ("record_sub_type_cd", _S), ("office_cd", _S), ("loaded_at", _TS),
    ),
    "benefit_payments": _schema(
        ("payment_id", _L), ("claimant_id", _L), ("claim_id", _L), ("rqst_wk_dt", _DT),
        ("auth_am", _D), ("status_cd", _S), ("section30_in", _S), ("fac_am", _I),
        ("program_id", _I), ("source_cd", _S), ("posted_at", _TS),
    ),
    "determinations": _schema(
        ("det_id", _L), ("claimant_id", _L), ("claim_id", _L), ("program_id", _I),
        ("mon_det_status_cd", _S), ("wba_am", _D), ("det_dt", _DT),
    ),
    "shops": _schema(
        ("dwh_shop_id", _L), ("shop_cd", _S), ("brand_name", _S), ("netwrk_name", _S), ("open_dt", _DT),
    ),
    "labor_costs": _schema(
        ("labor_id", _L), ("dwh_shop_id", _L), ("business_dt", _DT), ("labor_hours", _DBL),
        ("labor_cost_amt", _D),
    ),
    "products": _schema(("product_id", _S), ("product_name", _S), ("category", _S), ("price", _D)),
    "product_sales": _schema(
        ("order_id", _L), ("product_id", _S), ("seller_id", _L), ("sale_date", _DT),
        ("num_pieces_sold", _I), ("bill_raw_text", _S),
    ),
    "price_bars": _schema(
        ("ticker", _S), ("day", _DT), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
        ("adj_close", _D), ("volume", _L),
    ),
    "export_files": _schema(
        ("file_id", _L), ("path", _S), ("office_cd", _S), ("store", _S), ("file_name", _S),
        ("content", _B), ("received_at", _TS),
    ),
}

# The identifying column of each table: a key, or the column whose equal values mark copies.
KEY_COLUMNS: dict[str, list[str]] = {
    "claimants": ["claimant_id"],
    "claims": ["claim_id"],
    "claim_issues": ["issue_id"],
    "claim_records": ["record_id"],
    "benefit_payments": ["payment_id"],
    "determinations": ["det_id"],
    "shops": ["dwh_shop_id"],
    "labor_costs": ["labor_id"],
    "products": ["product_id"],
    "product_sales": ["order_id"],
    "price_bars": ["ticker", "day"],
    "export_files": ["file_id"],
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of one raw table's Parquet data under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_by_key(df: DataFrame, name: str, together: list[str] | None = None) -> DataFrame:
    """Drop extract copies: rows equal in the table's key columns are whole-row copies, so keep one.

    Because copies are identical, removing duplicate rows of any projection
    that keeps the key is the same as keeping one row per key; ``distinct()``
    plans a hash aggregate with map-side combining even when string columns
    are carried, where a per-key ``first()`` would fall back to sorting.
    Select the needed columns and filter *before* calling this, so the shuffle
    moves as little data as possible.

    With ``together``, rows are dealt out by these columns alone and sorted by
    them and then by the others, so sums and ranks within them need no further
    shuffle.  No value of ``together`` should hold many rows, as all of them go
    to one task.
    """
    missing = [k for k in KEY_COLUMNS[name] if k not in df.columns]
    if missing:
        raise ValueError(f"copy removal needs the key columns {missing}")
    if not together:
        return df.distinct()
    copies = Window.partitionBy(*together, *(c for c in df.columns if c not in together)).orderBy(*KEY_COLUMNS[name])
    numbered = df.repartition(*together).withColumn("copy number", F.row_number().over(copies))
    return numbered.where(F.col("copy number") == 1).drop("copy number")


def register_tables(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each raw table as a temporary view of its own name (declared schema); returns the names."""
    registered = []
    for name in names or list(SCHEMAS):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def run_sql(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL over the raw tables registered as views; Catalyst plans it like any DataFrame query."""
    register_tables(spark, tables_dir)
    return spark.sql(sql)
