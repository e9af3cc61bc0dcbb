"""Where results are written: in the folder given for them, else in Spark's warehouse."""

from __future__ import annotations

import os
from types import SimpleNamespace

from tally.session import output_dir


def session(master: str, **conf: str) -> SimpleNamespace:
    """The parts of a session that the library reads, with the given master."""
    settings = {"spark.sql.warehouse.dir": f"file:{os.path.abspath('spark-warehouse')}", **{k.replace("_", "."): v for k, v in conf.items()}}
    return SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_output_dir():
    assert output_dir(session("local[4]")).endswith("spark-warehouse")
    assert output_dir(session("yarn", tally_output_dir="s3a://reports/")) == "s3a://reports"
    assert output_dir(session("yarn", spark_sql_warehouse_dir="hdfs://data/warehouse")) == "hdfs://data/warehouse"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        assert output_dir(session(master)) == f"file:{os.path.abspath('spark-warehouse')}"
