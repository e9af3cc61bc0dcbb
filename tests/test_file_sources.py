"""Whole-file and CSV sources: files written to a folder parse exactly like the export table."""

from __future__ import annotations

import os
import tempfile
from tally.sources.files import scan_csv, with_arrival_order


def test_csv_scan_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="tally-csv-")
    # A small weekly export written for the test, newest week first.
    lines = ["WEEK,INITIAL"] + [f'"{w}: {{x}}","{w * 100:>8,}"' for w in range(52, 0, -1)]
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = with_arrival_order(scan_csv(spark, folder, "WEEK string, INITIAL string"))
    ordered = [r["WEEK"] for r in df.orderBy("arrival").collect()]
    assert ordered == [f"{w}: {{x}}" for w in range(52, 0, -1)]
