"""The command line writes a feature table for the given business date."""

import os
import tempfile

from fundlens.__main__ import main


def test_job_command_writes_the_table(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "segments")
    assert main(["job", "customer_segments", "--source", sf0001, "--out", out, "--as-of", "2026-06-26"]) == 0
    assert spark.read.parquet(out).count() > 0
