"""The command line runs a job and writes its result."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys


import pytest

from fleetlens.__main__ import in_order, job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "fleet_activity_export" in names and "stream_used_sessions" in names and len(names) >= 59


def test_cli_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "mau")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    subprocess.run([sys.executable, "-m", "fleetlens", "token_credits", sf0001, out, "--start", "2024-02-01", "--end", "2024-03-01"],
                   check=True, env=env, cwd=scratch, timeout=600, capture_output=True)
    got = spark.read.parquet(out)
    first, last = got.selectExpr("min(start_time)", "max(start_time)").first()
    assert dt.datetime(2024, 2, 1) <= first <= last < dt.datetime(2024, 3, 1)


def test_reports_are_sorted_and_unknown_options_refused(spark):
    rows = spark.createDataFrame([("b", 1), ("a", None), ("a", 1), ("a", 2)], "fqdn string, at int")
    assert [tuple(r) for r in in_order(rows, ("fqdn", "-at")).collect()] == [("a", 2), ("a", 1), ("a", None), ("b", 1)]
    with pytest.raises(SystemExit):
        main(["active_tenants", "tables", "out", "--start", "2024-01-01"])
