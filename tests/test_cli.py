"""The command line lists jobs and runs one into an output folder."""

from __future__ import annotations

import os

from conftest import data_root
from subflow.__main__ import main
from subflow.plans.catalog import JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "markets")
    assert main(["run", "market_list", "--tables", str(data_root() / "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["market", "rows"] and written.count() > 0
