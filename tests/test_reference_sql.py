"""Every job with stored reference SQL returns the same rows as DuckDB running it.

Runs over the smallest scale and over the odd tables (nulls, repeats, variant
market names), where they exist under TEST_DATA_DIR.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duckdb_rows
from conftest import data_root
from subflow.plans.catalog import JOBS
from subflow.plans.sql import available, reference_sql

FOLDERS = [f for f in ("sf0.001", "odd") if (data_root() / f).exists()]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    base = str(data_root() / folder)
    cols, rows = duckdb_rows(reference_sql(name), base)
    assert_same_rows(JOBS[name](spark, base), cols, rows)


def test_every_reference_sql_names_a_job():
    assert set(available()) <= set(JOBS)
