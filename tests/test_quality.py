"""Data-quality checks on small made-up rows."""

from __future__ import annotations

import datetime as dt

from helpers import activity_frame
from subflow.operators.quality import repeated_rows


def test_repeated_rows_are_counted_with_nulls_equal(spark):
    rows = [(dt.date(2020, 1, 1), "Atlanta", i, 1, 0, 0, 0, 0, 1) for i in range(200)]
    rows += [(dt.date(2020, 1, 2), None, None, 1, 0, 0, 0, 0, 1)] * 3 + [(dt.date(2020, 1, 2), None, 1, None, 0, 0, 0, 0, 1)]
    found = repeated_rows(activity_frame(spark, rows))
    assert [(r.market, r.new_subscriptions, r.self_install, r.copies) for r in found.collect()] == [(None, None, 1, 3)]
    # Rows are grouped whole only behind the filter of hashes that occur more than once.
    assert "_held" in found._jdf.queryExecution().optimizedPlan().toString()
