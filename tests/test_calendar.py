"""Calendar columns against Python's datetime and calendar over a 400-year cycle."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import functions as F

from subflow.functions.calendar import calendar_columns


def python_calendar(d: dt.date) -> tuple:
    last = calendar.monthrange(d.year, d.month)[1]
    quarter_end = (d.month, d.day) in ((3, 31), (6, 30), (9, 30), (12, 31))
    return (
        d, d.year, d.month, d.strftime("%U"), d.day, d.isoweekday(), last,
        1 if d.day == last else 0, (d.month - 1) // 3 + 1, 1 if quarter_end else 0,
    )


def test_calendar_columns_over_400_years(spark):
    start = dt.date(2000, 1, 1)
    days = spark.range(146_097).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    rows = days.select(*calendar_columns(F.col("d"))).collect()
    assert len(rows) == 146_097
    for r in rows:
        assert tuple(r) == python_calendar(r[0])


def test_null_day_gives_null_columns(spark):
    df = spark.createDataFrame([(None,)], "d date")
    (row,) = df.select(*calendar_columns(F.col("d"))).collect()
    assert all(v is None for v in row)
