"""Calendar expressions: days, Sunday-based weeks, periods and closing days.

Everything here is a built-in Column expression, so it stays inside
whole-stage codegen. Weeks follow the ``%U`` convention: week 01 starts on the
year's first Sunday and the days before it are week 00, so weeks never cross
New Year. A week closes on its Sunday (its first day), a month on its last day
and a quarter on 31 March, 30 June, 30 September or 31 December.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.schema import GRAINS


def check_grain(grain: str) -> str:
    """Return ``grain`` when it is one of week, month or quarter, else raise."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}")
    return grain


def parse_year(year) -> int | None:
    """Accept a year as an integer or a four-digit string; None means all years."""
    if year is None:
        return None
    if isinstance(year, bool):
        raise ValueError(f"invalid year {year!r}")
    if isinstance(year, int):
        return year
    if isinstance(year, str) and len(year) == 4 and year.isascii() and year.isdigit():
        return int(year)
    raise ValueError(f"invalid year {year!r}; expected an integer or four digits")


def day_of(col: str | Column) -> Column:
    """Calendar date of a timestamp (time of day dropped) or of a date."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def week_number(d: Column) -> Column:
    """Sunday-based week of year, 0 to 53, as an integer."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def week_string(d: Column) -> Column:
    """Sunday-based week of year as the two-digit text '00' to '53'."""
    return F.lpad(week_number(d).cast("string"), 2, "0")


def is_month_end(d: Column) -> Column:
    return d == F.last_day(d)


def is_quarter_end(d: Column) -> Column:
    return (d == F.last_day(d)) & (F.month(d) % 3 == 0)


def period_of(grain: str, d: Column) -> Column:
    """Period number of a day within its calendar year at the given grain."""
    check_grain(grain)
    if grain == "week":
        return week_number(d)
    if grain == "month":
        return F.month(d)
    return F.quarter(d)


def closes_period(grain: str, d: Column) -> Column:
    """True when the day is the closing day of its period at the given grain."""
    check_grain(grain)
    if grain == "week":
        return F.dayofweek(d) == 1
    if grain == "month":
        return is_month_end(d)
    return is_quarter_end(d)


def _flag(test: Column) -> Column:
    """1 when the test holds, 0 when it fails, null when it is null."""
    return F.when(test, F.lit(1)).when(test.isNotNull(), F.lit(0))


def calendar_columns(d: Column) -> list[Column]:
    """The ten calendar columns derived from a day, all null for a null day."""
    flag = _flag
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        week_string(d).alias("week"),
        F.dayofmonth(d).alias("dom"),
        (F.weekday(d) + 1).alias("day"),
        F.dayofmonth(F.last_day(d)).alias("last_dom"),
        flag(is_month_end(d)).alias("is_last_dom"),
        F.quarter(d).alias("quarter"),
        flag(is_quarter_end(d)).alias("is_last_day_of_quarter"),
    ]


def with_calendar(df: DataFrame, day_col: str = "activity_date") -> DataFrame:
    """Append the ten calendar columns to every row, keeping the input columns."""
    return df.select("*", *calendar_columns(day_of(day_col)))


def _bound_literal(dtype: T.DataType, year: int) -> Column:
    if isinstance(dtype, T.DateType):
        return F.make_date(F.lit(year), F.lit(1), F.lit(1))
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")
    return F.expr(f"TIMESTAMP '{year:04d}-01-01 00:00:00'")


def in_year(df: DataFrame, col: str, year: int) -> Column:
    """Half-open range test on the raw column, so that it reaches the file scan."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    return (c >= _bound_literal(dtype, year)) & (c < _bound_literal(dtype, year + 1))


def before_year(df: DataFrame, col: str, year: int) -> Column:
    """Test for days before a year, on the raw column, so that it reaches the file scan."""
    return F.col(col) < _bound_literal(df.schema[col].dataType, year)
