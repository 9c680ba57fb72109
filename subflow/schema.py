"""Declared schemas, metric names and labels shared by every job.

The activity table is read with a declared schema, never an inferred one, so
that a file with a missing or retyped column fails before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six flow columns: counts that add up over time and over markets.
FLOWS = (
    "new_subscriptions",
    "self_install",
    "professional_install",
    "total_disconnects",
    "post_install_returns",
    "disconnects",
)

# The stock column: adds up over markets, read on a period's closing day.
STOCK = "total_subscribers"

# The columns a workbook sheet must name in its first row.
REQUIRED_COLUMNS = ("activity_date", "market") + FLOWS + (STOCK,)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_date", T.TimestampNTZType()),
        T.StructField("market", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in FLOWS],
        T.StructField(STOCK, T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ACTIVITY_COLUMNS = tuple(f.name for f in ACTIVITY_SCHEMA.fields)

# The typed activity table: the same columns with the day as a date.
TYPED_ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("activity_date", T.DateType())] + ACTIVITY_SCHEMA.fields[1:]
)

UPDATES_SCHEMA = T.StructType(
    ACTIVITY_SCHEMA.fields + [T.StructField("change", T.StringType())]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_by", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("year_filter", T.StringType()),
        T.StructField("flow_scope", T.StringType()),
    ]
)

REGIONS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("market", "market_name", "region")]
)

WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

GRAINS = ("week", "month", "quarter")

# Sheet name of each grain in the published report.
SHEET_NAMES = {
    "week": "Weekly Report",
    "month": "Monthly Report",
    "quarter": "Quarterly Report",
}

# The nine report metrics in their fixed display order, with their labels.
METRICS = (
    ("beginning_subs", "Beginning Subscribers"),
    ("new_subscriptions", "Total Connects"),
    ("self_install", "Self Installs"),
    ("professional_install", "Pro Installs"),
    ("total_disconnects", "Total Disconnects"),
    ("post_install_returns", "Post Install Returns"),
    ("disconnects", "Disconnects"),
    ("net_gain", "Net Gain"),
    ("total_subscribers", "Ending Subs"),
)

METRIC_COLUMNS = tuple(m for m, _ in METRICS)

SECTION_KEYS = ("grain", "is_total", "market")
PERIOD_KEYS = ("year", "period")
REPORT_KEYS = SECTION_KEYS + PERIOD_KEYS
REPORT_COLUMNS = REPORT_KEYS + METRIC_COLUMNS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        T.StructField("is_total", T.BooleanType()),
        T.StructField("market", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in PERIOD_KEYS],
        *[T.StructField(c, T.LongType()) for c in METRIC_COLUMNS],
    ]
)

# Name of the total section as a title, and in lower case as a key prefix.
TOTAL_TITLE = "Aggregate"
TOTAL_KEY = "aggregate"
