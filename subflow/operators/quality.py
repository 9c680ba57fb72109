"""Data-quality checks on activity: nulls, repeats, duplicate days, late loads,
inconsistent totals, name variants and flows that no weekly column shows.

None of these changes the report; they explain its numbers.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.functions.calendar import day_of, week_number
from subflow.functions.key_filter import where_key_may_be_in
from subflow.functions.shipping import ship_by_value
from subflow.schema import ACTIVITY_COLUMNS, FLOWS, STOCK

ship_by_value(__name__)

#: Days that share a row, one bit each.
BLOCK_DAYS = 64


def null_audit(df: DataFrame) -> DataFrame:
    """Null count of every column, one row per column, from a single pass."""
    cols = list(df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    return counts.select(F.inline(pairs), F.col("_rows").alias("rows"))


def flow_consistency(df: DataFrame) -> DataFrame:
    """Rows whose connect or disconnect totals disagree with their parts."""
    connect_gap = F.col("new_subscriptions") - (F.col("self_install") + F.col("professional_install"))
    disconnect_gap = F.col("total_disconnects") - (F.col("post_install_returns") + F.col("disconnects"))
    out = df.select(
        "activity_date", "market", "feed", *FLOWS,
        connect_gap.alias("connect_gap"), disconnect_gap.alias("disconnect_gap"),
    )
    return out.where((F.col("connect_gap") != 0) | (F.col("disconnect_gap") != 0))


def repeated_rows(df: DataFrame, columns=ACTIVITY_COLUMNS) -> DataFrame:
    """Groups of two or more identical rows (nulls equal), with their copy count.

    Rows are first counted by a hash of their columns. Only those whose hash may occur more than once
    are then grouped whole, so that no task holds all of its rows as keys.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_hash").count().where(F.col("count") >= 2)
    return (
        where_key_may_be_in(hashed, repeated, ["_hash"])
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_days(df: DataFrame) -> DataFrame:
    """Market-days with more than one row, which the report adds together.

    Identical rows are first folded into one row with a copy count (repeats
    of one row collapse in the map-side partial aggregation), so the second
    aggregation sees each distinct row once and folds a market-day's rows
    before its shuffle too. No market-day, however many rows it holds, is
    sent to one task as raw rows.
    """
    keyed = df.where(F.col("market").isNotNull() & F.col("activity_date").isNotNull())
    distinct_rows = keyed.groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("market", day_of("activity_date").alias("day"))
        .agg(
            F.sum("copies").alias("rows"),
            F.count_distinct("feed").alias("feeds"),
            F.sum(F.col("copies") - 1).alias("exact_repeats"),
            F.sum(F.col(STOCK) * F.col("copies")).alias(STOCK),
        )
        .where(F.col("rows") > 1)
    )


def late_rows(df: DataFrame, allowed_hours: int = 48) -> DataFrame:
    """Rows loaded more than ``allowed_hours`` after midnight starting their day."""
    midnight = day_of("activity_date").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", midnight, F.col("loaded_at"))
    hour = 3_600_000_000
    out = df.where(F.col("activity_date").isNotNull()).select(
        "activity_date", "market", "feed", "loaded_at",
        F.floor(micros / F.lit(hour)).cast("bigint").alias("delay_hours"),
        micros.alias("_micros"),
    )
    return out.where(F.col("_micros") > F.lit(allowed_hours * hour)).drop("_micros")


def _canonical_text(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(T.StringType())
def canonical_market(names: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, inner runs made one space, lower case."""
    return names.map(_canonical_text)


def name_variants(df: DataFrame) -> DataFrame:
    """Market texts whose canonical form is shared with another market text.

    The Python step runs only on the distinct market names, never on rows.
    """
    per_name = df.where(F.col("market").isNotNull()).groupBy("market").agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = per_name.select("market", "rows", canonical_market("market").alias("canonical"))
    w = Window.partitionBy("canonical")
    return named.select(
        "canonical", "market", "rows", F.count(F.lit(1)).over(w).alias("variants")
    ).where(F.col("variants") > 1)


def week_zero(df: DataFrame) -> DataFrame:
    """Flows before each year's first Sunday, per section and year."""
    d = F.col("day")
    rows = df.select(day_of("activity_date").alias("day"), "market", *FLOWS).where(
        d.isNotNull() & (week_number(d) == 0)
    )
    per_day = rows.groupBy(F.year(d).alias("year"), "day", "market").agg(
        *[F.sum(c).alias(c) for c in FLOWS]
    )
    agg = per_day.groupingSets([["year", "market"], ["year"]], "year", "market").agg(
        F.count_distinct("day").alias("days"),
        *[F.sum(c).alias(c) for c in FLOWS],
        F.grouping("market").alias("_rolled"),
    )
    is_total = F.col("_rolled") == 1
    return agg.where(is_total | F.col("market").isNotNull()).select(
        is_total.alias("is_total"), "market", "year", "days", *FLOWS
    )


def feed_days(df: DataFrame) -> DataFrame:
    """The days on which each feed of a market reported, as bits of blocks of BLOCK_DAYS days."""
    day = F.unix_date(day_of("activity_date"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(BLOCK_DAYS)).cast("int"))
    return (
        df.where(F.col("market").isNotNull() & F.col("activity_date").isNotNull())
        .groupBy("market", "feed", F.floor(day / BLOCK_DAYS).cast("int").alias("block"))
        .agg(F.bit_or(bit).alias("present"))
    )


def _days_after(present: Column, lookback_days: int) -> dict[int, Column]:
    """The days that follow present ones within the lookback, as bits of the same block and of those after it."""
    bits: dict[int, list[Column]] = {}
    for days in range(1, lookback_days + 1):
        ahead, shift = divmod(days, BLOCK_DAYS)
        bits.setdefault(ahead, []).append(F.shiftleft(present, shift))
        if shift:
            bits.setdefault(ahead + 1, []).append(F.shiftrightunsigned(present, BLOCK_DAYS - shift))
    return {ahead: reduce(Column.bitwiseOR, found) for ahead, found in bits.items()}


def feed_coverage(df: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Market-days on which a feed that reported recently stayed silent.

    A feed is expected for a market on day d when it reported for that market
    on one of the ``lookback_days`` days before d; days after the last day in
    the data are not judged. The days of a market's feed are kept as bits, 64
    days to a row, from the scan on, so that what a task holds is a fraction of
    its rows. Only days on which some feed of the market was silent become rows
    again; the silent feeds are listed, which is bounded by the feeds of one market.
    """
    present = feed_days(df)
    # The last day in the data, as a scalar subquery over one column.
    data_end = df.agg(F.max(day_of("activity_date"))).scalar()
    none = F.lit(0).cast("long")
    marks = [F.struct(F.col("block"), F.col("present"), none.alias("expected"))] + [
        F.struct((F.col("block") + ahead).alias("block"), none.alias("present"), days.alias("expected"))
        for ahead, days in _days_after(F.col("present"), lookback_days).items()]
    blocks = present.select("market", "feed", F.inline(F.array(*marks))).groupBy("market", "feed", "block").agg(
        F.bit_or("present").alias("present"), F.bit_or("expected").alias("expected"))
    silent = F.col("expected").bitwiseAND(F.bitwise_not("present"))
    judged = blocks.select("market", "feed", "block", "present", silent.alias("silent")).withColumn(
        "shown", F.bit_or("silent").over(Window.partitionBy("market", "block")))
    days = judged.where(F.col("shown") != 0).withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))).where(
        F.getbit("shown", F.col("at")) == 1)
    per_day = days.groupBy("market", F.date_from_unix_date(F.col("block") * BLOCK_DAYS + F.col("at")).alias("day")).agg(
        F.count(F.when(F.getbit("present", F.col("at")) == 1, F.lit(1))).alias("feeds_present"),
        F.sort_array(F.collect_set(F.when(F.getbit("silent", F.col("at")) == 1, F.col("feed")))).alias("silent_feeds"),
    )
    return per_day.where((F.size("silent_feeds") > 0) & (F.col("day") <= data_end)).select(
        "market", "day", "feeds_present",
        (F.col("feeds_present") + F.size("silent_feeds")).cast("bigint").alias("feeds_expected"),
        "silent_feeds",
    )
