"""The roll-forward report: beginning stock, six flows, net gain and ending stock.

Plan shape of :func:`section_periods`, the heart of every report job:

1. One scan of activity, pruned to the nine columns the report uses.
2. Rows are aggregated once per market and (year, month, Sunday-week)
   intersection, with partial aggregation before the shuffle, so a market
   holding a third of all rows reaches the exchange as one row per map task
   and intersection: skew never survives to the reduce side. Weeks, months
   and quarters are all unions of intersections, and each closing day falls
   in exactly one, which carries its stock per grain.
3. Each intersection becomes one row per grain (a generator over about a
   sixth of the input's row count), and one aggregation over grouping sets
   sums them into every market's periods and the total's (null markets
   included), without re-reading the rows.

:func:`roll_forward` then keeps the reported (closed) periods and reads the
previous reported period's ending stock with ``lag`` over a window per section.
A window partition holds at most 54 periods per year of one section.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import (
    check_grain,
    closes_period,
    day_of,
    in_year,
    parse_year,
    period_of,
)
from subflow.schema import FLOWS, GRAINS, METRIC_COLUMNS, REPORT_COLUMNS, STOCK

PERIOD_STAT_COLUMNS = ("rows",) + FLOWS + (STOCK, "closing_rows", "last_day")


def _grains(grains: Iterable[str] | str) -> tuple[str, ...]:
    if isinstance(grains, str):
        grains = (grains,)
    out = tuple(check_grain(g) for g in grains)
    if not out:
        raise ValueError("at least one grain is required")
    return out


def expand_periods(df: DataFrame, grains: Iterable[str] | str = GRAINS,
                   carry: Iterable[str] = ()) -> DataFrame:
    """One row per dated input row and grain, with year, period and is_close.

    Rows with a null date belong to no period and are left out here. Columns
    named in ``carry`` travel along with the report columns.
    """
    carry = list(carry)
    grains = _grains(grains)
    d = F.col("day")
    parts = [
        F.struct(
            F.lit(g).alias("grain"),
            period_of(g, d).alias("period"),
            closes_period(g, d).alias("is_close"),
        )
        for g in grains
    ]
    base = df.select(
        day_of("activity_date").alias("day"),
        "market",
        *FLOWS,
        STOCK,
        *carry,
    ).where(F.col("day").isNotNull())
    return base.select(
        "day", "market", *FLOWS, STOCK, *carry,
        F.year("day").alias("year"),
        F.inline(F.array(*parts)),
    )


def _market_stats() -> list[Column]:
    close = F.col("is_close")
    return [
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(c) for c in FLOWS],
        F.sum(F.when(close, F.col(STOCK))).alias(STOCK),
        F.count(F.when(close, F.lit(1))).alias("closing_rows"),
        F.max("day").alias("last_day"),
    ]


def summed_stats() -> list[Column]:
    """Sums that combine the statistics of several intersections or periods."""
    # Sums of partial sums skip null parts exactly as a sum over rows skips
    # null values, and stay null only when every value was null.
    return [
        F.sum("rows").alias("rows"),
        *[F.sum(c).alias(c) for c in FLOWS],
        F.sum(STOCK).alias(STOCK),
        F.sum("closing_rows").alias("closing_rows"),
        F.max("last_day").alias("last_day"),
    ]


def intersections(df: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Statistics per market and (year, month, Sunday-week) intersection.

    Every week, month and quarter is a union of these intersections, and each
    closing day falls in exactly one of them, so the raw rows are aggregated
    once here (with partial aggregation before the shuffle) and only the
    intersections, about a sixth as many rows, are spread over the grains.
    Each intersection keeps, per grain, the stock and count of its rows on
    that grain's closing day.
    """
    by = list(by)
    d = F.col("day")
    base = df.select(day_of("activity_date").alias("day"), "market", *FLOWS, STOCK, *by).where(
        d.isNotNull()
    )
    stats = [F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in FLOWS]]
    for g in GRAINS:
        close = closes_period(g, d)
        stats.append(F.sum(F.when(close, F.col(STOCK))).alias(f"stock_{g}"))
        stats.append(F.count(F.when(close, F.lit(1))).alias(f"closing_{g}"))
    stats.append(F.max(d).alias("last_day"))
    return base.groupBy(
        *by, "market", F.year(d).alias("year"), F.month(d).alias("month"),
        period_of("week", d).alias("week"),
    ).agg(*stats)


def grain_rows(inter: DataFrame, grains: tuple[str, ...], by: list[str]) -> DataFrame:
    """One row per intersection and grain, with that grain's period and closing stock."""
    period = {
        "week": F.col("week"),
        "month": F.col("month"),
        "quarter": (F.floor((F.col("month") - 1) / 3) + 1).cast("int"),
    }
    parts = [
        F.struct(
            F.lit(g).alias("grain"),
            period[g].alias("period"),
            F.col(f"stock_{g}").alias(STOCK),
            F.col(f"closing_{g}").alias("closing_rows"),
        )
        for g in grains
    ]
    return inter.select(*by, "market", "year", "rows", *FLOWS, "last_day", F.inline(F.array(*parts)))


def market_periods(df: DataFrame, grains: Iterable[str] | str = GRAINS,
                   by: Iterable[str] = ()) -> DataFrame:
    """Period statistics per grain, year, period and market (null market kept).

    Columns named in ``by`` split every section further (for example a
    version tag when two variants of the data are reported side by side).
    """
    by = list(by)
    rows = grain_rows(intersections(df, by), _grains(grains), by)
    return rows.groupBy(*by, "grain", "year", "period", "market").agg(*summed_stats())


def section_periods(df: DataFrame, grains: Iterable[str] | str = GRAINS,
                    include_total: bool = True, include_markets: bool = True,
                    by: Iterable[str] = ()) -> DataFrame:
    """Statistics of every period that has rows, per grain and section.

    Columns: grain, is_total, market, year, period, rows, the six flow sums,
    total_subscribers (sum over closing-day rows), closing_rows and last_day;
    with only the total, also closing_markets (markets with a closing-day
    row). Null markets count only in the total.
    """
    if not (include_total or include_markets):
        raise ValueError("select the total, the markets or both")
    by = list(by)
    grains = _grains(grains)
    if not include_total:
        market_rows = df.where(F.col("market").isNotNull())
        per_market = market_periods(market_rows, grains, by)
        return per_market.select(
            *by, "grain", F.lit(False).alias("is_total"), "market", "year", "period",
            *PERIOD_STAT_COLUMNS,
        )
    if not include_markets:
        per_market = market_periods(df, grains, by)
        closing_markets = F.count(F.when(F.col("closing_rows") > 0, F.col("market")))
        return per_market.groupBy(*by, "grain", "year", "period").agg(
            *summed_stats(), closing_markets.alias("closing_markets")
        ).select(
            *by, "grain", F.lit(True).alias("is_total"),
            F.lit(None).cast("string").alias("market"), "year", "period",
            *PERIOD_STAT_COLUMNS, "closing_markets",
        )
    # Both: grouping sets over the intersections spread by grain, so that the
    # input is scanned and shuffled once. The market set sums a market's
    # intersections; the total set sums every market's.
    rows = grain_rows(intersections(df, by), grains, by)
    both = rows.groupingSets(
        [[*by, "grain", "year", "period", "market"], [*by, "grain", "year", "period"]],
        *by, "grain", "year", "period", "market",
    ).agg(*summed_stats(), F.grouping("market").alias("_rolled"))
    is_total = F.col("_rolled") == 1
    return both.where(is_total | F.col("market").isNotNull()).select(
        *by, "grain", is_total.alias("is_total"), "market", "year", "period",
        *PERIOD_STAT_COLUMNS,
    )


def roll_forward(periods: DataFrame, section_cols: Iterable[str] = ("grain", "is_total", "market"),
                 restart_each_year: bool = False) -> DataFrame:
    """Keep reported periods and add net gain and beginning stock.

    A period is reported when its section has at least one row on its closing
    day. Beginning stock is the previous reported period's ending stock in the
    same section, across gaps and years unless ``restart_each_year``.
    """
    section_cols = list(section_cols)
    part = section_cols + (["year"] if restart_each_year else [])
    w = Window.partitionBy(*part).orderBy("year", "period")
    return periods.where(F.col("closing_rows") > 0).select(
        *section_cols, "year", "period",
        F.lag(STOCK).over(w).alias("beginning_subs"),
        *FLOWS,
        (F.col("new_subscriptions") - F.col("total_disconnects")).alias("net_gain"),
        STOCK,
    )


def year_filtered(df: DataFrame, year) -> DataFrame:
    """Rows of one calendar year; a half-open range that reaches the scan."""
    y = parse_year(year)
    if y is None:
        return df
    return df.where(in_year(df, "activity_date", y))


def full_report(activity: DataFrame, grains: Iterable[str] | str = GRAINS, year=None,
                restart_each_year: bool = False, by: Iterable[str] = ()) -> DataFrame:
    """Every market section and the total, at every grain, in one plan.

    With ``year`` the rows are filtered first, so each section's first period
    of the year has no beginning stock. ``restart_each_year`` gives the same
    per-year restart for all years at once.
    """
    by = list(by)
    df = year_filtered(activity, year)
    report = roll_forward(section_periods(df, grains, by=by),
                          section_cols=[*by, "grain", "is_total", "market"],
                          restart_each_year=restart_each_year)
    return report.select(*by, *REPORT_COLUMNS)


def _shipped_markets(periods: DataFrame, restart_each_year: bool = False) -> DataFrame:
    markets = periods.where(~F.col("is_total") & (F.col("closing_rows") > 0))
    totals = periods.where(F.col("is_total")).select(
        "grain", "year", "period", *[F.col(c).alias(f"all_{c}") for c in FLOWS]
    )
    part = ["grain", "market"] + (["year"] if restart_each_year else [])
    w = Window.partitionBy(*part).orderBy("year", "period")
    joined = markets.select("grain", "market", "year", "period", STOCK).join(
        F.broadcast(totals), ["grain", "year", "period"], "inner"
    )
    return joined.select(
        "grain", "market", "year", "period",
        F.lag(STOCK).over(w).alias("beginning_subs"),
        *[F.col(f"all_{c}").alias(c) for c in FLOWS],
        (F.col("all_new_subscriptions") - F.col("all_total_disconnects")).alias("net_gain"),
        STOCK,
    )


def shipped_markets(periods: DataFrame) -> DataFrame:
    """Market sections as shipped, from period statistics computed once."""
    return _shipped_markets(periods)


def shipped_report(periods: DataFrame) -> DataFrame:
    """The full report with shipped market sections, from period statistics.

    ``periods`` is read three times (totals, markets, total flows); pass a
    written table so the activity is not scanned once per branch.
    """
    totals = roll_forward(periods.where(F.col("is_total")))
    markets = _shipped_markets(periods).select(
        "grain", F.lit(False).alias("is_total"), "market", "year", "period", *METRIC_COLUMNS
    )
    return totals.select(*REPORT_COLUMNS).unionByName(markets).select(*REPORT_COLUMNS)


def all_market_flows(activity: DataFrame, grains: Iterable[str] | str = GRAINS, year=None,
                     restart_each_year: bool = False) -> DataFrame:
    """Market sections with all-market flows beside the market's own stock.

    Periods, ending stock and beginning stock come from the market's own
    closing-day rows; the six flows and net gain are the total's values for
    the period. The totals hold at most one row per grain and calendar period
    (under 70 per year), a bound set by the calendar and not by the data, so
    they are broadcast to the market rows.
    """
    df = year_filtered(activity, year)
    return _shipped_markets(section_periods(df, grains), restart_each_year)


def full_report_all_market_flows(activity: DataFrame, grains: Iterable[str] | str = GRAINS) -> DataFrame:
    """The full report with market sections as shipped: all-market flows."""
    return shipped_report(section_periods(activity, grains))


def section(activity: DataFrame, grain: str, market: str | None = None, year=None) -> DataFrame:
    """One report section: one grain, one market or the total, optionally one year.

    The grain is checked before any data is touched. The market filter is an
    exact text match that reaches the scan; an unknown market gives no rows.
    """
    check_grain(grain)
    y = parse_year(year)
    df = activity
    if market is not None:
        df = df.where(F.col("market") == F.lit(market))
    df = year_filtered(df, y)
    periods = (
        expand_periods(df, grain)
        .groupBy("year", "period")
        .agg(*_market_stats())
    )
    return roll_forward(periods, section_cols=[]).select("year", "period", *METRIC_COLUMNS)


def roll_forward_from_stock(rows: DataFrame, stock: DataFrame, grain: str,
                            market: str | None = None, year=None) -> DataFrame:
    """Roll forward rows against an ending-stock table supplied by the caller.

    ``stock`` holds (year, period, total_subscribers) for the grain. Flows of
    ``rows`` (optionally one market and one year) are summed per period and
    inner-joined to the stock, so periods without a stock row are left out;
    beginning stock is the previous joined period's stock.
    """
    check_grain(grain)
    df = rows if market is None else rows.where(F.col("market") == F.lit(market))
    df = year_filtered(df, year)
    d = day_of("activity_date")
    flows = df.where(d.isNotNull()).groupBy(
        F.year(d).alias("year"), period_of(grain, d).alias("period")
    ).agg(*[F.sum(c).alias(c) for c in FLOWS])
    joined = flows.join(stock.select("year", "period", STOCK), ["year", "period"], "inner")
    w = Window.orderBy("year", "period")
    return joined.select(
        "year", "period", F.lag(STOCK).over(w).alias("beginning_subs"), *FLOWS,
        (F.col("new_subscriptions") - F.col("total_disconnects")).alias("net_gain"), STOCK,
    )
