"""Analyst report requests: validation and batch answers in one job.

A request names a grain, a market (null for the total), an optional year and
a flow scope. Instead of running one report per request from the Spark driver, every
valid request is answered by a join against one report computed once:

* the report's reported periods carry two beginning values from one window:
  the previous reported period's stock, and the same restricted to the same
  calendar year (what a year-filtered request sees);
* all-market flow scope swaps in the total's flows of the same period; the
  total holds at most about 70 periods per calendar year, a bound set by the
  calendar, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.operators import rollforward as rf
from subflow.schema import FLOWS, GRAINS, STOCK

FLOW_SCOPES = ("market", "all_markets")
#: Requests for one section that are answered together.
SHARE_REQUESTS = 2000


def validate(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with valid and the first failed rule.

    Rules in order: grain exactly week, month or quarter; year_filter null,
    empty or four ASCII digits; flow_scope null, 'market' or 'all_markets'.
    """
    distinct = requests.dropDuplicates(["request_id"])
    grain_ok = F.col("grain").isin(*GRAINS) & F.col("grain").isNotNull()
    year_ok = (
        F.col("year_filter").isNull()
        | (F.col("year_filter") == "")
        | F.col("year_filter").rlike(r"^[0-9]{4}\z")
    )
    scope_ok = F.col("flow_scope").isNull() | F.col("flow_scope").isin(*FLOW_SCOPES)
    reason = (
        F.when(~F.coalesce(grain_ok, F.lit(False)), F.lit("grain"))
        .when(~year_ok, F.lit("year_filter"))
        .when(~scope_ok, F.lit("flow_scope"))
    )
    return distinct.select("*", reason.alias("reason")).select(
        "*", F.col("reason").isNull().alias("valid")
    )


def report_with_year_restart(periods: DataFrame) -> DataFrame:
    """Reported periods with beginning stock both across years and within the year."""
    w = Window.partitionBy("grain", "is_total", "market").orderBy("year", "period")
    prev_stock = F.lag(STOCK).over(w)
    prev_year = F.lag("year").over(w)
    return periods.where(F.col("closing_rows") > 0).select(
        "grain", "is_total", "market", "year", "period", *FLOWS, STOCK,
        prev_stock.alias("beginning_subs"),
        F.when(prev_year == F.col("year"), prev_stock).alias("beginning_in_year"),
    )


def answerable_report(activity: DataFrame) -> DataFrame:
    """The report every request is answered from: all sections, all grains."""
    return report_with_year_restart(rf.section_periods(activity))


def in_shares(asked: DataFrame, market_rows: DataFrame) -> DataFrame:
    """Join requests to the market sections they ask for, sections in great demand share by share.

    A section's rows are repeated once per share, and each request joins one share by its id. Sections
    with so many requests are few: at most one in SHARE_REQUESTS requests.
    """
    section = ["grain", "market"]
    demand = asked.groupBy(*section).count().where(F.col("count") > SHARE_REQUESTS).select(
        *section, F.ceil(F.col("count") / SHARE_REQUESTS).cast("int").alias("shares"))
    shares = F.coalesce("shares", F.lit(1))
    spread = asked.join(F.broadcast(demand), section, "left").withColumn("share", F.pmod(F.xxhash64("request_id"), shares).cast("int"))
    repeated = market_rows.join(F.broadcast(demand), section, "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return spread.drop("shares").join(repeated.drop("shares"), [*section, "share"])


def answer(checked: DataFrame, report: DataFrame) -> DataFrame:
    """Rows of the section each valid request asks for, keyed by request_id.

    ``report`` is :func:`answerable_report`; it is read three times (total
    rows, market rows, total flows), so pass a written table.
    """
    valid = checked.where(F.col("valid")).select(
        "request_id", "grain",
        F.col("market").isNull().alias("is_total"),
        "market",
        F.when(F.col("year_filter") != "", F.col("year_filter").cast("int")).alias("req_year"),
        (F.col("market").isNotNull() & (F.col("flow_scope") == "all_markets")).alias("all_flows"),
    )
    totals = report.where(F.col("is_total")).select(
        "grain", "year", "period", *[F.col(c).alias(f"all_{c}") for c in FLOWS]
    )
    # Requests for the total all share one key; the total section holds at
    # most ~70 periods a year per grain (a calendar bound), so those requests
    # meet it through a broadcast and spread over every task. Market requests
    # join the market sections on (grain, market, share): a market asked for
    # very often is split into shares of some thousand requests.
    picked = ["request_id", "all_flows", "req_year"]
    in_year = F.col("req_year").isNull() | (F.col("req_year") == F.col("year"))
    total_rows = report.where(F.col("is_total")).drop("is_total", "market")
    total_hits = (
        valid.where(F.col("is_total")).select(*picked, "grain")
        .join(F.broadcast(total_rows), "grain")
        .where(in_year)
    )
    asked = valid.where(~F.col("is_total")).select(*picked, "grain", "market")
    market_rows = report.where(~F.col("is_total")).drop("is_total")
    market_hits = in_shares(asked, market_rows).where(in_year).drop("market", "share")
    hit = total_hits.unionByName(market_hits)
    with_all = hit.join(F.broadcast(totals), ["grain", "year", "period"], "left")
    flows = {
        c: F.when(F.col("all_flows"), F.col(f"all_{c}")).otherwise(F.col(c)) for c in FLOWS
    }
    beginning = F.when(F.col("req_year").isNull(), F.col("beginning_subs")).otherwise(
        F.col("beginning_in_year")
    )
    return with_all.select(
        "request_id", "year", "period",
        beginning.alias("beginning_subs"),
        *[flows[c].alias(c) for c in FLOWS],
        (flows["new_subscriptions"] - flows["total_disconnects"]).alias("net_gain"),
        STOCK,
    )

