"""What was known when: reports as they stood at past month ends, and books that stay closed.

Every row has a time from which it is known, and a row of an updated key also a time from which it no
longer counts. Both become signed changes (see :mod:`subflow.operators.incremental`) that carry the
month in which they take effect. The state at any month end is the sum of all changes up to it, so the
whole history comes from one aggregation and a running sum over the few months in which a period changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import day_of
from subflow.functions.key_filter import where_key_may_be_in
from subflow.operators import incremental as inc
from subflow.operators.merge import KEY, update_is_valid, update_rank
from subflow.schema import ACTIVITY_COLUMNS, FLOWS, PERIOD_KEYS, STOCK

REVISED = ("new_subscriptions", "total_disconnects", STOCK)
#: Days after the end of a month on which its books close.
CLOSING_DAYS = 3


def month_end_after(loaded: Column) -> Column:
    """First midnight at the start of a month that lies after a load time, as a date."""
    return F.add_months(F.trunc(loaded.cast("date"), "month"), 1)


def month_still_open(loaded: Column) -> Column:
    """First day of the earliest month whose books close after a load time."""
    return F.trunc(F.date_sub(loaded.cast("date"), CLOSING_DAYS), "month")


def update_history(updates: DataFrame, known: Callable[[Column], Column]) -> DataFrame:
    """The update that counts for each key from each month on, with ``next``, the month from which another one does.

    Of several updates of a key within a month the one that a merge at its end would pick counts.
    """
    valid = updates.where(update_is_valid()).withColumns({"day": day_of("activity_date"), "known": known(F.col("loaded_at"))})
    row = F.struct(*ACTIVITY_COLUMNS, "change")
    won = valid.groupBy(*KEY, "known").agg(F.max_by(row, update_rank()).alias("w"))
    following = F.lead("known").over(Window.partitionBy(*KEY).orderBy("known"))
    return won.select("day", "known", following.alias("next"), F.row_number().over(Window.partitionBy(*KEY).orderBy("known")).alias("place"), "w.*")


def dated_changes(activity: DataFrame, history: DataFrame, known: Callable[[Column], Column]) -> DataFrame:
    """Signed rows with ``known``, the month in which each takes effect.

    ``history`` is read three times, so pass a written table. Rows that no update concerns are not joined.
    """
    added = activity.select(*ACTIVITY_COLUMNS, known(F.col("loaded_at")).alias("known"), F.lit(1).alias("sign"))
    first = history.where("place = 1").select(*KEY, F.col("known").alias("replaced"))
    candidates = where_key_may_be_in(activity.withColumn("day", day_of("activity_date")), first, list(KEY))
    replaced = candidates.join(first, list(KEY)).select(
        *ACTIVITY_COLUMNS, F.greatest(known(F.col("loaded_at")), "replaced").alias("known"), F.lit(-1).alias("sign"))
    upserts = history.where("change = 'upsert'").select(
        *ACTIVITY_COLUMNS, F.inline(F.array(F.struct("known", F.lit(1).alias("sign")), F.struct(F.col("next").alias("known"), F.lit(-1).alias("sign")))))
    return added.unionByName(replaced).unionByName(upserts.where("known is not null"))


def monthly_revisions(changes: DataFrame) -> DataFrame:
    """Every month end at which the monthly report known so far gained, lost or changed a row.

    ``changes`` are :func:`dated_changes` by :func:`month_end_after`. A row tells the status ('added',
    'removed' or 'changed') against the month end before and the figures from then on.
    """
    stats = inc.section_stats(changes, ["month"], by=["known"])
    so_far = Window.partitionBy("is_total", "market", *PERIOD_KEYS).orderBy("known")
    state = stats.select("known", "is_total", "market", *PERIOD_KEYS, *[F.sum(c).over(so_far).alias(c) for c in inc.STAT_COLUMNS])
    figures = F.when(F.col("closing_rows") > 0, F.struct(*[inc.figure(c).alias(c) for c in REVISED]))
    versions = state.withColumn("now", figures).withColumn("before", F.lag("now").over(so_far))
    status = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return versions.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        F.col("known").alias("cutoff"), "is_total", "market", *PERIOD_KEYS, status.alias("status"), "now.*")


def closed_ledger(changes: DataFrame) -> DataFrame:
    """Per section, month and flow: what the month booked itself, and what it adjusts of earlier months.

    ``changes`` are :func:`dated_changes` by :func:`month_still_open`. A change that becomes known while
    its own month is open is booked there; a later one is an adjustment of the month then open. Months
    that are closed never change, and all entries together add up to the merged activity.
    """
    own = F.trunc(day_of("activity_date"), "month")
    dated = changes.where("activity_date is not null").withColumns({"own": own, "entry": F.greatest("known", own)})
    amounts = [F.sum(F.when(test, F.coalesce(F.col(c), F.lit(0)) * F.col("sign")).otherwise(0)).alias(f"{kind}_{c}")
               for c in FLOWS for kind, test in (("booked", F.col("own") == F.col("entry")), ("adjustment", F.col("own") < F.col("entry")))]
    per_market = dated.groupBy("market", "entry").agg(*amounts)
    names = [f"{kind}_{c}" for c in FLOWS for kind in ("booked", "adjustment")]
    sections = per_market.groupingSets([["market", "entry"], ["entry"]], "market", "entry").agg(
        *[F.sum(c).alias(c) for c in names], (F.grouping("market") == 1).alias("is_total"))
    entries = F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"booked_{c}").alias("booked"), F.col(f"adjustment_{c}").alias("adjustment")) for c in FLOWS]))
    rows = sections.where("is_total or market is not null").select("is_total", "market", F.year("entry").alias("year"), F.month("entry").alias("month"), entries)
    return rows.where("booked <> 0 or adjustment <> 0")
