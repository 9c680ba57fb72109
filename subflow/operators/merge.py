"""Restatements: merge activity updates, and diff reports before and after.

Updates restate the activity of a key (market, calendar day, feed). Per key
the update with the greatest loaded_at wins; a winning 'upsert' replaces every
activity row of the key with the update row, a winning 'delete' removes them.
Updates with a null market or day, or an unknown change, are quarantined.

The winner is picked with ``max_by`` in a grouped aggregation, which combines
partially before the shuffle, so a key restated many times costs one row per
map task. Among updates tied on loaded_at the one with the greatest remaining
values wins, which makes the merge deterministic and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import day_of
from subflow.functions.key_filter import where_key_is_surely_not_in, where_key_may_be_in
from subflow.operators import incremental as inc
from subflow.schema import ACTIVITY_COLUMNS, FLOWS, METRIC_COLUMNS, PERIOD_KEYS, REPORT_KEYS, SECTION_KEYS, STOCK

CHANGES = ("upsert", "delete")
KEY = ("market", "day", "feed")


def update_is_valid() -> Column:
    return (
        F.col("market").isNotNull()
        & F.col("activity_date").isNotNull()
        & F.col("change").isNotNull()
        & F.col("change").isin(*CHANGES)
    )


def quarantined_updates(updates: DataFrame) -> DataFrame:
    """Updates that cannot be applied, with the reason."""
    reason = (
        F.when(F.col("market").isNull(), F.lit("null market"))
        .when(F.col("activity_date").isNull(), F.lit("null activity_date"))
        .otherwise(F.lit("unknown change"))
    )
    return updates.where(~F.coalesce(update_is_valid(), F.lit(False))).select(
        "*", reason.alias("reason")
    )


def update_rank() -> Column:
    """What decides between updates of one key: the latest loaded_at, then the greatest values."""
    return F.struct("loaded_at", *[c for c in ACTIVITY_COLUMNS if c != "loaded_at"], "change")


def winning_updates(updates: DataFrame) -> DataFrame:
    """One winning update per key: the latest loaded_at, ties broken by values."""
    valid = updates.where(update_is_valid()).withColumn("day", day_of("activity_date"))
    row = F.struct(*[F.col(c) for c in ACTIVITY_COLUMNS], F.col("change"))
    won = valid.groupBy(*KEY).agg(F.max_by(row, update_rank()).alias("w"))
    return won.select("day", "w.*")


def merge_updates(activity: DataFrame, winners: DataFrame) -> DataFrame:
    """Activity with every updated key replaced by its winner (or removed).

    Rows whose key has no winning update, including rows with a null market
    or day, pass through unchanged, repeats included. Most rows of a large
    table do so straight from the scan; only those that an update may concern
    are shuffled. Both inputs are read twice, so pass written tables.
    """
    keys = winners.select(*KEY)
    dated = activity.withColumn("day", day_of("activity_date"))
    candidates = where_key_may_be_in(dated, keys, list(KEY))
    # Keys are unique. An anti-join would be moved below the filter and then shuffle all activity.
    marked = candidates.join(keys.withColumn("_updated", F.lit(True)), list(KEY), "left")
    kept = where_key_is_surely_not_in(dated, keys, list(KEY)).select(*ACTIVITY_COLUMNS).unionByName(
        marked.where(F.col("_updated").isNull()).select(*ACTIVITY_COLUMNS))
    upserts = winners.where(F.col("change") == "upsert").select(*ACTIVITY_COLUMNS)
    return kept.unionByName(upserts)


def replaced_rows(activity: DataFrame, winners: DataFrame) -> DataFrame:
    """Activity rows of every key that has a winning update.

    Rows that no update can concern are left out in the scan; only the others are joined.
    """
    keys = winners.select(*KEY)
    candidates = where_key_may_be_in(activity.withColumn("day", day_of("activity_date")), keys, list(KEY))
    # Keys are unique. A semi-join would be moved below the filter and then shuffle all activity.
    return candidates.join(keys, list(KEY)).select(*ACTIVITY_COLUMNS)


def restated_changes(activity: DataFrame, winners: DataFrame) -> DataFrame:
    """What the updates change: rows they replace with sign -1, rows they put in place with sign 1.

    ``winners`` is read twice, so pass a written table.
    """
    replaced = replaced_rows(activity, winners)
    upserts = winners.where(F.col("change") == "upsert")
    return replaced.select(*ACTIVITY_COLUMNS, F.lit(-1).alias("sign")).unionByName(upserts.select(*ACTIVITY_COLUMNS, F.lit(1).alias("sign")))


def report_diff(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """Report rows that signed changes add, remove or change, with old and new key figures.

    Both versions of the report come from the same statistics: those of activity, and those plus the
    changes. They stand side by side in one row per period, so no two reports are joined.
    """
    before = inc.section_stats(activity.withColumn("sign", F.lit(1))).withColumn("old", F.lit(True))
    both = before.unionByName(inc.section_stats(changes).withColumn("old", F.lit(False)))
    sums = [c for s in inc.STAT_COLUMNS for c in (F.sum(F.when(F.col("old"), F.col(s))).alias(f"before_{s}"), F.sum(s).alias(f"after_{s}"))]
    periods = both.groupBy(*REPORT_KEYS).agg(*sums)
    earlier = Window.partitionBy(*SECTION_KEYS).orderBy(*PERIOD_KEYS).rowsBetween(Window.unboundedPreceding, -1)
    versions = []
    for version in ("before", "after"):
        figures = {c: F.when(F.col(f"{version}_n_{k}") > 0, F.col(f"{version}_s_{k}")) for c, k in [(c, c) for c in FLOWS] + [(STOCK, "stock")]}
        reported = F.col(f"{version}_closing_rows") > 0
        previous = F.last(F.when(reported, F.struct(figures[STOCK].alias(STOCK))), ignorenulls=True).over(earlier)[STOCK]
        figures |= {"beginning_subs": previous, "net_gain": figures["new_subscriptions"] - figures["total_disconnects"]}
        versions.append(F.when(reported, F.struct(*[figures[m].alias(m) for m in METRIC_COLUMNS])).alias(version))
    paired = periods.select(*REPORT_KEYS, *versions).where(~F.col("before").eqNullSafe(F.col("after")))
    status = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return paired.select(
        *REPORT_KEYS, status.alias("status"),
        *[F.col(f"{v}.{m}").alias(f"{v}_{m}") for m in ("net_gain", STOCK) for v in ("before", "after")])
