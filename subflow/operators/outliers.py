"""Days on which a feed's connects or disconnects are far off their usual level.

Usual level and spread are medians over the calendar days before, so that one wrong day hardly moves them.
Rows are added up per day first; what one task then takes at a time is one feed's days in one market, a few
hundred per year whatever the number of rows. Window functions would sort every window anew for every row
and flow; arrays of all windows of a series are sorted at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.functions.calendar import day_of
from subflow.functions.shipping import ship_by_value
from subflow.schema import FLOWS

ship_by_value(__name__)

SERIES = ("market", "feed")


def middle(windows: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Median of each row, of which ``n`` values, one at least, are not missing."""
    ordered, at = np.sort(windows, axis=1), np.arange(len(windows))  # missing values sort last
    return (ordered[at, (n - 1) // 2] + ordered[at, n // 2]) / 2


def _series_outliers(daily: pa.Table, days: int, at_least: int, times: float) -> pa.Table:
    """Outliers of one series from its daily sums."""
    daily = daily.sort_by("day")
    place = daily["day"].cast(pa.int32()).to_numpy()
    place = place - place[0]
    found = []
    for flow in FLOWS:
        values = daily[flow].to_numpy().astype("float64")  # nulls become nan
        line = np.full(days + place[-1], np.nan)
        line[days + place[:-1]] = values[:-1]
        filled = np.concatenate([[0], np.cumsum(~np.isnan(line))])
        n = filled[place + days] - filled[place]
        at = np.flatnonzero((n >= max(at_least, 1)) & ~np.isnan(values))
        windows = np.lib.stride_tricks.sliding_window_view(line, days)[place[at]]
        usual = middle(windows, n[at])
        # The spread counts as 1 at least: most days are too near to the usual level to need theirs.
        off = np.flatnonzero(np.abs(values[at] - usual) > times)
        at, usual = at[off], usual[off]
        spread = middle(np.abs(windows[off] - usual[:, None]), n[at])
        far = np.abs(values[at] - usual) > times * np.maximum(spread, 1)
        at = at[far]
        columns = {c: daily[c].take(pa.array(at)) for c in (*SERIES, "day")}
        found.append(pa.table(columns | {"metric": pa.array([flow] * len(at), pa.string()), "value": pa.array(values[at].astype("int64")),
                                         "usual": pa.array(usual[far]), "spread": pa.array(spread[far])}))
    return pa.concat_tables(found)


def flow_outliers(activity: DataFrame, days: int = 56, at_least: int = 28, times: float = 6.0) -> DataFrame:
    """One row per series, day and flow that lies more than ``times`` the usual spread off the usual level.

    The level is the median over the ``days`` calendar days before, of which at least ``at_least`` must
    have a value; the spread is the median distance from it, and counts as 1 when smaller.
    """
    rows = activity.where("market is not null and activity_date is not null")
    daily = rows.groupBy(*SERIES, day_of("activity_date").alias("day")).agg(*[F.sum(c).alias(c) for c in FLOWS])
    return daily.groupBy(*SERIES).applyInArrow(
        lambda series: _series_outliers(series, days, at_least, times),
        "market string, feed string, day date, metric string, value long, usual double, spread double")
