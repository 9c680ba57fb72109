"""Properties of the report on dense generated activity.

Every market reports every day and its stock follows its own flows, so the
market sections add up to the total in every period, and for months and
quarters beginning stock plus net gain equals ending stock. (Weeks read their
stock on their first day, so the balance does not hold for them.)
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import activity_frame
from subflow.operators import rollforward as rf


@st.composite
def dense_activity(draw):
    """Made-up daily rows for a few markets over a few months."""
    markets = draw(st.lists(st.sampled_from(["Ash", "Birch", "cedar", " Ash"]), min_size=1,
                            max_size=3, unique=True))
    start = dt.date(2019, 1, 1) + dt.timedelta(days=draw(st.integers(0, 400)))
    days = draw(st.integers(40, 200))
    rows = []
    for m in markets:
        stock = draw(st.integers(0, 5000))
        for i in range(days):
            new = draw(st.integers(0, 30))
            lost = draw(st.integers(0, 30))
            stock += new - lost
            rows.append((start + dt.timedelta(days=i), m, new, new, 0, lost, 0, lost, stock))
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=dense_activity())
def test_sections_add_up_and_months_balance(spark, rows):
    report = rf.full_report(activity_frame(spark, rows)).collect()
    totals = {(r.grain, r.year, r.period): r for r in report if r.is_total}
    sums: dict = {}
    for r in report:
        if r.is_total:
            continue
        key = (r.grain, r.year, r.period)
        new, stock = sums.get(key, (0, 0))
        sums[key] = (new + r.new_subscriptions, stock + r.total_subscribers)
    assert set(sums) == set(totals)
    for key, (new, stock) in sums.items():
        assert (totals[key].new_subscriptions, totals[key].total_subscribers) == (new, stock)
    for r in report:
        if r.grain != "week" and r.beginning_subs is not None:
            assert r.beginning_subs + r.net_gain == r.total_subscribers
