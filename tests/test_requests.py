"""Request validation rules and batch answers against single-section runs."""

from __future__ import annotations

import datetime as dt
import os

from conftest import data_root
from subflow.operators import requests as req
from subflow.operators import rollforward as rf
from subflow.plans.requests import requested_sections
from subflow.schema import REQUESTS_SCHEMA
from subflow.sources.activity import activity_table

NOW = dt.datetime(2026, 1, 1)


def requests_frame(spark, rows):
    """Requests (id, grain, market, year_filter, flow_scope); made up for the test."""
    return spark.createDataFrame(
        [(i, NOW, "analyst", g, m, y, s) for i, g, m, y, s in rows], REQUESTS_SCHEMA
    )


def test_validation_rules_in_order(spark):
    rows = [
        (1, "month", None, None, None),
        (2, "Week", None, None, None),
        (3, " month", None, "2019", None),
        (4, None, None, None, None),
        (5, "week", "X", "2019.0", None),
        (6, "week", "X", "19", "bogus"),
        (7, "quarter", "X", "", "all_markets"),
        (8, "quarter", "X", "2020", "everything"),
        (8, "quarter", "X", "2020", "everything"),
        (9, "day", None, "abcd", "bogus"),
        (10, "week", None, "2019\n", None),
    ]
    got = {r.request_id: (r.valid, r.reason) for r in req.validate(requests_frame(spark, rows)).collect()}
    assert got == {
        1: (True, None), 2: (False, "grain"), 3: (False, "grain"), 4: (False, "grain"),
        5: (False, "year_filter"), 6: (False, "year_filter"), 7: (True, None),
        8: (False, "flow_scope"), 9: (False, "grain"), 10: (False, "year_filter"),
    }


def test_answers_equal_single_sections(spark):
    activity = activity_table(spark, str(data_root() / "sf0.001"))
    market = activity.where("market IS NOT NULL").groupBy("market").count().orderBy("count").first().market
    rows = [
        (1, "month", market, None, None),
        (2, "week", market, "2020", "market"),
        (3, "quarter", None, "", None),
        (4, "month", "No Such Market", None, None),
    ]
    answers = req.answer(req.validate(requests_frame(spark, rows)), req.answerable_report(activity))
    for rid, grain, m, year, _ in rows:
        got = sorted(tuple(r)[1:] for r in answers.where(f"request_id = {rid}").collect())
        want = sorted(tuple(r) for r in rf.section(activity, grain, m, year or None).collect())
        assert got == want, rid


def test_a_market_in_great_demand_is_answered_in_shares(spark, monkeypatch):
    monkeypatch.setattr(req, "SHARE_REQUESTS", 100)
    asked = spark.createDataFrame([(i, "week", "Elm" if i % 9 else "Oak") for i in range(900)], "request_id long, grain string, market string")
    rows = spark.createDataFrame([("week", m, 2019, p) for m in ("Elm", "Oak", "Ash") for p in range(3)], "grain string, market string, year int, period int")
    joined = req.in_shares(asked, rows).collect()
    assert sorted((r.request_id, r.market, r.period) for r in joined) == sorted((i, "Elm" if i % 9 else "Oak", p) for i in range(900) for p in range(3))
    assert len({r.share for r in joined if r.market == "Elm"}) == 8 and {r.share for r in joined if r.market == "Oak"} == {0}


def test_answers_are_filed_by_request_and_read_from_few_files(spark, scratch):
    source = activity_table(spark, str(data_root() / "sf0.001"))
    source.write.parquet(f"{scratch}/tables/activity.parquet")
    requests_frame(spark, [(i, "quarter", None, None, None) for i in range(40)]).write.parquet(f"{scratch}/tables/report_requests.parquet")
    answers = requested_sections(spark, f"{scratch}/tables", f"{scratch}/out")
    filed = spark.read.parquet(f"{scratch}/out/answers").select(*answers.columns)
    assert sorted(map(tuple, filed.collect())) == sorted(map(tuple, answers.collect()))
    assert sum(name.startswith("request_id=") for name in os.listdir(f"{scratch}/out/answers")) == 40
    assert len(answers.inputFiles()) < 40
