"""Distributed positions equal plain sorted ranks, across many slices."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from subflow.operators.ordering import positions


def test_positions_match_sorted_ranks(spark):
    # Market names made up for the test, with leading spaces and mixed case.
    rng = random.Random(3)
    names = {f"{rng.choice(['', ' ', 'a', 'A', 'z', 'Z'])}m{i:04d}" for i in range(600)}
    rows = [(g, False, n) for g in ("week", "month", "quarter") for n in names]
    rows += [(g, True, None) for g in ("week", "month", "quarter")]
    df = spark.createDataFrame(rows, "grain string, is_total boolean, market string")
    out = positions(df, "grain", [F.desc("is_total"), F.asc("market")], first=0, slices=7)
    got = {(r.grain, r.market): r.position for r in out.collect()}
    ordered = sorted(names, key=lambda s: s.encode("utf-8"))
    for g in ("week", "month", "quarter"):
        assert got[(g, None)] == 0
        assert [got[(g, n)] for n in ordered] == list(range(1, len(ordered) + 1))
