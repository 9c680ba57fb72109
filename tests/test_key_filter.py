"""The filter that keeps rows without a partner out of a join."""

from __future__ import annotations

from subflow.functions.key_filter import where_key_is_surely_not_in, where_key_may_be_in


def test_each_row_is_on_one_side_and_few_rows_reach_the_join(spark):
    rows = spark.sql("SELECT id, if(id % 10 = 0, null, concat('m', id)) AS market FROM range(3000)")
    keys = spark.sql("SELECT concat('m', id) AS market FROM range(1, 60)")
    met = [r.id for r in where_key_may_be_in(rows, keys, ["market"]).collect()]
    passed = [r.id for r in where_key_is_surely_not_in(rows, keys, ["market"]).collect()]
    assert sorted(met + passed) == list(range(3000))
    assert {i for i in range(1, 60) if i % 10} <= set(met)
    assert len(met) < 100
