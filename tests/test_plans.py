"""Physical plans: filters reach the scan, columns are pruned, aggregation is partial."""

from __future__ import annotations

import os

from quarry.plans import staff, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_pushed_to_parquet(spark, data_root):
    plan = _plan(staff.filter_rows(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(department), IsNotNull(age), EqualTo(department,Operations), Not(EqualTo(age,40))]" in plan


def test_columns_pruned(spark, data_root):
    plan = _plan(words.group_avg(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<book_id:bigint,value:string>" in plan


def test_word_ranking_partial_aggregate_and_top_k(spark, data_root):
    df = words.word_frequency(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2 and "TakeOrderedAndProject" in plan
