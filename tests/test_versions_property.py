"""Random sequences of appends, deletes and updates on a versioned table against a list model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.context import scratch_dir
from quarry.operators.changes import merge
from quarry.sources.versioned import VersionedTable

SCHEMA = "id long, v long"

ops = st.lists(
    st.one_of(
        st.tuples(st.just("append"), st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 9))), max_size=4)),
        st.tuples(st.just("delete"), st.integers(0, 9)),
        st.tuples(st.just("update"), st.integers(0, 9)),
    ),
    min_size=1,
    max_size=4,
)


@settings(max_examples=4, deadline=None)
@given(ops)
def test_every_version_matches_model(spark, steps):
    table = VersionedTable.create(spark, scratch_dir(spark, "prop"), spark.createDataFrame([], SCHEMA).schema)
    model = [[]]
    for op, arg in steps:
        rows = list(model[-1])
        if op == "append":
            table.append(spark.createDataFrame(arg, SCHEMA))
            rows += arg
        elif op == "delete":
            table.delete(F.col("v") < arg)
            rows = [r for r in rows if not (r[1] is not None and r[1] < arg)]
        else:
            table.update(F.col("v") > arg, {"v": F.col("v") - F.lit(1), "id": F.col("id") + F.lit(10)})
            rows = [(i + 10, v - 1) if v is not None and v > arg else (i, v) for i, v in rows]
        model.append(rows)
    for version, rows in enumerate(model):
        got = sorted((tuple(r) for r in table.read(version).collect()), key=str)
        assert got == sorted(rows, key=str), version


def test_small_source_merge_never_shuffles_target(spark):
    target = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    source = spark.createDataFrame([(1, 100), (5000, 1)], "id long, v long")
    merged = merge(target, source, "id", update={"v": F.col("s.v")})
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan
    assert "Exchange hashpartitioning" not in plan
    assert sorted(tuple(r) for r in merged.where("id IN (1, 2, 5000)").collect()) == [(1, 100), (2, 2), (5000, 1)]
