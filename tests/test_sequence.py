"""Neighbours and running sums within keys, with one key holding most rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from quarry.operators.sequence import running_sum, with_neighbors


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep the range partitions apart, as they would be at scale."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def _rows(seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        k = 1 if rng.random() < 0.8 else rng.randint(2, 40)
        rows.append((k, rng.randint(0, 500), i, rng.randint(-3, 5)))
    return rows


def test_neighbors_split_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t long, id long, v long")
    got = {r.id: (r.prev_id, r.next_id) for r in with_neighbors(df, ["k"], ["t", "id"], ["id"], split_rows=0).collect()}
    plain = {r.id: (r.prev_id, r.next_id) for r in with_neighbors(df, ["k"], ["t", "id"], ["id"]).collect()}
    assert plain == got
    by_key = defaultdict(list)
    for k, t, i, _ in rows:
        by_key[k].append((t, i))
    for k, items in by_key.items():
        items.sort()
        for n, (_, i) in enumerate(items):
            prev = items[n - 1][1] if n > 0 else None
            nxt = items[n + 1][1] if n + 1 < len(items) else None
            assert got[i] == (prev, nxt)


def test_hot_key_spans_several_partitions(spark):
    df = spark.createDataFrame(_rows(), "k long, t long, id long, v long")
    from pyspark.sql import functions as F

    spans = df.repartitionByRange("k", "t", "id").where("k = 1").select(F.spark_partition_id()).distinct().count()
    assert spans > 1


def test_running_sum_split_hot_key(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k long, t long, id long, v long")
    got = {r.id: r.run for r in running_sum(df, ["k"], ["t", "id"], "v", "run", split_rows=0).collect()}
    plain = {r.id: r.run for r in running_sum(df, ["k"], ["t", "id"], "v", "run").collect()}
    assert plain == got
    by_key = defaultdict(list)
    for k, t, i, v in rows:
        by_key[k].append((t, i, v))
    for items in by_key.values():
        total = 0
        for _, i, v in sorted(items):
            total += v
            assert got[i] == total


def test_running_sum_null_key_split(spark):
    rows = [(None, i, 1) for i in range(50)] + [(1, i, 2) for i in range(50)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = [(r.k, r.t, r.run) for r in running_sum(df, ["k"], ["t"], "v", "run", split_rows=0).collect()]
    want = sorted([(None, i, i + 1) for i in range(50)] + [(1, i, 2 * (i + 1)) for i in range(50)], key=str)
    assert sorted(got, key=str) == want
