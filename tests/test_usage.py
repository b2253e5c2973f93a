"""Cluster load, executor estimates and table usage, against plain versions on small invented logs."""

from __future__ import annotations

import random
from collections import defaultdict

from quarry.plans import usage

TASKS = "app_id string, stage_id int, stage_attempt_id int, task_id long, launch_ms long, finish_ms long"


def _tasks(rng, n, span):
    rows = []
    for task in range(n):
        launch = rng.randrange(span)
        rows.append((f"a{rng.randrange(3)}", rng.randrange(4), rng.randrange(2), task, launch, launch + rng.choice([0, 1, 7, 7, 900, span // 3])))
    return rows


def test_hourly_usage_counts_every_part_of_a_task(spark):
    hour = usage.HOUR_MS
    rows = [(app, *rest, a * hour // 50, b * hour // 50) for app, *rest, a, b in _tasks(random.Random(3), 200, 300)]
    rows += [("late", 0, 0, 1, 2 * hour, 3 * hour), ("none", 0, 0, 1, None, 5), ("none", 0, 0, 2, 9, 5), ("long", 0, 0, 1, 0, 30 * hour + 1)]
    got = {r.hour_start_ms: tuple(r)[1:] for r in usage.hourly_usage(spark.createDataFrame(rows, TASKS)).collect()}
    want = {}
    for start in range(0, 40 * hour, hour):
        parts = [(app, max(a, start), min(b, start + hour)) for app, *_, a, b in rows if a is not None and max(a, start) < min(b, start + hour)]
        if parts:
            peak = max(sum(a <= at < b for _, a, b in parts) for _, at, _ in parts)
            want[start] = (sum(b - a for _, a, b in parts), len({app for app, _, _ in parts}), peak)
    assert got == want and len(want) == 31


def test_replayed_attempts_match_a_plain_replay(spark):
    rows = _tasks(random.Random(4), 400, 1000) + [("odd", None, None, 1, None, 4), ("odd", None, None, 2, 9, 4), ("odd", 0, 0, 3, 4, 9)]
    # small batches, so that attempts go on over several of them
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted(map(tuple, usage.replayed_attempts(spark.createDataFrame(rows, TASKS).repartition(5), 4).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    attempts = defaultdict(list)
    for app, stage, attempt, task, a, b in rows:
        attempts[app, stage, attempt].append((a or 0, task, max(b - a, 0) if a is not None else 0))
    want = []
    for (app, *_), tasks in attempts.items():
        for executors in range(1, 5):
            until = [0] * executors
            for _, _, ms in sorted(tasks):
                until[until.index(min(until))] += ms
            want.append((app, executors, max(until)))
    assert got == sorted(want)


def test_tables_are_read_or_written_by_the_word_before(spark):
    # SQL texts made up for the test
    texts = {
        "INSERT INTO Raw.A SELECT * FROM raw.a JOIN cur.b_1": {"a": "rw", "b_1": "r"},
        "create table if not exists com.c as select 1 -- raw.d.": {"c": "w", "d": "r"},
        "delete  from\n raw.e where x in (select y from raw.f)": {"e": "w", "f": "r"},
        "update raw.table raw.g": {"table": "w", "g": "w"},
        "select x.raw.h, myraw.i, raw., sometable raw.j, 'cur.k', \x01raw.l": {"j": "r", "k": "r", "l": "r"},
        "drop table cur.m, cur.n": {"m": "w", "n": "r"},
        "": {},
        None: {},
    }
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in table.select("text", usage.named_tables("text").alias("named")).collect():
        want = {("\x01" if kind == "w" else "") + name for name, kinds in texts[row.text].items() for kind in kinds}
        assert {("\x01" if n[0] == "\x01" else "") + n.split(".")[1] for n in row.named or []} == want


def test_table_usage_counts_statements(spark):
    rows = [("x", "select raw.a, raw.a", 5), ("x", "insert into raw.a table raw.b", 9), ("y", "from RAW.A", None), ("y", None, 50)]
    got = {tuple(r) for r in usage.table_usage(spark.createDataFrame(rows, "app_id string, description string, time long")).collect()}
    assert got == {("raw.a", 2, 1, 2, 9), ("raw.b", 0, 1, 1, 9)}
