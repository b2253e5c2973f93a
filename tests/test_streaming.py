"""Streaming jobs: a restart with the same checkpoint counts every row exactly once."""

from __future__ import annotations

import re
from collections import Counter

from quarry.context import scratch_dir
from quarry.sources.versioned import VersionedTable
from quarry.streaming import changes as SC
from quarry.streaming import words as SW
from quarry.streaming.snapshots import run_to_end, table_stream


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_word_counts_survive_restart(spark):
    work = scratch_dir(spark, "stream_words")
    src = f"{work}/in"
    parts = [["a b a", "c"], ["b b", None], ["A c", "d,e"]]
    schema = "value string"
    for i, lines in enumerate(parts[:2]):
        spark.createDataFrame([(l,) for l in lines], schema).coalesce(1).write.parquet(f"{src}/p{i}")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    run_to_end(SW.start_word_counts(stream(), f"{work}/out", f"{work}/cp"))
    # New input arrives; the query restarts from its checkpoint.
    spark.createDataFrame([(l,) for l in parts[2]], schema).coalesce(1).write.parquet(f"{src}/p2")
    run_to_end(SW.start_word_counts(stream(), f"{work}/out", f"{work}/cp"))
    got = {r.word: r["count"] for r in SW.word_counts(spark, f"{work}/out").collect()}
    want = Counter()
    for lines in parts:
        for line in lines:
            for piece in (line or "").split(" ") if line is not None else []:
                word = re.match(r"[a-z]*", piece.lower()).group(0)
                if word:
                    want[word] += 1
    assert got == dict(want)
    assert got == {"a": 3, "b": 3, "c": 2, "d": 1}


def test_change_stream_applies_each_batch_once(spark):
    work = scratch_dir(spark, "stream_changes")
    staff = spark.createDataFrame([(1, "x", "D1", 30), (2, "y", "D2", 40)], "staff_id long, name string, department string, age int")
    schema = "change_id long, batch_id long, staff_id long, name string, department string, age int, gone boolean, changed_at timestamp_ntz"
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    changes = [
        (1, 1, 1, "x1", "D9", 31, False, t0),
        (2, 1, 3, "z", "D3", 20, False, t0),
        (3, 2, 2, "y", "D2", 40, True, t0 + dt.timedelta(days=1)),
        (4, 2, None, "nobody", None, None, False, t0 + dt.timedelta(days=1)),
        (5, 3, 1, "x2", "D8", 32, False, t0 + dt.timedelta(days=2)),
        (6, 3, 1, "x3", "D7", 33, False, t0 + dt.timedelta(days=2)),
    ]
    src = f"{work}/in"
    for b in (1, 2, 3):
        spark.createDataFrame([c for c in changes if c[1] == b], schema).coalesce(1).write.parquet(f"{src}/b{b}")
    table = VersionedTable.create(spark, f"{work}/table", staff.schema, staff)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    run_to_end(SC.start_change_apply(stream(), table, f"{work}/cp", f"{work}/q"))
    # A second start over the same checkpoint finds nothing new and applies nothing twice.
    run_to_end(SC.start_change_apply(stream(), table, f"{work}/cp", f"{work}/q"))
    final = {r.staff_id: (r.name, r.age) for r in table.refresh().read().collect()}
    assert final == {1: ("x3", 33), 3: ("z", 20)}
    assert table.tags() == ["1", "2", "3"]
    # Replaying a batch that is already committed changes nothing.
    SC.apply_micro_batch(table, f"{work}/w")(spark.read.schema(schema).parquet(f"{src}/b2"), 99)
    assert table.refresh().latest_version() == 3


def test_stage_summary_stream_survives_restart(spark):
    import json

    from quarry.plans.eventlog import stage_summary
    from quarry.functions import eventlog as EL
    from quarry.streaming import stages as SS

    work = scratch_dir(spark, "stream_stages")
    src = f"{work}/in"
    path = "hdfs://nn/spark-logs/eventlog_v2_app_9/events_1_app_9"

    def task(i, stage, run):
        return json.dumps({"Event": EL.TASK_END, "Stage ID": stage, "Stage Attempt ID": 0,
                           "Task Info": {"Task ID": i, "Failed": False}, "Task Metrics": {"Executor Run Time": run}})

    # Event lines made up for the check, with a blank and a cut-short line.
    first = [task(1, 0, 5), "", task(2, 1, 7)]
    second = [task(3, 0, 11), '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Sta']
    schema = "log_path string, line_no long, line string"
    spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(first)], schema).coalesce(1).write.parquet(f"{src}/a")
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    run_to_end(SS.start_stage_summary(stream(), f"{work}/out", f"{work}/cp"))
    spark.createDataFrame([(path, 10 + i, l) for i, l in enumerate(second)], schema).coalesce(1).write.parquet(f"{src}/b")
    run_to_end(SS.start_stage_summary(stream(), f"{work}/out", f"{work}/cp"))
    got = {(r.stage_id, r.tasks, r.executor_run_time_ms) for r in SS.current_summary(spark, f"{work}/out").collect()}
    lines = spark.createDataFrame([(path, i, l) for i, l in enumerate(first + second)], schema)
    want = {(r.stage_id, r.tasks, r.executor_run_time_ms) for r in stage_summary(EL.task_ends(EL.events(lines))).collect()}
    assert got == want == {(0, 2, 16), (1, 1, 7)}


def test_stage_summary_takes_small_files_together(spark, tmp_path):
    import json

    from quarry.functions import eventlog as EL
    from quarry.streaming import stages as SS

    # Event lines made up for the test: six tasks of one stage, in six files.
    path = "hdfs://nn/spark-logs/eventlog_v2_app_9/events_1_app_9"
    task = {"Event": EL.TASK_END, "Stage ID": 3, "Stage Attempt ID": 0, "Task Metrics": {"Executor Run Time": 5}}
    lines = [(path, i, json.dumps(task | {"Task Info": {"Task ID": i, "Failed": False}})) for i in range(6)]
    for line in lines:
        spark.createDataFrame([line], "log_path string, line_no long, line string").write.mode("append").parquet(
            f"{tmp_path}/eventlog_lines.parquet"
        )
    out = f"{tmp_path}/out"
    run_to_end(SS.start_stage_summary(SS.eventlog_lines_stream(spark, str(tmp_path)), out, f"{tmp_path}/cp"))
    assert [(r.stage_id, r.tasks, r.executor_run_time_ms) for r in SS.current_summary(spark, out).collect()] == [(3, 6, 30)]
    assert spark.read.parquet(out).select("batch").distinct().count() == 1


def test_word_counts_take_files_by_size(spark, tmp_path):
    for line in ["a b", "a", None, "A c", "b", "a"]:
        spark.createDataFrame([(line,)], "value string").write.mode("append").parquet(f"{tmp_path}/book_lines.parquet")
    want = {"a": 4, "b": 2, "c": 1}

    def counted(lines, name):
        out = f"{tmp_path}/{name}"
        run_to_end(SW.start_word_counts(lines, out, f"{out}_checkpoint"))
        assert {r.word: r["count"] for r in SW.word_counts(spark, out).collect()} == want
        return spark.read.parquet(out).select("batch").distinct().count()

    assert counted(SW.book_lines_stream(spark, str(tmp_path)), "together") == 1
    # A limit below the size of any file still lets one file through at a time.
    assert counted(table_stream(spark, str(tmp_path), "book_lines", bytes_per_trigger=1), "alone") == 5
