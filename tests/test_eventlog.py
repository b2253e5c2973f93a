"""Event-log parsing and the per-application reports on lines built here."""

from __future__ import annotations

import json
import random

from quarry.context import scratch_dir
from quarry.functions import eventlog as EL
from quarry.operators.graph import longest_paths
from quarry.plans.eventlog import peak_concurrency
from quarry.plans import eventlog as P

PATH = "hdfs://nn/spark-logs/eventlog_v2_app_1/events_1_app_1"


def _task(tid, stage, launch, finish, failed=False, run=None):
    ev = {"Event": EL.TASK_END, "Stage ID": stage, "Stage Attempt ID": 0,
          "Task Info": {"Task ID": tid, "Executor ID": "1", "Host": "h", "Launch Time": launch,
                        "Finish Time": finish, "Failed": failed}}
    if run is not None:
        ev["Task Metrics"] = {"Executor Run Time": run, "Memory Bytes Spilled": 1, "Disk Bytes Spilled": 2}
    return json.dumps(ev)


def _lines(spark, lines):
    return spark.createDataFrame([(PATH, i + 1, l) for i, l in enumerate(lines)], "log_path string, line_no long, line string")


def test_quarantine_reasons(spark):
    # Lines made up for the check, including a cut-short one.
    lines = ["", "   ", '{"Event":"SparkListenerJobEnd","Job ID":1,"Compl', '[1,2]', '{"x":1}', '{"Event":5}',
             _task(1, 0, 1, 2, run=5)]
    got = {r.line_no: r.status for r in EL.parse_lines(_lines(spark, lines)).collect()}
    assert got == {1: "blank", 2: "blank", 3: "malformed", 4: "malformed", 5: "no_event", 6: "no_event", 7: "event"}


def test_stage_summary_metrics_absent_adds_nothing(spark):
    lines = [_task(1, 0, 1, 2, run=5), _task(2, 0, 1, 2, failed=True), _task(3, 1, 1, 2, run=7)]
    tasks = EL.task_ends(EL.events(_lines(spark, lines)))
    got = {(r.stage_id): (r.tasks, r.failed_tasks, r.executor_run_time_ms, r.memory_bytes_spilled)
           for r in P.stage_summary(tasks).collect()}
    assert got == {0: (2, 1, 5, 1), 1: (1, 0, 7, 1)}


def test_max_concurrency_brute_force(spark):
    rng = random.Random(3)
    spans = []
    for tid in range(60):
        a = rng.randint(0, 50)
        spans.append((a, a + rng.randint(0, 10)))
    lines = [_task(i, 0, a, b) for i, (a, b) in enumerate(spans)]
    df = _lines(spark, lines)
    data_dir = scratch_dir(spark, "eventlog_check")
    df.write.parquet(f"{data_dir}/eventlog_lines.parquet")
    row = P.eventlog_max_concurrency(spark, data_dir).first()
    best, first = 0, None
    for t in range(0, 70):
        n = sum(1 for a, b in spans if a <= t < b)
        if n > best:
            best, first = n, t
    assert (row.max_running, row.first_peak_ms) == (best, first)


def test_longest_path_brute_force(spark):
    # A small DAG made up for the check: node -> (weight, parents).
    dag = {0: (5, []), 1: (3, [0]), 2: (4, [0]), 3: (1, [1, 2]), 4: (9, []), 5: (0, [3, 4, 99])}
    rows = [("a", 1, n, w, ps) for n, (w, ps) in dag.items()]
    df = spark.createDataFrame(rows, "app_id string, job_id int, node int, weight long, parents array<int>")
    got = longest_paths(df, ["app_id", "job_id"]).first()

    def paths(n):
        w, ps = dag[n]
        ps = [p for p in ps if p in dag]
        if not ps:
            return [(w, 1)]
        return [(w + l, c + 1) for p in ps for l, c in paths(p)]

    allp = [p for n in dag for p in paths(n)]
    best = max(l for l, _ in allp)
    fewest = min(c for l, c in allp if l == best)
    assert (got.length, got.nodes) == (best, fewest)


def test_longest_path_random_dags(spark):
    rng = random.Random(9)
    dags = {}
    for job in range(6):
        n = rng.randint(1, 7)
        # Random DAGs made up for the check: parents always have smaller ids.
        dags[job] = {i: (rng.choice([0, 1, 5, 5, 10]), rng.sample(range(i), rng.randint(0, min(i, 2))) if i else [])
                     for i in range(n)}
    rows = [("a", j, n, w, ps) for j, d in dags.items() for n, (w, ps) in d.items()]
    df = spark.createDataFrame(rows, "app_id string, job_id int, node int, weight long, parents array<int>")
    got = {r.job_id: (r.length, r.nodes) for r in longest_paths(df, ["app_id", "job_id"]).collect()}

    for j, dag in dags.items():
        def paths(n):
            w, ps = dag[n]
            if not ps:
                return [(w, 1)]
            return [(w + l, c + 1) for p in ps for l, c in paths(p)]

        allp = [p for n in dag for p in paths(n)]
        best = max(l for l, _ in allp)
        assert got[j] == (best, min(c for l, c in allp if l == best)), j


def test_jobs_without_stages_and_tasks_without_times_count(spark):
    dag = spark.createDataFrame(
        [("a", 1, None, 0, []), ("a", 2, 5, 7, [4]), ("a", 3, 1, 1, [2]), ("a", 3, 2, 1, [1]), ("a", 3, 3, 4, [])],
        "app_id string, job_id int, node int, weight long, parents array<int>",
    )
    # job 3 has a cycle of two stages, and one stage beside it
    assert {r.job_id: (r.length, r.nodes) for r in longest_paths(dag, ["app_id", "job_id"]).collect()} == {1: (0, 0), 2: (7, 1), 3: (4, 1)}
    tasks = spark.createDataFrame([("a", 5, None), ("b", 3, 9), ("b", 4, 5), ("b", None, 1), ("c", 2, 2)], "app_id string, launch_ms long, finish_ms long")
    assert {r.app_id: (r.max_running, r.first_peak_ms) for r in peak_concurrency(tasks).collect()} == {"a": (0, None), "b": (2, 4), "c": (0, 2)}
