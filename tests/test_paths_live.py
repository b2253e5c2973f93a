"""Reading real folders: a file listing and a Spark event log written by a real application."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from quarry.context import scratch_dir
from quarry.plans.eventlog import read_event_logs, stage_summary_from_logs
from quarry.plans.listing import directory_inventory, list_files, walk_files


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_listing_of_a_real_folder(spark):
    root = _local(scratch_dir(spark, "listing"))
    sizes = {"a/x.bin": 10, "a/y.bin": 0, "a/b/z.bin": 2048, "c.bin": 1}
    for rel, n in sizes.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(b"\0" * n)
    got = {r.directory.split(root, 1)[1] or "/": (r.files, r.bytes) for r in directory_inventory(list_files(spark, root)).collect()}
    want = {}
    for rel, n in sizes.items():
        if n == 0:
            continue  # the binary file source lists no empty files
        d = "/" + os.path.dirname(rel) if os.path.dirname(rel) else ""
        f, b = want.get(d or "/", (0, 0))
        want[d or "/"] = (f + 1, b + n)
    assert got == want


def test_walk_lists_every_file(spark):
    root = _local(scratch_dir(spark, "walk tree é"))
    sizes = {"_a/.b/c d.txt": 3, "_a/.b/é+%20.txt": 0, ".hidden": 5, "x/y/z/deep": 1, "_SUCCESS": 0, "q": 2}
    sizes |= {f"wide/{i}": i for i in range(120)}
    for rel, n in sizes.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(b"\0" * n)
        os.utime(os.path.join(root, rel), ns=(0, 1_700_000_000_123_456_000 + n * 10**9))
    os.makedirs(f"{root}/empty/folder")
    os.symlink(f"{root}/nowhere", f"{root}/broken link")
    for spelled in (root, f"file:{root}", f"file://{root}/"):
        rows = walk_files(spark, spelled).select("*", F.unix_micros("modification_time").alias("us")).collect()
        assert {r.path: r.length for r in rows} == sizes and len(rows) == len(sizes)
        assert all(r.us == 1_700_000_000_123_456 + r.length * 10**6 for r in rows)
    assert walk_files(spark, f"{root}/empty").count() == 0
    with pytest.raises(FileNotFoundError):
        walk_files(spark, f"{root}/nowhere")


def test_stage_summary_of_a_real_event_log(spark):
    log_dir = _local(scratch_dir(spark, "eventlogs"))
    os.makedirs(log_dir, exist_ok=True)
    app = textwrap.dedent(f"""
        from pyspark.sql import SparkSession
        s = (SparkSession.builder.master("local[2]").appName("tiny")
             .config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", "file://{log_dir}").config("spark.eventLog.compress", "false")
             .config("spark.sql.shuffle.partitions", "3").getOrCreate())
        s.range(0, 1000, numPartitions=4).selectExpr("id % 7 AS k").groupBy("k").count().collect()
        s.stop()
    """)
    subprocess.run([sys.executable, "-c", app], check=True, timeout=300, capture_output=True)
    lines = read_event_logs(spark, log_dir)
    assert lines.where(F.col("line").contains("SparkListenerApplicationStart")).count() == 1
    summary = {(r.stage_id, r.stage_attempt_id): (r.tasks, r.executor_run_time_ms) for r in stage_summary_from_logs(spark, log_dir).collect()}
    import json

    want = {}
    for dirpath, _, names in os.walk(log_dir):
        for name in names:
            if name.startswith((".", "_")):
                continue  # checksum files; Spark's readers skip hidden names too
            with open(os.path.join(dirpath, name), encoding="utf-8") as f:
                for line in f:
                    ev = json.loads(line)
                    if ev.get("Event") == "SparkListenerTaskEnd":
                        key = (ev["Stage ID"], ev["Stage Attempt ID"])
                        n, run = want.get(key, (0, 0))
                        want[key] = (n + 1, run + ev.get("Task Metrics", {}).get("Executor Run Time", 0))
    assert summary == want and sum(n for n, _ in want.values()) >= 4
