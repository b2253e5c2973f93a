"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os

from quarry.__main__ import main
from quarry.context import scratch_dir
from quarry.plans.words import group_count


def test_runner_writes_result(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = scratch_dir(spark, "cli")
    main(["plans.words:group_count", data_dir, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in group_count(spark, data_dir).collect())
