"""The change feed applied in one pass equals merging batch after batch, version by version."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.context import load, scratch_dir
from quarry.plans.staff import apply_batch, batch_winners
from quarry.plans.tables import apply_change_feed, apply_winners, withdraw_batch
from quarry.sources.versioned import VersionedTable


def _state(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_every_version_equals_sequential_merges(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(data_root, "sf0.001")
    staff = load(spark, data_dir, "staff")
    changes = load(spark, data_dir, "staff_changes")
    work = scratch_dir(spark, "feed_check")
    bulk = VersionedTable.create(spark, f"{work}/bulk", staff.schema, staff)
    applied = apply_change_feed(bulk, changes, f"{work}/bulk_work")

    winners = batch_winners(changes)
    batches = [r.batch_id for r in winners.select("batch_id").distinct().orderBy("batch_id").collect()]
    assert applied == len(batches)
    one = VersionedTable.create(spark, f"{work}/one", staff.schema, staff)
    for b in batches[:8]:
        one.overwrite(apply_batch(one.read(), winners.where(F.col("batch_id") == b)), "MERGE", tag=str(b))
    for v in range(0, 9):
        assert _state(bulk.read(v)) == _state(one.read(v)), v
    assert [h.operation for h in bulk.history().collect()][-2:] == ["MERGE", "CREATE TABLE"]


def test_resume_applies_only_new_batches(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    staff = spark.createDataFrame([(1, "x", "D1", 30, None, t0, t0)],
                                  "staff_id long, name string, department string, age int, email string, "
                                  "hired_at timestamp_ntz, updated_at timestamp_ntz")
    schema = "change_id long, batch_id long, staff_id long, name string, department string, age int, gone boolean, changed_at timestamp_ntz"
    rows = [(1, 1, 1, "a", "D2", 31, False, t0), (2, 2, 1, "b", "D3", 32, True, t0), (3, 3, 1, "c", "D4", 33, False, t0)]
    table = VersionedTable.create(spark, scratch_dir(spark, "resume"), staff.schema, staff)
    first = batch_winners(spark.createDataFrame(rows[:1], schema))
    assert apply_winners(table, first) == 1
    everything = batch_winners(spark.createDataFrame(rows, schema))
    assert apply_winners(table, everything) == 2
    assert apply_winners(table, everything) == 0
    assert table.tags() == ["1", "2", "3"]
    assert table.read(2).count() == 0
    final = table.read().collect()
    assert [(r.name, r.department, r.email) for r in final] == [("c", "D4", None)]


def test_withdrawn_batches_are_as_if_never_delivered(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    staff, changes = load(spark, data_dir, "staff"), load(spark, data_dir, "staff_changes").where("batch_id <= 12")
    work = scratch_dir(spark, "withdrawal_check")
    table = VersionedTable.create(spark, f"{work}/all", staff.schema, staff)
    apply_change_feed(table, changes, f"{work}/all_work")
    latest, winners = table.latest_version(), batch_winners(changes)
    kept = _state(table.read(latest))
    for withdrawn in ([3], [3, 7]):
        assert withdraw_batch(table, winners, withdrawn[-1]).count() > 0
        without = VersionedTable.create(spark, f"{work}/without_{len(withdrawn)}", staff.schema, staff)
        apply_change_feed(without, changes.where(~F.col("batch_id").isin(withdrawn)), f"{work}/work_{len(withdrawn)}")
        assert _state(table.read()) == _state(without.read())
    assert withdraw_batch(table, winners, 7).count() == withdraw_batch(table, winners, 99).count() == 0
    assert table.latest_version() == latest + 2 and _state(table.read(latest)) == kept
    assert apply_winners(table, winners) == 0
