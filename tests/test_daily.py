"""The table of changes by day: late rows, and deliveries loaded twice."""

from __future__ import annotations

import datetime as dt
import glob

from quarry.plans.daily import load_deliveries, read_changes

SCHEMA = "change_id long, batch_id long, staff_id long, gone boolean, changed_at timestamp"


def test_deliveries_touch_only_their_days_and_load_once(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 1, d, 12)
    first = spark.createDataFrame([(1, 1, 7, False, day(1)), (1, 1, 7, False, day(1)), (2, 1, None, True, day(2))], SCHEMA)
    late = spark.createDataFrame([(3, 2, 8, False, day(1)), (4, 2, 8, False, None)], SCHEMA)
    path = str(tmp_path / "days")
    load_deliveries(first, path)
    before = set(glob.glob(f"{path}/*/*/*.parquet"))
    load_deliveries(late, path)
    assert before < set(glob.glob(f"{path}/*/*/*.parquet"))
    load_deliveries(late, path)
    rows = read_changes(spark, path, first).select("change_id", "change_day").collect()
    assert sorted((r.change_id, r.change_day and r.change_day.day) for r in rows) == [(1, 1), (2, 2), (3, 1), (4, None)]


def test_sql_leaves_the_session_as_it_was(spark):
    from quarry.plans.tables import run_sql
    from quarry.sources.tables import append, create_table, own_name

    spark.range(5).createOrReplaceTempView("numbers")
    name, ansi = own_name("raw.numbers"), spark.conf.get("spark.sql.ansi.enabled")
    create_table(spark, name, spark.range(1).schema)
    append(spark.range(2), name)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        found = run_sql(spark, "SELECT count(*) AS n FROM {numbers}", {"numbers": name})
        assert spark.conf.get("spark.sql.ansi.enabled") == "false"
        assert (found.first().n, spark.table("numbers").count()) == (2, 5)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.catalog.dropTempView("numbers")
