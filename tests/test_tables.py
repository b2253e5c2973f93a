"""Catalog tables in three formats, versioned tables and guarded writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.context import scratch_dir
from quarry.sources import tables as TB
from quarry.sources.files import UnsafeOverwriteError, write_parquet
from quarry.sources.versioned import VersionedTable, VersionNotFoundError

SCHEMA3 = "a string, b string, c string"


def test_delimited_round_trip_and_rejects(spark):
    # Rows made up for the check: three storable, three that the format would corrupt.
    rows = [("2", None, "t"), ("3", "", "t"), ("4", 'q"r', "t"), ("1", "a,b", "t"), ("5", "x\ny", "t"), ("6", "\\N", "t")]
    df = spark.createDataFrame(rows, SCHEMA3)
    rejected = TB.reload_table(df, "raw.delim_check", "delimited", comment="made-up rows")
    got = sorted(tuple(r) for r in TB.read_table(spark, "raw.delim_check").collect())
    assert got == sorted([("2", None, "t"), ("3", "", "t"), ("4", 'q"r', "t")], key=str)
    assert sorted(r.a for r in rejected.collect()) == ["1", "5", "6"]
    assert TB.table_comment(spark, "raw.delim_check") == "made-up rows"


def test_delimited_reader_follows_text_table_rules(spark):
    lines = spark.createDataFrame([("1,a,b,t",), ("5,x",), ("6,\\N,t",), ("7,,",)], "value string")
    schema = spark.createDataFrame([], "a string, b string, c string").schema
    got = [tuple(r) for r in TB.decode_delimited(lines, schema).collect()]
    assert got == [("1", "a", "b"), ("5", "x", None), ("6", None, "t"), ("7", "", "")]


def test_region_fixture_versions(spark):
    """Four regions into each format, region '1' deleted from the versioned table: 11 rows."""
    names = ["Europe", "Americas", "Asia", "Middle East and Africa"]
    rows = [(str(i + 1), n, t) for t in ("spark", "hive", "delta") for i, n in enumerate(names)]
    feed = spark.createDataFrame(rows, "region_id string, region_name string, table_type string")
    from quarry.plans import tables as P

    names = P.load_region_tables(spark, feed, scratch_dir(spark, "rejects"))
    P.load_region_tables(spark, feed.limit(1), scratch_dir(spark, "rejects"))  # another run changes nothing
    assert TB.union_tables(spark, *names.values()).count() == 11
    hist = [(r.version, r.operation, r.num_rows) for r in TB.versioned(spark, names["delta"]).history().collect()]
    assert hist == [(2, "DELETE", 3), (1, "WRITE", 4), (0, "CREATE TABLE", 0)]
    assert TB.read_table(spark, names["delta"], version=1).count() == 4
    with pytest.raises(VersionNotFoundError):
        TB.read_table(spark, names["delta"], version=7)


def test_versions_stay_readable_and_unfinished_write_is_ignored(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    root = scratch_dir(spark, "vt")
    t = VersionedTable.create(spark, root, df.schema)
    t.append(df)
    t.append(spark.createDataFrame([(3, "z")], "id long, v string"))
    t.delete(F.col("id") == 1)
    # Rows and ends without a version, as left by a write that stopped half way.
    spark.createDataFrame([(9, "junk", 0, 4, None)], "id long, v string, _row long, _since long, _until long").write.parquet(f"{root}/rows/_commit=4")
    spark.createDataFrame([(2, "y", 1, 1, 4)], "id long, v string, _of long, _row long, _until long").write.parquet(f"{root}/ends/_commit=4")
    fresh = VersionedTable(spark, root)
    assert sorted(r.id for r in fresh.read().collect()) == [2, 3]
    assert sorted(r.id for r in fresh.read(2).collect()) == [1, 2, 3]
    assert fresh.read(0).count() == 0
    fresh.append(spark.createDataFrame([(4, "w")], "id long, v string"))
    assert sorted(r.id for r in VersionedTable(spark, root).read().collect()) == [2, 3, 4]


def test_reload_never_doubles(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id long, v string")
    TB.reload_table(df, "raw.reload_check", "parquet")
    TB.reload_table(df, "raw.reload_check", "parquet")
    assert TB.read_table(spark, "raw.reload_check").count() == 2


def test_overwrite_of_input_is_refused(spark):
    path = scratch_dir(spark, "ow")
    write_parquet(spark.createDataFrame([(1,)], "id long"), path)
    again = spark.read.parquet(path)
    with pytest.raises(UnsafeOverwriteError):
        write_parquet(again.where("id > 0"), path)
    assert spark.read.parquet(path).count() == 1


def test_positional_append(spark):
    TB.reload_table(spark.createDataFrame([("x", 1)], "s string, n int"), "raw.pos_check", "parquet")
    TB.append(spark.createDataFrame([("y", 2)], "other string, name int"), "raw.pos_check")
    assert sorted(tuple(r) for r in TB.read_table(spark, "raw.pos_check").collect()) == [("x", 1), ("y", 2)]


def test_views_name_tables_of_every_format(spark):
    rows = [(1, "a'b\\c", 2.5), (2, None, None), (3, "", 0.0)]
    df = spark.createDataFrame(rows, "id long, name string, x double")
    for fmt in TB.FORMATS:
        name = TB.own_name("raw.viewed")
        TB.reload_table(df, name, fmt, sep="|")
        TB.name_view(spark, f"raw.view_{fmt}", name)
        shown = lambda: spark.sql(f"SELECT * FROM raw.view_{fmt}")
        assert shown().dtypes == df.dtypes and sorted(map(tuple, shown().collect())) == rows
        TB.append(df.limit(1), name)  # a view shows the table as it is by then
        assert shown().count() == 4
    TB.versioned(spark, name).delete(F.col("id") != 2)
    assert [tuple(r) for r in shown().collect()] == [(2, None, None)]
    with pytest.raises(Exception, match="regions_plain"):
        TB.reload_table(df, "raw.regions_plain")
        TB.name_view(spark, "raw.regions_plain", name)  # never replaces a table


def test_changes_hold_what_came_and_went(spark):
    table = VersionedTable.create(spark, scratch_dir(spark, "changes"), spark.createDataFrame([], "id long, v long").schema, spark.createDataFrame([(1, 1), (2, 2), (2, 2)], "id long, v long"))
    table.update(F.col("id") == 1, {"v": F.lit(5)})
    table.append(spark.createDataFrame([(3, 3)], "id long, v long"))
    table.merge(spark.createDataFrame([(3, 4), (9, 9)], "id long, v long"), "id")
    want = [(1, 1, 1, -1), (1, 5, 1, 1), (3, 3, 2, 1), (3, 3, 3, -1), (3, 4, 3, 1), (9, 9, 3, 1)]
    assert sorted(map(tuple, table.changes().collect())) == want
    assert sorted(map(tuple, table.changes(after=2).collect())) == want[3:]
    assert sorted(map(tuple, table.intervals().collect()), key=str) == sorted(
        [(1, 1, 0, 1), (2, 2, 0, None), (2, 2, 0, None), (1, 5, 1, None), (3, 3, 2, 3), (3, 4, 3, None), (9, 9, 3, None)], key=str
    )
