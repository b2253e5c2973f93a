"""Delimited text: storable rows round-trip exactly, the others are rejected; reloads leave no old files."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.sources import tables as TB

# Values made up for the check, drawn to include separators, line breaks, quotes and \N.
values = st.one_of(st.none(), st.text(alphabet=st.sampled_from(['a', ',', '\n', '\r', '"', ' ', '\\', 'N', 'é']), max_size=4))


def _storable(v):
    return v is None or not ("," in v or "\n" in v or "\r" in v or v == "\\N")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(values, values), max_size=6))
def test_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    rejected = TB.reload_table(df, "raw.delim_property", "delimited")
    stored = sorted((tuple(r) for r in TB.read_table(spark, "raw.delim_property").collect()), key=str)
    keep = [r for r in rows if _storable(r[0]) and _storable(r[1])]
    assert stored == sorted(keep, key=str)
    assert sorted((tuple(r) for r in rejected.collect()), key=str) == sorted([r for r in rows if r not in keep], key=str)


def test_reload_leaves_no_files_of_the_dropped_table(spark):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    TB.reload_table(df, "raw.reload_files", "parquet")
    location = spark.sql("DESCRIBE TABLE EXTENDED raw.reload_files").where("col_name = 'Location'").first().data_type
    local = location[len("file:"):] if location.startswith("file:") else location
    first = {f for f in os.listdir(local) if f.endswith(".parquet")}
    TB.reload_table(df, "raw.reload_files", "parquet")
    second = {f for f in os.listdir(local) if f.endswith(".parquet")}
    assert first and second and not (first & second)
    assert TB.read_table(spark, "raw.reload_files").count() == 1
