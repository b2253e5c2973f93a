"""Row changes: delete, update and merge on a small table built here, NULL keys included."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.changes import AmbiguousMergeError, delete_where, merge, update_where

TARGET = [(1, "a", 10), (2, "b", 20), (3, "c", None), (None, "n", 40)]
SOURCE = [(1, "A", 11, False), (2, "B", 22, True), (4, "D", 44, False), (5, "E", 55, True), (None, "N", 66, False)]


def _target(spark):
    return spark.createDataFrame(TARGET, "k int, v string, n int")


def _source(spark):
    return spark.createDataFrame(SOURCE, "k int, v string, n int, gone boolean")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_delete_keeps_null_predicate(spark):
    got = delete_where(_target(spark), F.col("n") > 15)
    assert _rows(got) == sorted([(1, "a", 10), (3, "c", None)], key=str)


def test_update_swaps_from_old_row(spark):
    got = update_where(_target(spark), F.col("n") > 15, {"k": F.col("n"), "n": F.col("k")})
    assert _rows(got) == sorted([(1, "a", 10), (20, "b", 2), (3, "c", None), (40, "n", None)], key=str)


@pytest.mark.parametrize("rows", [10, 0])
def test_merge_fixture(spark, rows):
    """Both plans: broadcast source (bound 10) and full outer join (bound 0)."""
    got = merge(
        _target(spark),
        _source(spark),
        "k",
        update={"v": F.col("s.v"), "n": F.col("s.n")},
        delete_when=F.col("s.gone"),
        insert_when=~F.col("s.gone"),
        source_max_rows=rows,
    )
    want = [(1, "A", 11), (3, "c", None), (4, "D", 44), (None, "n", 40), (None, "N", 66)]
    assert _rows(got) == sorted(want, key=str)


def test_merge_rejects_ambiguous_source(spark):
    src = spark.createDataFrame([(1, "x", 1, False), (1, "y", 2, False)], "k int, v string, n int, gone boolean")
    with pytest.raises(AmbiguousMergeError):
        merge(_target(spark), src, "k").collect()


def _model_merge(target, source):
    out = []
    src = {k: (v, n, g) for k, v, n, g in source if k is not None}
    keys = {k for k, _, _ in target if k is not None}
    for k, v, n in target:
        if k is not None and k in src:
            sv, sn, g = src[k]
            if not g:
                out.append((k, sv, sn))
        else:
            out.append((k, v, n))
    for k, v, n, g in source:
        if (k is None or k not in keys) and not g:
            out.append((k, v, n))
    return out


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.sampled_from("abc"), st.integers(0, 9)), max_size=8),
    st.lists(st.tuples(st.integers(0, 9), st.sampled_from("XYZ"), st.integers(0, 9), st.booleans()), max_size=6, unique_by=lambda r: r[0]),
)
def test_merge_matches_list_model(spark, target, source):
    t = spark.createDataFrame(target, "k int, v string, n int")
    s = spark.createDataFrame(source, "k int, v string, n int, gone boolean")
    got = merge(t, s, "k", update={"v": F.col("s.v"), "n": F.col("s.n")}, delete_when=F.col("s.gone"),
                insert_when=~F.col("s.gone"), insert={"k": F.col("s.k"), "v": F.col("s.v"), "n": F.col("s.n")})
    assert _rows(got) == sorted(_model_merge(target, source), key=str)
