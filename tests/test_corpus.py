"""Corpus statistics merged from stored days, against exact figures."""

from __future__ import annotations

import os
import re

import pandas as pd

from quarry.context import load, scratch_dir
from quarry.plans import corpus


def assert_within_bounds(rows, books, lines):
    """Exact counts; distinct words within 5%; ranks of the lengths within 1%."""
    books = books.assign(day=books.added_at.dt.date)
    assert [r.day for r in rows] == sorted(set(books.day))
    lines = lines.merge(books[["book_id", "day"]], on="book_id")
    lines["words"] = [set(re.findall(r"(?<![^ ])[a-z]+", v.lower())) if isinstance(v, str) else set() for v in lines.value]
    for r in rows:
        held = lines[lines.day <= r.day]
        assert (r.books, r.lines) == ((books.day <= r.day).sum(), len(held))
        exact = len(set().union(*held.words))
        assert abs(r.distinct_words_estimate - exact) <= 0.05 * exact
        lengths = held.value.dropna().str.len().sort_values().reset_index(drop=True)
        for q, found in ((0.5, r.p50_length), (0.99, r.p99_length)):
            n, ranks = len(lengths), lengths.index[lengths == found] + 1
            nearest = min(max(q * n, ranks.min()), ranks.max())
            assert abs(nearest - q * n) <= max(0.01 * n, 0.999)


def test_days_in_any_order_and_twice(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    books, lines = load(spark, data_dir, "books"), load(spark, data_dir, "book_lines")
    stats = scratch_dir(spark, "stats")
    late = books.where("day(added_at) > 15")
    corpus.add_days(late, lines, stats)
    corpus.add_days(late, lines, stats)
    corpus.add_days(books, lines, stats)
    assert corpus.daily_statistics(spark, stats).groupBy("day").count().where("count > 1").count() == 0
    rows = corpus.statistics_upto(corpus.daily_statistics(spark, stats)).orderBy("day").collect()
    assert_within_bounds(rows, pd.read_parquet(f"{data_dir}/books.parquet"), pd.read_parquet(f"{data_dir}/book_lines.parquet"))


def test_days_without_lines(spark):
    books = spark.createDataFrame([(1, "2026-03-01"), (2, "2026-03-02"), (3, "2026-03-03")], "book_id long, added_at string").selectExpr("book_id", "cast(added_at as timestamp_ntz) added_at")
    lines = spark.createDataFrame([(2, None), (3, "é b"), (3, ""), (9, "x")], "book_id long, value string")
    stats = scratch_dir(spark, "stats")
    corpus.add_days(books, lines, stats)
    rows = corpus.statistics_upto(corpus.daily_statistics(spark, stats)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 0, 0.0, None, None), (2, 1, 0.0, None, None), (3, 3, 1.0, 0, 3)]
