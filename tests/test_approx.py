"""Jobs whose output is an estimate or has no single answer, checked against their bounds."""

from __future__ import annotations

import os

from oracle import duckdb_frame
from quarry.plans import eventlog, tables, words

WORDS = "regexp_extract_all(lower(coalesce(value, '')), '(?:^| )([a-z]+)', 1)"


def _dir(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_distinct_words_within_five_percent(spark, data_root):
    d = _dir(data_root)
    got = {r.lang: r.distinct_words_estimate for r in words.approx_distinct_words(spark, d).collect()}
    exact = duckdb_frame(d, f"""
        SELECT b.lang, count(DISTINCT w.word) AS n
        FROM (SELECT book_id, unnest({WORDS}) AS word FROM book_lines) w LEFT JOIN books b USING (book_id)
        GROUP BY b.lang""")
    want = {None if r.lang is None or r.lang != r.lang else r.lang: r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for lang, n in want.items():
        assert abs(got[lang] - n) <= 0.05 * n, lang


def test_heavy_hitters_bounds(spark, data_root):
    d = _dir(data_root)
    got = {r.word: r.estimated_count for r in words.approx_heavy_hitters(spark, d).collect()}
    counts = duckdb_frame(d, f"SELECT word, count(*) AS c FROM (SELECT unnest({WORDS}) AS word FROM book_lines) GROUP BY word")
    exact = dict(zip(counts.word, counts.c))
    total = sum(exact.values())
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got, w
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(est - exact[w]) <= 0.1 * exact[w]


def _rank_ok(values, v, q):
    """v's ranks lie within 0.01 n of q n; for small n, where no rank may lie that close,
    v must hold the nearest rank (within 0.5 of q n)."""
    s = sorted(values)
    n = len(s)
    lo = s.index(v) + 1
    hi = n - s[::-1].index(v)
    slack = max(0.01 * n, 0.5)
    return lo - slack <= q * n <= hi + slack


def test_line_length_quantiles_rank_bounds(spark, data_root):
    d = _dir(data_root)
    rows = words.approx_line_length_quantiles(spark, d).collect()
    lens = duckdb_frame(d, "SELECT b.lang, length(l.value) AS n FROM book_lines l LEFT JOIN books b USING (book_id) WHERE l.value IS NOT NULL")
    groups = {}
    for lang, n in zip(lens.lang, lens.n):
        groups.setdefault(None if lang is None or lang != lang else lang, []).append(int(n))
    assert {r.lang for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.lang]
        assert r.lines == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[name], q), (r.lang, name)


def test_task_runtime_quantiles_rank_bounds(spark, data_root):
    d = _dir(data_root)
    rows = eventlog.approx_task_runtime_quantiles(spark, d).collect()
    tasks = eventlog.measured_tasks(eventlog._task_ends(spark, d)).select("app_id", "run_time_ms").collect()
    groups = {}
    for t in tasks:
        groups.setdefault(t.app_id, []).append(t.run_time_ms)
    assert {r.app_id for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.app_id]
        assert r.measured_tasks == len(vals)
        for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert _rank_ok(vals, r[name], q), (r.app_id, name)


def test_table_history_versions(spark, data_root):
    d = _dir(data_root, "sf0.001")
    rows = tables.table_history(spark, d).collect()
    counts = duckdb_frame(d, """
        SELECT count(*) FILTER (WHERE table_type = 'delta') AS w,
               count(*) FILTER (WHERE table_type = 'delta' AND region_id IS DISTINCT FROM '1') AS d
        FROM region_feed""").iloc[0]
    assert [(r.version, r.operation, r.num_rows) for r in rows] == [
        (2, "DELETE", int(counts.d)), (1, "WRITE", int(counts.w)), (0, "CREATE TABLE", 0)]
    times = [r.committed_at for r in rows]
    assert times == sorted(times, reverse=True)


def test_lowercase_matches_unicode_mapping(spark, data_root):
    d = _dir(data_root, "sf0.001")
    rows = words.lowercase(spark, d).collect()
    src = {(r.book_id, r.line_no): r.value for r in spark.read.parquet(f"{d}/book_lines.parquet").collect()}
    for r in rows:
        v = src[(r.book_id, r.line_no)]
        assert r.value_lower == (None if v is None else v.lower())
        assert r.value_lower is None or r.value_lower.lower() == r.value_lower
