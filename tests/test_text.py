"""The word rule and the text jobs on small rows built here."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.plans import words as W


def _words_of(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return [r.word for r in W.words(df).collect()]


def test_word_rule_edge_cases(spark):
    cases = {
        "Hello, world!": ["hello", "world"],
        "don't stop": ["don", "stop"],
        '"Quoted word': ["word"],
        "well-known": ["well"],
        "a  b": ["a", "b"],
        "café über": ["caf"],
        "x\ty": ["x"],
        "42nd abc123": ["abc"],
        "_it_": [],
        "": [],
        None: [],
        "THE The the": ["the", "the", "the"],
        "line\r": ["line"],
    }
    for line, want in cases.items():
        assert _words_of(spark, [line]) == want, line


def test_word_rule_matches_piecewise_definition(spark):
    """The one-pass expression equals split, lower-case and leading-letters per piece."""
    lines = ["Ab,cd  EF-gh\tij", " lead", "trail ", "Ünï code", "MiXeD ÇASE wOrDs", "a b c d e f"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    piecewise = (
        df.select(F.explode(T.split_tokens("value")).alias("p"))
        .select(T.leading_letters(F.lower("p")).alias("w"))
        .where("w != ''")
    )
    assert sorted(r.w for r in piecewise.collect()) == sorted(_words_of(spark, lines))


def test_piece_count_and_explode(spark):
    df = spark.createDataFrame([("",), ("a  b",), (" a",), (None,), ("x\ty",)], "value string")
    assert [r.n for r in df.select(T.piece_count("value").alias("n")).collect()] == [1, 3, 2, None, 1]


def test_top_words_tie_break(spark):
    df = spark.createDataFrame([("b a c",), ("c b a",), ("z",)], "value string")
    got = [(r.word, r["count"]) for r in W.top_words(df, "value", 3).collect()]
    assert got == [("a", 2), ("b", 2), ("c", 2)]


def test_corpus_known_answer(spark, data_root):
    got = W.corpus_word_frequency(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [(r.word, r["count"]) for r in got[:3]] == [("the", 3237), ("of", 1827), ("and", 1344)]


def test_bigrams_brute_force(spark):
    lines = ["the cat sat", "The 42 cat, sat on", "", None, "cat"]
    df = spark.createDataFrame([(1, v) for v in lines], "book_id long, value string")
    import re
    from collections import Counter

    want = Counter()
    for v in lines:
        if v is None:
            continue
        ws = [m for m in (re.match(r"[a-z]*", p.lower()).group(0) for p in v.split(" ")) if m]
        want.update(zip(ws, ws[1:]))
    pairs = df.select(T.line_words("value").alias("w")).select(
        F.explode(F.expr("transform(slice(w, 1, greatest(size(w) - 1, 0)), (x, i) -> named_struct('a', x, 'b', w[i + 1]))")).alias("p")
    )
    got = Counter((r.p.a, r.p.b) for r in pairs.collect())
    assert got == want


def test_histogram_quantiles_rank_bound(spark):
    import random

    rng = random.Random(7)
    values = [rng.randint(0, 300) for _ in range(2000)] + [5] * 500
    hist = spark.createDataFrame([("g", v, 1) for v in values], "g string, v int, n long")
    row = W.histogram_quantiles(hist, "g", "v", "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "lines").first()
    s = sorted(values)
    n = len(s)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = row[name]
        lo = s.index(v) + 1
        hi = n - s[::-1].index(v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert row.lines == n
