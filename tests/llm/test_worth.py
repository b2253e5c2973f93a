"""The classifier of good texts on held-out rows, and its estimate of their share. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import worth

DOCS = "doc_id long, text string, score string, id string"
LABELS = "doc_id long, quality int"


def made_texts(n, share, seed=3):
    """Plain sentences, and noise of three kinds: symbols, shouting, one word over and over."""
    rng = random.Random(seed)
    texts, good = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdeéß", k=rng.randrange(2, 9))) for _ in range(rng.randrange(8, 60))]
        good.append(rng.random() < share)
        if good[-1]:
            texts.append(" ".join(words).capitalize() + ".")
        else:
            texts.append(rng.choice([" ".join(w + "&&&" for w in words), " ".join(w.upper() + "!!" for w in words), (words[0] + " ") * len(words)]))
    return texts, good


@pytest.mark.parametrize("share", [0.3, 0.85])
def test_held_out_texts_are_told_apart_without_bad_labels(spark, share):
    texts, good = made_texts(8000, share)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 4000, 2) if good[i]], LABELS)
    model = worth.train(docs.where("doc_id < 4000"), labels)
    assert abs(model.prior - share) < 0.1
    rows = {r.doc_id: r for r in worth.worth(docs, model).collect()}
    right = [rows[i].predicted == good[i] for i in range(4000, 8000)]
    assert len(rows) == 8000 and np.mean(right) > 0.97


def test_bad_labels_change_nothing(spark):
    texts, good = made_texts(600, 0.6)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    trusted = [(i, 1) for i in range(600) if good[i] and i % 3 == 0]
    one = worth.train(docs, spark.createDataFrame(trusted, LABELS))
    two = worth.train(docs, spark.createDataFrame([*trusted, *((i, 0) for i in range(600) if not good[i]), (7, None), (None, 1)], LABELS))
    assert one.bias == two.bias and (one.weights == two.weights).all()


def test_odd_rows(spark):
    texts, good = made_texts(400, 0.7)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(400) if good[i]], LABELS)
    model = worth.train(docs, labels)
    odd = [(1, None), (2, ""), (3, " \n"), (4, "word " * 900_000), (5, "x" * 4_000_000), (6, texts[0]), (6, texts[0]), (None, texts[0])]
    rows = worth.worth(spark.createDataFrame([(*r, "x", "y") for r in odd], DOCS), model).collect()
    assert len(rows) == len(odd) and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2, 3)}) == 1
    assert len({r.score for r in rows if r.doc_id in (6, None)}) == 1
    for some_docs, some_labels in ((docs.limit(0), labels), (docs, labels.limit(0)), (docs.limit(0), labels.limit(0))):
        assert {r.score for r in worth.worth(docs, worth.train(some_docs, some_labels)).collect()} == {0.5}
    named = docs.selectExpr("concat('d', doc_id) doc_id", "text")  # ids may be texts
    assert worth.train(named, labels.selectExpr("concat('d', doc_id) doc_id", "quality")).prior > 0.5


def test_traits_are_shares_of_words():
    found, rows, shares = worth.traits(pa.array(["Ab ab ab 12!", None, "ab"]))
    assert sorted(np.round(shares[rows == 0], 2)) == [0.25, 0.25, 0.25, 0.5]  # Aa, again, 0!, a
    assert shares[rows == 2].tolist() == [1.0] and not (rows == 1).any()
    assert worth.SAME_AGAIN in found
