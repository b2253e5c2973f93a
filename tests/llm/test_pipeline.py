"""The whole pipeline on a small corpus with cases planted in it. All texts are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts by what should become of them, and the folder with the tables."""
    passage, shared = prose("item", 60), prose("shared line", 20)
    near = prose("near", 200)
    kept = {
        "clean": prose("clean", 80),
        "no id": prose("no id", 80),
        "one of two with an id": prose("same id 1", 80),
        "other of two with an id": prose("same id 2", 80),
        "first with a line": f"{prose('one', 30)}\n{shared}\n{prose('two', 30)}",
        "near copy": near,
        "short": "few words",
        "empty": "",
        "null": None,
    }
    lost = {
        "toxic": f"vilehate vilehate {prose('toxic', 60)}",
        "near copy again": f"{near} and",
        "contaminated": f"{prose('around', 40)} {passage} {prose('behind', 40)}",
        "contaminated, no id": f"{prose('before', 40)} {passage} {prose('after', 40)}",
        "only repeated lines": shared,
    }
    ids = {"no id": None, "contaminated, no id": None, "one of two with an id": 5, "other of two with an id": 5}
    rows = [(ids.get(name, 100 + i), text, None, "s", len(text or ""), name) for i, (name, text) in enumerate([*kept.items(), *lost.items()])]
    rows += [rows[0], rows[1]]  # they come twice
    rows += [(1000 + i, f"{'vilehate ' * (i % 4 == 0)}{prose(i, 50)}", "xx", "s", 1, "teaches") for i in range(400)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1000 + i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return kept, folder


def test_stages_decide_for_each_row(spark, corpus):
    kept, folder = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    left = {r.row: r for r in docs.where("row != 'teaches'").collect()}
    copies = {"near copy", "near copy again"}
    assert set(left) - copies == set(kept) - copies and len(set(left) & copies) == 1
    assert docs.where("row != 'teaches'").count() == len(left)  # rows that came twice are left once
    assert docs.where("row = 'teaches'").count() == 300


def test_run_returns_tokens_of_what_is_left(spark, corpus):
    kept, folder = corpus
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    found = [r.decoded for r in tokens.collect()]
    assert {kept["clean"], kept["no id"], kept["short"]} <= set(found) and found.count(kept["no id"]) == 1
    assert tokens.where(F.length("ids") != 4 * F.col("n_tokens")).count() == 0
