"""Replica sync outcomes and the language model's held-out accuracy."""

from __future__ import annotations

import os

import pytest

from quarry.context import scratch_dir
from quarry.plans import language
from quarry.plans.sync import sync_replica
from quarry.sources.files import UnsafeOverwriteError, write_parquet


def test_sync_outcomes(spark):
    src = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id long, v string")
    path = scratch_dir(spark, "replica")
    first = sync_replica(src, path).first()
    assert (first.source_rows, first.replica_rows, first.action) == (3, 0, "initial")
    assert sync_replica(src, path).first().action == "none"
    write_parquet(spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, v string"), path)
    third = sync_replica(src, path).first()
    assert (third.missing, third.extra, third.action) == (1, 1, "refresh")
    assert sync_replica(src, path).first().action == "none"


def test_sync_never_overwrites_its_source(spark):
    path = scratch_dir(spark, "replica_src")
    write_parquet(spark.createDataFrame([(1,)], "id long"), path)
    with pytest.raises(UnsafeOverwriteError):
        sync_replica(spark.read.parquet(path).where("id > 1"), path)


def test_language_model_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    from quarry.context import load

    acc = language.held_out_accuracy(language.book_words(spark, data_dir), load(spark, data_dir, "books"))
    assert acc >= 0.95
    preds = language.book_language_classifier(spark, data_dir).collect()
    missing = load(spark, data_dir, "books").where("lang IS NULL").count()
    assert len(preds) == missing and all(p.predicted_lang in {"aru", "belo", "ciri", "dova"} for p in preds)
