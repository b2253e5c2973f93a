"""Writes never destroy their own input, and streams read tables stored in many files."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.context import load
from quarry.plans import tables as table_jobs
from quarry.sources import tables
from quarry.sources.files import UnsafeOverwriteError, read_lines, write_parquet
from quarry.sources.versioned import CommitConflictError, VersionedTable
from quarry.streaming import changes, words


@pytest.mark.parametrize("name", ["plain", "with blank", "100%25 é+x"])
def test_overwriting_own_input_is_refused(spark, tmp_path, name):
    path = str(tmp_path / name)
    write_parquet(spark.range(5), path)
    with pytest.raises(UnsafeOverwriteError):
        write_parquet(spark.read.parquet(path).where("id > 2"), path)
    assert spark.read.parquet(path).count() == 5


def test_file_names_are_given_as_they_are(spark, tmp_path):
    (tmp_path / "my bôok+1.txt").write_text("a\nb\n")
    assert {r.file.rpartition("/")[2] for r in read_lines(spark, str(tmp_path), with_file=True).collect()} == {"my bôok+1.txt"}


def test_reloading_a_table_from_itself_is_refused(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS safety_test")
    tables.reload_table(spark.range(4), "safety_test.numbers")
    with pytest.raises(UnsafeOverwriteError):
        tables.reload_table(spark.table("safety_test.numbers").where("id > 1"), "safety_test.numbers")
    assert spark.table("safety_test.numbers").count() == 4
    tables.drop_table(spark, "safety_test.numbers")


def test_a_late_writer_leaves_a_committed_version_alone(spark, tmp_path):
    first = VersionedTable.create(spark, str(tmp_path / "t"), spark.range(1).schema)
    second = VersionedTable(spark, first.root)
    second.latest_version()
    first.append(spark.range(3))
    with pytest.raises(CommitConflictError):
        second.append(spark.range(9))
    second._next = lambda: 1  # as if both had looked at the same moment
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        second.append(spark.range(9))
    assert second.refresh().read().count() == 3


def test_streams_read_folders_of_part_files(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("staff", "staff_changes", "book_lines"):
        load(spark, source, name).repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    key = ["staff_id", "name", "department", "age"]
    streamed = changes.streaming_change_apply(spark, str(tmp_path)).select(key)
    assert streamed.exceptAll(table_jobs.staff_change_apply(spark, source).select(key)).count() == 0
    counts = [words.streaming_word_count(spark, folder).agg(F.sum("count"), F.count("*")).first() for folder in (source, str(tmp_path))]
    assert counts[0] == counts[1]
