"""Reading text files: line numbers across file blocks, and carriage returns."""

from __future__ import annotations

from quarry.context import scratch_dir
from quarry.plans.ingest import ingest_book_files
from quarry.sources.files import read_lines, read_numbered_lines


def _write_text(spark, path, text):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def test_numbered_lines_across_blocks(spark):
    folder = scratch_dir(spark, "numbered")
    big = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    _write_text(spark, f"{folder}/big.txt", "\n".join(big) + "\n")
    _write_text(spark, f"{folder}/sub/small.txt", "a\r\n\r\nb\rc\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_numbered_lines(spark, folder)
        assert df.select("file").distinct().count() == 2
        rows = {(r.file.rsplit("/", 1)[1], r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {k[1]: v for k, v in rows.items() if k[0] == "big.txt"} == {i + 1: v for i, v in enumerate(big)}
    assert {k[1]: v for k, v in rows.items() if k[0] == "small.txt"} == {1: "a", 2: "", 3: "b\rc"}


def test_read_lines_keeps_blanks(spark):
    folder = scratch_dir(spark, "lines")
    _write_text(spark, f"{folder}/f.txt", " a\t\n\nz \r\n")
    assert [r.value for r in read_lines(spark, folder).collect()] == [" a\t", "", "z "]


def test_unmatched_files_are_found_without_reading_lines(spark):
    folder = scratch_dir(spark, "unmatched")
    for name in ("a/b 1+2.txt", "a/é%20.txt", "stray + é.txt"):
        _write_text(spark, f"{folder}/{name}", "x\ny\n")
    books = spark.createDataFrame([(1, "/a/b 1+2.txt"), (2, "/a/é%20.txt"), (3, "/none.txt")], "book_id long, source_file string")
    lines, unmatched = ingest_book_files(spark, folder, books)
    assert sorted(map(tuple, lines.collect())) == [(1, 1, "x"), (1, 2, "y"), (2, 1, "x"), (2, 2, "y")]
    assert [r.file.rpartition("/")[2] for r in unmatched.collect()] == ["stray + é.txt"]
    assert "FileScan text" not in unmatched._jdf.queryExecution().executedPlan().toString()
