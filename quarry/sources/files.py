"""Path-based sources and sinks: text lines and Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import reads_from


#: Files with this ending hold a Zstandard stream.
COMPRESSED = ".zstd"
#: Decompressed lines are handed on in batches of about so many bytes, or so many lines.
BATCH_BYTES, BATCH_LINES = 8 << 20, 10_000
PIECE_BYTES = 8 << 10


class UnsafeOverwriteError(ValueError):
    """The data to write is read from the folder it would replace."""


def _file_path() -> Column:
    """The file a row comes from, with blanks and accents as they are in its name."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def file_paths(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` that hold anything, column ``file``, named as the readers of lines name
    them. Their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(_file_path().alias("file"))


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Text files as a table of lines, column ``value``.

    Lines end at a line feed only; one carriage return just before it is dropped as well.
    Every other character, lone carriage returns included, is kept. ``with_file`` adds the
    source file's path as ``file``.
    """
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    value = F.regexp_replace("value", r"\r\z", "").alias("value")
    if with_file:
        return df.select(value, _file_path().alias("file"))
    return df.select(value)


def read_numbered_lines(spark: SparkSession, path: str, exact: bool = False) -> DataFrame:
    """Lines of the text files below ``path`` with their 1-based position in their file.

    A carriage return before a line feed is dropped unless ``exact`` is set. Files that end in
    ``.zstd`` are decompressed.

    Returns (file, line_no, value). The text source splits large files into blocks that
    separate tasks read; a line's number is the number of lines in the earlier blocks of
    its file plus its rank inside its own block. Ranking happens per block, whose size is
    bounded by ``spark.sql.files.maxPartitionBytes``, and only a count per block moves
    between tasks, so a file of any size is numbered without gathering it in one task.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    raw = text.where(~F.endswith("_metadata.file_name", F.lit(COMPRESSED))).select(
        "value", _file_path().alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("_pos")
    )
    in_block = raw.withColumn("_r", F.row_number().over(Window.partitionBy("file", "block").orderBy("_pos")))
    sizes = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "file",
        "block",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    plain = in_block.join(before, ["file", "block"]).select(
        "file", (F.col("_before") + F.col("_r")).cast("bigint").alias("line_no"), "value"
    )
    lines = plain.union(_decompressed_lines(spark, path))
    return lines if exact else lines.withColumn("value", F.regexp_replace("value", r"\r\z", ""))


def _decompressed_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, value) of the compressed files below ``path``.

    Spark's text source would cut a large ``.zstd`` file into blocks, which can't be decompressed one
    by one. So a task takes each file's bytes, of up to 2 GB, and passes them on piece by piece; the
    lines, which are many times larger, are never held all at once.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{COMPRESSED}").load(path)
    pieces = F.expr(f"transform(sequence(0, (length(content) - 1) div {PIECE_BYTES}), i -> substring(content, i * {PIECE_BYTES} + 1, {PIECE_BYTES}))")
    lines = files.select(_file_path().alias("file"), F.explode(pieces).alias("value")).mapInArrow(_decompress, "file string, line_no bigint, value binary")
    return lines.select("file", "line_no", F.col("value").cast("string"))


class _LineReader:
    """Cuts the compressed bytes of one file into lines, whatever the borders of its chunks."""

    def __init__(self) -> None:
        self.stream = zstandard.ZstdDecompressor().decompressobj()
        self.open: list[bytes] = []  # parts of the line that isn't complete yet

    def feed(self, data: bytes) -> Iterator[bytes]:
        while data:
            if self.stream.eof:
                self.stream = zstandard.ZstdDecompressor().decompressobj()
            first, *others = self.stream.decompress(data).split(b"\n")
            data = self.stream.unused_data if self.stream.eof else b""
            self.open.append(first)
            for part in others:
                yield b"".join(self.open)
                self.open = [part]

    def rest(self) -> Iterator[bytes]:
        """The last line, if no line feed ends it."""
        if any(self.open):
            yield b"".join(self.open)


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file, reader, number, lines = None, None, 0, []

    def full() -> pa.RecordBatch:
        numbers = pa.array(range(number - len(lines) + 1, number + 1), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([file] * len(lines), pa.string()), numbers, pa.array(lines, pa.binary())], ["file", "line_no", "value"])

    for batch in batches:
        for name, piece in zip(batch.column("file").to_pylist(), batch.column("value")):
            if name != file:
                if reader:
                    lines += (rest := list(reader.rest()))
                    number += len(rest)
                    yield full()
                file, reader, number, lines = name, _LineReader(), 0, []
                held = 0
            for line in reader.feed(piece.as_py()):
                lines.append(line)
                number, held = number + 1, held + len(line)
                if held > BATCH_BYTES or len(lines) == BATCH_LINES:
                    yield full()
                    lines, held = [], 0
    if reader:
        lines += (rest := list(reader.rest()))
        number += len(rest)
        yield full()


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, creating the folder or replacing its contents.

    Refuses when ``df`` reads from that folder: Spark would delete the input before reading it.
    """
    if reads_from(df, df.sparkSession, path):
        raise UnsafeOverwriteError(f"{path} holds input of the data to write")
    df.write.mode("overwrite").parquet(path)
