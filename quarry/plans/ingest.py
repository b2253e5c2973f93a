"""Ingesting a folder of book text files into a line table keyed by book and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import bounded_broadcast, qualified
from quarry.sources.files import file_paths, read_numbered_lines, write_parquet


def ingest_book_files(spark: SparkSession, folder: str, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read every text file below ``folder`` as (book_id, line_no, value).

    A file belongs to the book whose ``source_file`` equals the file's path relative to
    ``folder`` (with a leading '/'). Returns (lines, unmatched), where ``unmatched`` lists
    the files (``file``) that match no book; their lines are not loaded.
    """
    source_file = F.substring(F.col("file"), len(qualified(spark, folder)) + 1, 1 << 30)
    lines = read_numbered_lines(spark, folder).withColumn("source_file", source_file)
    sources = bounded_broadcast(books.select("book_id", "source_file"))
    matched = lines.join(sources, "source_file").select("book_id", "line_no", "value")
    files = file_paths(spark, folder).withColumn("source_file", source_file)
    unmatched = files.join(sources, "source_file", "left_anti").select("file")
    return matched, unmatched


def load_book_folder(spark: SparkSession, folder: str, books: DataFrame, out: str) -> DataFrame:
    """Ingest ``folder``, write the line table and the unmatched-file report as Parquet
    below ``out``, and return the line table as stored."""
    lines, unmatched = ingest_book_files(spark, folder, books)
    write_parquet(lines, f"{out}/book_lines")
    write_parquet(unmatched, f"{out}/unmatched_files")
    return spark.read.parquet(f"{out}/book_lines")
