"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import scratch_dir
from quarry.functions import text as T
from quarry.streaming.snapshots import current_values, run_to_end, write_updates, table_stream


def start_word_counts(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, **trigger):
    """Start a streaming query keeping a count per word of the ``value`` column.

    The counts live in the state store under ``checkpoint``; every micro-batch writes the
    words whose count changed to ``out_path``. A restart with the same checkpoint resumes
    after the last committed micro-batch, so every line is counted exactly once.
    """
    words = lines.select(F.explode(T.line_words("value")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_updates(out_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def word_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current count of every word stored by ``start_word_counts``."""
    return current_values(spark, out_path, ["word"], ["word", "count"])


def book_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book_lines table of ``data_dir`` read as a file stream."""
    return table_stream(spark, data_dir, "book_lines")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the book lines maintained by a restartable streaming query."""
    work = scratch_dir(spark, "streaming_word_count")
    run_to_end(start_word_counts(book_lines_stream(spark, data_dir), f"{work}/counts", f"{work}/checkpoint"))
    return word_counts(spark, f"{work}/counts")


# Reference SQL (DuckDB): total count of every word of the book lines.
WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(lower(coalesce(value, '')), '(?:^| )([a-z]+)', 1)) AS word FROM book_lines)
GROUP BY word
"""
