"""Statistics of the whole book corpus, kept up to date as books arrive.

Each day's books are summarised once, in one stored row with two sketches: one that estimates how
many different words there are, and one for quantiles of line lengths. Sketches of several days merge
into the sketch of all their books, so earlier books are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import bounded_broadcast, load, path_exists, scratch_dir
from quarry.functions import text as T

DAY = "books bigint, lines bigint, words binary, lengths binary, day date"
# Sizes of the sketches: estimates of distinct words lie within about 0.5%, ranks within 0.2%.
WORDS_LOG_SIZE, LENGTHS_SIZE = 16, 2000


def add_days(books: DataFrame, lines: DataFrame, stats_dir: str) -> None:
    """Summarise the books of every day that ``stats_dir`` doesn't hold yet.

    A book arrives on the date of its ``added_at`` with all its lines. Days that are already there are
    left as they are, so loading one twice changes nothing; days may come in any order.
    """
    spark = books.sparkSession
    new = books.select("book_id", F.to_date("added_at").alias("day"))
    if path_exists(spark, stats_dir):
        new = new.join(F.broadcast(daily_statistics(spark, stats_dir).select("day")), "day", "left_anti")  # one row per day
    held = lines.join(bounded_broadcast(new), "book_id").select("day", "value")
    counted = held.groupBy("day").agg(F.count("*").alias("lines"), F.kll_sketch_agg_bigint(F.length("value").cast("long"), LENGTHS_SIZE).alias("lengths"))
    words = held.select("day", F.explode(T.line_words("value")).alias("word")).groupBy("day").agg(F.hll_sketch_agg("word", WORDS_LOG_SIZE).alias("words"))
    days = new.groupBy("day").agg(F.count("*").alias("books")).join(counted, "day", "left").join(words, "day", "left")
    days = days.select("books", F.coalesce("lines", F.lit(0)).alias("lines"), "words", "lengths", "day")
    days.write.mode("append").partitionBy("day").parquet(stats_dir)


def daily_statistics(spark: SparkSession, stats_dir: str) -> DataFrame:
    """The stored row of each day: its books and lines, and the sketches of its words and line lengths."""
    return spark.read.schema(DAY).parquet(stats_dir)


def statistics_upto(days: DataFrame) -> DataFrame:
    """For each day, figures of all books up to then, merged from the stored days alone.

    There is one small row per day, so one task merges them in order.
    """
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.select(
        "day",
        F.sum("books").over(upto).alias("books"),
        F.sum("lines").over(upto).alias("lines"),
        F.hll_union_agg("words").over(upto).alias("words"),
        F.kll_merge_agg_bigint("lengths", LENGTHS_SIZE).over(upto).alias("lengths"),
    )
    some = F.kll_sketch_get_n_bigint("lengths") > 0
    quantile = lambda q: F.when(some, F.kll_sketch_get_quantile_bigint("lengths", F.lit(q))).cast("int")
    return merged.select(
        "day", "books", "lines",
        F.coalesce(F.hll_sketch_estimate("words"), F.lit(0)).cast("double").alias("distinct_words_estimate"),
        quantile(0.5).alias("p50_length"),
        quantile(0.99).alias("p99_length"),
    )


def corpus_statistics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books, lines, distinct words and line lengths of the corpus as of each day on which books came."""
    stats = scratch_dir(spark, "corpus_statistics")
    add_days(load(spark, data_dir, "books"), load(spark, data_dir, "book_lines"), stats)
    return statistics_upto(daily_statistics(spark, stats))
