"""Predicting a book's language from its words with a multinomial naive Bayes model.

Training and scoring are DataFrame aggregations and joins:

- word counts per book come from the shared word rule;
- the model is one row per (word, language) seen in training, holding how much the word's
  Laplace-smoothed log probability exceeds that of an unseen word, plus one row per
  language with its log prior and unseen-word log probability;
- a book's score for a language is its prior, plus the number of its in-vocabulary words
  times the unseen log probability, plus the sum over its words of count times excess.

The per-language rows are few (one per label) and are broadcast; no pair of book and
language is formed unless the book uses a word seen with that language.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load, spread
from quarry.plans.words import word_counts_by

log = logging.getLogger(__name__)

# Fraction of labelled books held out to measure accuracy, and the seed of that split.
HOLD_OUT_BUCKETS = 5
SPLIT_SEED = 42
# Books need this many words to take part in the accuracy measurement.
MIN_EVAL_WORDS = 20


def book_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(book_id, word, count) over all book lines, checkpointed to the shared folder.

    Training, evaluation and scoring all read these counts; the checkpoint computes them
    once and cuts the lineage back to the raw lines.
    """
    return word_counts_by(spread(load(spark, data_dir, "book_lines")), "book_id").checkpoint(eager=True)


def train(counts: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the model on (book_id, word, count) of books with a label in (book_id, lang).

    Returns (word_excess: word, lang, excess) and (langs: lang, log_prior, log_unseen).
    """
    labelled = counts.join(labels, "book_id")
    per_word = labelled.groupBy("word", "lang").agg(F.sum("count").alias("c"))
    vocab_size = per_word.select(F.count_distinct("word")).scalar()
    books_total = labels.select(F.count(F.lit(1))).scalar()
    totals = per_word.groupBy("lang").agg(F.sum("c").alias("total"))
    priors = labels.groupBy("lang").agg(F.count(F.lit(1)).alias("books"))
    langs = priors.join(totals, "lang", "left").select(
        "lang",
        F.ln(F.col("books") / books_total).alias("log_prior"),
        (-F.ln(F.coalesce(F.col("total"), F.lit(0)) + vocab_size)).alias("log_unseen"),
    )
    word_excess = per_word.select("word", "lang", F.ln(F.col("c") + 1).alias("excess"))
    return word_excess, langs


def predict(counts: DataFrame, books: DataFrame, word_excess: DataFrame, langs: DataFrame) -> DataFrame:
    """(book_id, predicted_lang) for every book of ``books`` (book_id)."""
    vocab = word_excess.select("word").distinct()
    mine = counts.join(books, "book_id")
    in_vocab = mine.join(vocab, "word", "left_semi").groupBy("book_id").agg(F.sum("count").alias("n"))
    sparse = (
        mine.join(word_excess, "word")
        .groupBy("book_id", "lang")
        .agg(F.sum(F.col("count") * F.col("excess")).alias("extra"))
    )
    extras = sparse.groupBy("book_id").agg(F.map_from_entries(F.collect_list(F.struct("lang", "extra"))).alias("m"))
    # One entry per label, attached to every book as a scalar subquery (no join needed).
    lang_list = langs.select(F.collect_list(F.struct("lang", "log_prior", "log_unseen")).alias("langs")).scalar()
    scored = (
        books.join(in_vocab, "book_id", "left")
        .join(extras, "book_id", "left")
        .withColumn("langs", lang_list)
    )
    scores = F.transform(
        "langs",
        lambda l: F.struct(
            (
                l["log_prior"]
                + F.coalesce(F.col("n"), F.lit(0)) * l["log_unseen"]
                + F.coalesce(F.element_at(F.coalesce(F.col("m"), F.create_map().cast("map<string,double>")), l["lang"]), F.lit(0.0))
            ).alias("score"),
            l["lang"].alias("lang"),
        ),
    )
    return scored.select("book_id", F.array_max(scores)["lang"].alias("predicted_lang"))


def held_out_accuracy(counts: DataFrame, books: DataFrame) -> float:
    """Accuracy on a seeded fifth of the labelled books with enough words, training on the rest."""
    sizes = counts.groupBy("book_id").agg(F.sum("count").alias("words"))
    labelled = (
        books.where(F.col("lang").isNotNull())
        .select("book_id", "lang")
        .join(sizes.where(F.col("words") >= MIN_EVAL_WORDS), "book_id")
        .select("book_id", "lang", (F.pmod(F.xxhash64("book_id", F.lit(SPLIT_SEED)), F.lit(HOLD_OUT_BUCKETS)) == 0).alias("held_out"))
    )
    train_labels = labelled.where(~F.col("held_out")).select("book_id", "lang")
    test = labelled.where(F.col("held_out")).select("book_id", "lang")
    word_excess, langs = train(counts, train_labels)
    pred = predict(counts, test.select("book_id"), word_excess, langs)
    row = pred.join(test, "book_id").agg(
        F.avg((F.col("predicted_lang") == F.col("lang")).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n")
    ).first()
    acc = float(row.acc) if row.n else float("nan")
    log.info("language model held-out accuracy %.4f on %d books", acc, row.n)
    return acc


def book_language_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every book whose language is missing.

    The held-out accuracy of the same method is measured and logged first.
    """
    counts = book_words(spark, data_dir)
    books = load(spark, data_dir, "books")
    held_out_accuracy(counts, books)
    labels = books.where(F.col("lang").isNotNull()).select("book_id", "lang")
    word_excess, langs = train(counts, labels)
    return predict(counts, books.where(F.col("lang").isNull()).select("book_id"), word_excess, langs)


def book_language_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the held-out accuracy of the language model and the number of books it used."""
    acc = held_out_accuracy(book_words(spark, data_dir), load(spark, data_dir, "books"))
    return spark.createDataFrame([(acc,)], "held_out_accuracy double")
