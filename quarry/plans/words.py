"""Word and line analytics over book text.

The flagship job ranks the words of a corpus: lines are read as one text relation, split
into words by the word rule of ``quarry.functions.text``, counted with a partial aggregate
(frequent words are pre-combined on every executor) and cut to a top-k without a full sort.
The other jobs in this module reuse the same word stream: per-book and per-language rankings,
vocabulary sizes, document frequencies, TF-IDF, bigrams and approximate statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import bounded_broadcast, load, spread
from quarry.functions import text as T
from quarry.operators.relational import average_by, count_by, top_k, top_k_per_group
from quarry.operators.sequence import running_sum

# ---------------------------------------------------------------------------------------
# DataFrame transforms
# ---------------------------------------------------------------------------------------


def words(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, in column ``word``; ``keep`` columns are carried along."""
    return lines.select(*keep, F.explode(T.line_words(col)).alias("word"))


def top_words(lines: DataFrame, col: str = "value", k: int = 10) -> DataFrame:
    """The ``k`` most frequent words with their counts, ties by word ascending."""
    counts = count_by(words(lines, col), "word")
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)


def word_counts_by(lines: DataFrame, key: str, col: str = "value") -> DataFrame:
    """Occurrences per (key, word)."""
    return count_by(words(lines, col, keep=(key,)), [key, "word"])


def ranked_words(counts: DataFrame, group: str, k: int) -> DataFrame:
    """Top ``k`` words of every group from (group, word, count) rows."""
    ranked = top_k_per_group(
        counts, [group], [F.col("count").desc(), F.col("word").asc()], k, salt=F.xxhash64("word")
    )
    return ranked.select(group, "rank", "word", "count")


def text_lines(docs: DataFrame, col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut texts into lines at every line feed and carriage return."""
    return docs.select(*keep, F.explode(T.physical_lines(col)).alias("value"))


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book lines, spread over all cores for tokenizing (see ``quarry.context.spread``)."""
    return spread(load(spark, data_dir, "book_lines"))


def book_langs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(book_id, lang) of every book, broadcast when its size is bounded."""
    return bounded_broadcast(load(spark, data_dir, "books").select("book_id", "lang"))


# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of the whole book corpus."""
    lines = book_lines(spark, data_dir).select("value")
    return top_words(lines, "value", 10)


def corpus_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word ranking over the documents corpus; texts are cut into lines first."""
    lines = text_lines(spread(load(spark, data_dir, "documents").select("text")), "text")
    return top_words(lines, "value", 10)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of space-separated pieces of every line."""
    bl = load(spark, data_dir, "book_lines")
    return bl.select("book_id", "line_no", T.piece_count("value").alias("pieces"))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated piece of every line, with its 0-based position."""
    bl = load(spark, data_dir, "book_lines")
    return bl.select(
        "book_id", "line_no", F.posexplode(T.split_tokens("value")).alias("pos", "piece")
    ).select("book_id", "line_no", F.col("pos").cast("int").alias("pos"), "piece")


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line lower-cased with the Unicode default mapping."""
    bl = load(spark, data_dir, "book_lines")
    return bl.select("book_id", "line_no", F.lower("value").alias("value_lower"))


def extract_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading a-z run of every piece, without lower-casing."""
    bl = load(spark, data_dir, "book_lines")
    pieces = bl.select("book_id", "line_no", F.posexplode(T.split_tokens("value")).alias("pos", "piece"))
    return pieces.select(
        "book_id", "line_no", F.col("pos").cast("int").alias("pos"), T.leading_letters("piece").alias("word")
    )


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line lengths in code points and in UTF-8 bytes."""
    bl = load(spark, data_dir, "book_lines")
    return bl.select(
        "book_id", "line_no", T.char_count("value").alias("n_chars"), T.byte_count("value").alias("n_bytes")
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per book."""
    return count_by(load(spark, data_dir, "book_lines"), "book_id", "lines")


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line length in code points per book, null lines ignored."""
    bl = load(spark, data_dir, "book_lines")
    return average_by(bl, "book_id", T.char_count("value"), "avg_chars")


def top_k_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten books with the most lines, ties by book_id."""
    lines = count_by(load(spark, data_dir, "book_lines"), "book_id", "lines")
    return top_k(lines, [F.col("lines").desc(), F.col("book_id").asc()], 10)


def line_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts, null and blank lines, longest and mean line per book."""
    bl = load(spark, data_dir, "book_lines")
    n = T.char_count("value")
    return bl.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").isNull()).alias("null_lines"),
        F.count_if(F.coalesce(T.is_blank("value"), F.lit(False))).alias("blank_lines"),
        F.max(n).alias("max_chars"),
        F.avg(n).alias("mean_chars"),
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines (exact text) that occur in at least two books."""
    bl = load(spark, data_dir, "book_lines").select("book_id", "value")
    kept = bl.where(F.col("value").isNotNull() & ~T.is_blank("value"))
    per_book = kept.groupBy("value", "book_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_book.groupBy("value")
        .agg(F.count(F.lit(1)).alias("books"), F.sum("n").alias("occurrences"))
        .where(F.col("books") >= 2)
    )


def word_frequency_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of every book."""
    counts = word_counts_by(book_lines(spark, data_dir), "book_id")
    return ranked_words(counts, "book_id", 10)


def book_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences and distinct words per book; books without words give zeros."""
    counts = word_counts_by(book_lines(spark, data_dir), "book_id")
    per_book = counts.groupBy("book_id").agg(
        F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )
    books = load(spark, data_dir, "books").select("book_id")
    return books.join(per_book, "book_id", "left").select(
        "book_id",
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word: books that use it and its total occurrences."""
    counts = word_counts_by(book_lines(spark, data_dir), "book_id")
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"), F.sum("count").alias("occurrences"))


def tfidf_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words of each book with the highest term frequency times inverse document frequency.

    The (book, word, count) table feeds four branches, so it is computed once and
    checkpointed to the shared folder.
    """
    counts = word_counts_by(book_lines(spark, data_dir), "book_id").checkpoint(eager=True)
    book_totals = counts.groupBy("book_id").agg(F.sum("count").alias("book_words"))
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_books = book_totals.select(F.count(F.lit(1))).scalar()
    scored = (
        counts.join(book_totals, "book_id")
        .join(doc_freq, "word")
        .select(
            "book_id",
            "word",
            ((F.col("count") / F.col("book_words")) * F.ln(n_books / F.col("df"))).alias("score"),
        )
    )
    ranked = top_k_per_group(
        scored, ["book_id"], [F.col("score").desc(), F.col("word").asc()], 5, salt=F.xxhash64("word")
    )
    return ranked.select("book_id", "rank", "word", "score")


def bigram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent pairs of neighbouring words within a line."""
    bl = book_lines(spark, data_dir).select(T.line_words("value").alias("w"))
    pairs = bl.select(
        F.explode(
            F.expr(
                "transform(slice(w, 1, greatest(size(w) - 1, 0)),"
                " (x, i) -> named_struct('first', x, 'second', w[i + 1]))"
            )
        ).alias("p")
    ).select("p.first", "p.second")
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("first").asc(), F.col("second").asc()], 20)


def words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of every book language (null language is one group)."""
    per_book = word_counts_by(book_lines(spark, data_dir), "book_id")
    per_lang = (
        per_book.join(book_langs(spark, data_dir), "book_id", "left")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    return ranked_words(per_lang, "lang", 10)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per book language, from a HyperLogLog++ sketch per group."""
    bl = book_lines(spark, data_dir).select("book_id", "value")
    w = words(bl, "value", keep=("book_id",)).join(book_langs(spark, data_dir), "book_id", "left")
    return w.groupBy("lang").agg(
        F.approx_count_distinct("word", rsd=0.005).cast("double").alias("distinct_words_estimate")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least a thousandth of all word occurrences, with their counts.

    Word counts come from a partial aggregate, so the counts reported are exact; the total
    is a scalar subquery over the same counts.
    """
    counts = count_by(words(book_lines(spark, data_dir), "value"), "word")
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(0.001)).select(
        "word", F.col("count").cast("double").alias("estimated_count")
    )


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line length per book language.

    Lengths are first counted per (book, length), which bounds the rows per language by the
    number of distinct lengths; the quantiles are then read off the cumulative length
    histogram of each language, so they are exact.
    """
    bl = load(spark, data_dir, "book_lines").where(F.col("value").isNotNull())
    hist = bl.groupBy("book_id", T.char_count("value").alias("len")).agg(F.count(F.lit(1)).alias("n"))
    per_lang = (
        hist.join(book_langs(spark, data_dir), "book_id", "left")
        .groupBy("lang", "len")
        .agg(F.sum("n").alias("n"))
    )
    out = histogram_quantiles(per_lang, "lang", "len", "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "lines")
    return out.select("lang", "lines", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def histogram_quantiles(
    hist: DataFrame, group: str, value: str, weight: str, qs: dict[str, float], count_alias: str
) -> DataFrame:
    """Exact quantiles from (group, value, weight) histogram rows.

    For each q the result is the value at the nearest rank to q * n (at least 1, at most n)
    in ascending order: the smallest value whose cumulative weight reaches that rank. The
    cumulative weights come from ``running_sum``, which keeps a group with very many
    distinct values spread over several tasks; null groups are a group of their own.
    """
    # The histogram is small and read several times below; compute it once.
    hist = hist.checkpoint(eager=True)
    totals = bounded_broadcast(hist.groupBy(group).agg(F.sum(weight).alias("_n")).withColumnRenamed(group, "_g"))
    cum = running_sum(hist, [group], [value], weight, "_cum")
    j = cum.join(totals, F.col(group).eqNullSafe(F.col("_g")))
    aggs = [F.first("_n").alias(count_alias)]
    for name, q in qs.items():
        rank = F.greatest(F.lit(1), F.least(F.col("_n"), F.round(F.col("_n") * F.lit(q))))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return j.groupBy(group).agg(*aggs).select(
        group, F.col(count_alias).cast("bigint").alias(count_alias), *[F.col(n).alias(n) for n in qs]
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result is fixed
# ---------------------------------------------------------------------------------------

_WORDS_CTE = """words AS (
    SELECT book_id, unnest(regexp_extract_all(lower(coalesce(value, '')), '(?:^| )([a-z]+)', 1)) AS word
    FROM book_lines)"""

WORD_FREQUENCY_SQL = f"""
WITH {_WORDS_CTE}
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

CORPUS_WORD_FREQUENCY_SQL = """
WITH lines AS (SELECT unnest(regexp_split_to_array(text, '[\\r\\n]')) AS value FROM documents),
words AS (SELECT unnest(regexp_extract_all(lower(coalesce(value, '')), '(?:^| )([a-z]+)', 1)) AS word FROM lines)
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word ORDER BY count DESC, word LIMIT 10
"""

SPLIT_TOKENS_SQL = """
SELECT book_id, line_no, (length(value) - length(replace(value, ' ', '')) + 1)::INTEGER AS pieces FROM book_lines
"""

EXPLODE_TOKENS_SQL = """
SELECT book_id, line_no, (generate_subscripts(string_split(value, ' '), 1) - 1)::INTEGER AS pos,
       unnest(string_split(value, ' ')) AS piece
FROM book_lines WHERE value IS NOT NULL
"""

EXTRACT_WORD_SQL = """
WITH p AS (
    SELECT book_id, line_no, (generate_subscripts(string_split(value, ' '), 1) - 1)::INTEGER AS pos,
           unnest(string_split(value, ' ')) AS piece
    FROM book_lines WHERE value IS NOT NULL)
SELECT book_id, line_no, pos, regexp_extract(piece, '^[a-z]+', 0) AS word FROM p
"""

PROJECT_ALIAS_SQL = """
SELECT book_id, line_no, length(value)::INTEGER AS n_chars, octet_length(encode(value))::INTEGER AS n_bytes
FROM book_lines
"""

GROUP_COUNT_SQL = "SELECT book_id, count(*)::BIGINT AS lines FROM book_lines GROUP BY book_id"

GROUP_AVG_SQL = "SELECT book_id, avg(length(value))::DOUBLE AS avg_chars FROM book_lines GROUP BY book_id"

TOP_K_BOOKS_SQL = """
SELECT book_id, count(*)::BIGINT AS lines FROM book_lines GROUP BY book_id ORDER BY lines DESC, book_id LIMIT 10
"""

LINE_LENGTH_STATS_SQL = """
SELECT book_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE regexp_full_match(value, '\\s*'))::BIGINT AS blank_lines,
       max(length(value))::INTEGER AS max_chars, avg(length(value))::DOUBLE AS mean_chars
FROM book_lines GROUP BY book_id
"""

DUPLICATE_LINES_SQL = """
SELECT value, count(DISTINCT book_id)::BIGINT AS books, count(*)::BIGINT AS occurrences
FROM book_lines WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\\s*')
GROUP BY value HAVING count(DISTINCT book_id) >= 2
"""

WORD_FREQUENCY_BY_BOOK_SQL = f"""
WITH {_WORDS_CTE},
c AS (SELECT book_id, word, count(*)::BIGINT AS count FROM words GROUP BY book_id, word),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY count DESC, word)::INTEGER AS rank FROM c)
SELECT book_id, rank, word, count FROM r WHERE rank <= 10
"""

BOOK_VOCABULARY_SIZE_SQL = f"""
WITH {_WORDS_CTE},
c AS (SELECT book_id, count(*) AS words, count(DISTINCT word) AS distinct_words FROM words GROUP BY book_id)
SELECT b.book_id, coalesce(c.words, 0)::BIGINT AS words, coalesce(c.distinct_words, 0)::BIGINT AS distinct_words
FROM books b LEFT JOIN c ON b.book_id = c.book_id
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_WORDS_CTE}
SELECT word, count(DISTINCT book_id)::BIGINT AS books, count(*)::BIGINT AS occurrences FROM words GROUP BY word
"""

BIGRAM_FREQUENCY_SQL = """
WITH w AS (SELECT regexp_extract_all(lower(coalesce(value, '')), '(?:^| )([a-z]+)', 1) AS w FROM book_lines),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM w, range(1, len(w)) AS t(i))
SELECT first, second, count(*)::BIGINT AS count FROM p GROUP BY first, second
ORDER BY count DESC, first, second LIMIT 20
"""

WORDS_PER_LANGUAGE_SQL = f"""
WITH {_WORDS_CTE},
c AS (SELECT b.lang, w.word, count(*)::BIGINT AS count FROM words w LEFT JOIN books b ON w.book_id = b.book_id
      GROUP BY b.lang, w.word),
r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY count DESC, word)::INTEGER AS rank FROM c)
SELECT lang, rank, word, count FROM r WHERE rank <= 10
"""
