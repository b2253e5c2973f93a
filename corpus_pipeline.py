"""From raw documents to token ids for training, stage by stage.

``run`` applies the stages to the ``documents`` table below a data folder. Each stage gets what
its predecessor kept, written as Parquet in the shared folder, so a stopped run loses one stage
at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load
from quarry.llm import bpe, decontamination, lines, neardup, toxicity
from quarry.llm.components import stored


def unused(name: str, docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name.

    Stages tell rows apart by it, so that rows without an id, of one id or quite equal get decisions
    of their own. The rows are stored, so that a repeated task can't number them anew.
    """
    name = unused("_row", docs)
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` doesn't find toxic."""
    model = toxicity.train(docs, load(spark, data_dir, "labels"))
    return docs.where(toxicity.scorer(spark, model)(docs.text) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier row holds; those left with nothing go."""
    rows, row = numbered(docs)
    return lines.without_repeated_lines(rows, row).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first in the table, of each group of near copies."""
    rows, row = numbered(docs)
    copies = neardup.near_duplicates(rows, row).where(F.col(row) != F.col("component_id")).select(row)
    return rows.join(stored(copies, "copies"), row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    name = unused("_key", docs)
    keyed = docs.withColumn(name, F.struct("doc_id", F.xxhash64("text")))  # ids may be missing or repeated
    found = decontamination.contamination(keyed, load(spark, data_dir, "benchmark"), name).select(name).distinct()
    return keyed.join(stored(found, "contaminated"), name, "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of every document, and the text they decode to."""
    return bpe.encode(docs, decoded_col="decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the tokens of what is left."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
