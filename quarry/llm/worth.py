"""Which texts are worth keeping, learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.wordarrays import SLICE_BYTES, sliced, words

#: The model is fitted on about so many trusted texts and as many unlabelled ones, drawn by a hash of their ids.
TRAINING_ROWS = 12_000
STEPS = 300
THRESHOLD = 0.3
#: A word shape counts by itself if it is one of so many shapes of the most training texts, and in 20 at least.
MOST_SHAPES, MIN_TEXTS = 500, 20
#: Shapes of so many characters tell words apart.
SHAPE = 6
#: Two further traits of a text, beside the shapes of its words.
SAME_AGAIN, RARE = np.uint64(1), np.uint64(2)


@dataclass
class Model:
    """Weights of the traits ``traits``, in order, and the share of good texts it assumes."""

    traits: np.ndarray
    bias: float
    weights: np.ndarray
    prior: float


def traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a text looks like: hashed traits, the text of each, and the share of words that have it.

    The traits are the shapes of its words, in which ``a``, ``A`` and ``0`` stand for runs of small
    letters, capitals and digits, and whether a word equals the one before. Nothing depends on the
    language or the words themselves.
    """
    found = words(texts)
    if not len(found.codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)
    shapes = found.vocabulary
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    coded = pc.utf8_slice_codeunits(shapes, 0, SHAPE).dictionary_encode()
    kinds = type(found)(found.starts, found.codes, coded.dictionary).hashes() | np.uint64(4)
    rows, shape = found.rows(), coded.indices.to_numpy()[found.codes].astype(np.int64)
    again = np.flatnonzero((found.codes[1:] == found.codes[:-1]) & (rows[1:] == rows[:-1])) + 1
    kinds, n = np.append(kinds, SAME_AGAIN), len(kinds) + 1
    both, counts = np.unique(np.concatenate([rows * n + shape, rows[again] * n + n - 1]), return_counts=True)
    return kinds[both % n], both // n, counts / np.diff(found.starts)[both // n]


def _columns(known: np.ndarray, found: np.ndarray, rows: np.ndarray, shares: np.ndarray, n: int) -> np.ndarray:
    """One line per text: the root of the share of every known trait; shapes that aren't known count together."""
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    at = np.where(known[at] == found, at, np.searchsorted(known, RARE))
    return np.sqrt(np.bincount(rows * len(known) + at, shares, n * len(known)).reshape(n, len(known)))


def _descend(good: np.ndarray, other: np.ndarray, prior: float | None) -> tuple[float, np.ndarray]:
    """Bias and weights with the least logistic risk, by full-batch Adam.

    With ``prior``, the share of good texts among ``other``, the risk of bad texts is that of
    ``other`` less that of its good part. Where overfitting makes this difference negative, a step
    goes back up instead. Without it, ``other`` counts as bad throughout.
    """
    good, other = (np.column_stack([np.ones(len(x)), x]) for x in (good, other))
    weights = np.zeros(good.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        g, u = good @ weights, other @ weights
        as_good = -good.T @ (1 / (1 + np.exp(np.clip(g, -30, 30)))) / len(good)
        as_bad = other.T @ (1 / (1 + np.exp(-np.clip(u, -30, 30)))) / len(other)
        if prior is None:
            slope = as_good + as_bad
        else:
            risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
            as_bad -= prior * good.T @ (1 / (1 + np.exp(-np.clip(g, -30, 30)))) / len(good)
            slope = prior * as_good + as_bad if risk >= 0 else -as_bad
        slope[1:] += 1e-4 * weights[1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(weights[0]), weights[1:]


def class_prior(good: np.ndarray, other: np.ndarray) -> float:
    """Estimate the share of good texts among ``other`` from the scores of both.

    Above any score, ``other`` holds at least its good part. So the share is at most the ratio of the
    two tails, and about equal to it where few bad texts score as high. A margin for chance keeps tails of
    few texts from deciding.
    """
    steps = np.unique(good)
    tail_good = 1 - np.searchsorted(np.sort(good), steps) / len(good)
    tail_other = 1 - np.searchsorted(np.sort(other), steps) / len(other)
    margin = 1 / np.sqrt(len(good)) + 1 / np.sqrt(len(other))
    best = np.argmin((tail_other + margin) / tail_good)
    return float(np.clip(tail_other[best] / tail_good[best], 0.01, 0.99))


def fit(found: np.ndarray, rows: np.ndarray, shares: np.ndarray, trusted: np.ndarray) -> Model:
    """Fit a model to traits of texts, of which some are ``trusted`` and all others unlabelled."""
    kinds, texts = np.unique(found, return_counts=True)
    common = np.argsort(-texts, kind="stable")[:MOST_SHAPES]
    known = np.unique(np.append(kinds[common[texts[common] >= MIN_TEXTS]], [SAME_AGAIN, RARE]))
    table = _columns(known, found, rows, shares, len(trusted))
    good, other = table[trusted], table[~trusted]
    if not len(good) or not len(other):
        return Model(known, 0.0, np.zeros(len(known)), 0.5)
    bias, weights = _descend(good[::2], other[::2], None)  # the other halves tell the prior
    prior = class_prior(good[len(good) > 1 :: 2] @ weights, other[len(other) > 1 :: 2] @ weights)
    return Model(known, *_descend(good, other, prior), prior)


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """A score between 0 and 1 for every text; one without words gets the bias alone."""
    raw = _columns(model.traits, *traits(texts), len(texts)) @ model.weights + model.bias
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on about ``training_rows`` texts labelled 1 and as many texts of any kind, all if there are fewer.

    Labels other than 1 are never looked at: what isn't trusted counts as unlabelled. Of repeated
    labels the highest counts. Texts without an id don't teach; null texts count as empty. The
    sample is bounded, so one task can hold its traits. If one of the two kinds is missing, the model
    scores everything alike.
    """

    def drawn(rows: int) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < min(1_000_000, training_rows * 1_000_000 // max(rows, 1))

    trusted = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
    trusted = F.broadcast(trusted.where(drawn(trusted.count())).withColumn("trusted", F.lit(True)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    roles = F.array_compact(F.array(F.col("trusted"), F.when(drawn(docs.count()), False)))  # a trusted text may be drawn as unlabelled, too
    sample = texts.join(trusted, "id", "left").select(F.xxhash64("id").alias("id"), F.explode(roles).alias("trusted"), "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "text"):
                found, rows, shares = traits(piece.column("text"))
                starts = pa.array(np.searchsorted(rows, np.arange(piece.num_rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(starts, pa.array(values)) for values in (found.view(np.int64), shares)]
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("trusted"), *lists], ["id", "trusted", "traits", "shares"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("id", pa.int64()), ("trusted", pa.bool_()), ("traits", pa.list_(pa.int64())), ("shares", pa.list_(pa.float64()))])
        table = pa.Table.from_batches([pa.RecordBatch.from_arrays(batch.columns, schema=kinds) for batch in batches], kinds).sort_by([("id", "ascending"), ("trusted", "ascending")])
        rows = np.repeat(np.arange(table.num_rows), pc.list_value_length(table["traits"]).to_numpy())
        found, shares = (pc.list_flatten(table[name]).to_numpy() for name in ("traits", "shares"))
        model = fit(found.view(np.uint64), rows, shares, table["trusted"].to_numpy().astype(bool))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    kinds = "id long, trusted boolean, traits array<long>, shares array<double>"
    return pickle.loads(sample.mapInArrow(described, kinds).repartition(1).mapInArrow(fitted, "model binary").first().model)


def scorer(spark: SparkSession, model: Model) -> Callable[[F.Column], F.Column]:
    """A column function: the score of each whole text. The model has a bounded size."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pieces = sliced(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES // 8)
        return pa.array(np.concatenate([np.zeros(0), *(predict(shared.value, piece.column("text")) for piece in pieces)]))

    return score


def worth(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted): one row for each row of ``docs``, scored on the whole text.

    A higher score means that the text is likelier good. Null texts count as empty and get the
    score of a text that says nothing. Null ids and repeated rows are carried along; other columns
    are left out.
    """
    scored = docs.select(F.col(id_col), scorer(docs.sparkSession, model)(F.col(text_col).cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out() -> F.Column:
    """A fifth of the documents, by id, never teach the model."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def document_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and prediction."""
    docs = load(spark, data_dir, "documents")
    model = train(docs.where(~held_out()), load(spark, data_dir, "labels").where(~held_out()))
    return worth(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
