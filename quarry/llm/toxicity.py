"""Toxicity scores from a factorization machine over hashed terms."""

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

from quarry.llm.wordarrays import SLICE_BYTES, mix, sliced, words

#: The model is fitted on about so many labelled texts, drawn by a hash of their ids.
TRAINING_ROWS = 12_000
FACTORS = 4
STEPS = 200
THRESHOLD = 0.3
MIN_TEXTS = 3  # a term counts from so many training texts
MIN_CHI_SQUARE = 10.8


@dataclass
class Model:
    """Weights and factors of the terms whose hashes are ``terms``, in order."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of every text: hashes, and the text of each, in text order.

    Terms are the words in lower case without outer punctuation, and the first four characters
    of longer ones, which inflected and compound words share.
    """
    found = words(texts)
    if not len(found.codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    plain = pc.utf8_trim(pc.utf8_lower(found.vocabulary), characters=".,;:!?\"'()[]{}<>*#$%&|_-")
    own = type(found)(found.starts, found.codes, plain).hashes()
    stem = type(found)(found.starts, found.codes, pc.utf8_slice_codeunits(plain, 0, 4)).hashes() ^ np.uint64(1)
    rows = np.concatenate([found.rows()] * 2)
    hashes = np.concatenate([own[found.codes], stem[found.codes]])
    # one number orders by text, then by term: a slice has far fewer than 2^24 texts
    both = np.unique((rows.astype(np.uint64) << np.uint64(40)) | (mix(hashes) >> np.uint64(24)))
    return both & np.uint64((1 << 40) - 1), (both >> np.uint64(40)).astype(np.int64)


def _sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, column, n) for column in values.T], axis=1)


def _raw(model: Model, places: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores before squashing, and the sums of factors that the gradients need."""
    factors = model.factors[places]
    total = _sums(factors, rows, n)
    pairs = (total**2 - _sums(factors**2, rows, n)).sum(axis=1) / 2
    return model.bias + np.bincount(rows, model.weights[places], n) + pairs, total


def fit(hashes: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> Model:
    """Fit weights and pairwise factors to 0/1 labels by full-batch Adam on the logistic loss.

    Only terms that tell something about the label by themselves take part; their pairs are
    learned through the factors.
    """
    n, positives = len(labels), labels.sum()
    kinds, places = np.unique(hashes, return_inverse=True)
    have, have_1 = np.bincount(places, minlength=len(kinds)), np.bincount(places, labels[rows], len(kinds))
    expected = have * positives / max(n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = (have_1 - expected) ** 2 / (expected * (1 - positives / max(n, 1)) * (1 - have / max(n, 1)))
    use = np.nan_to_num(chi, posinf=1e9) >= MIN_CHI_SQUARE
    use &= have >= MIN_TEXTS
    number = np.cumsum(use) - 1
    some = use[places]
    places, rows = number[places[some]], rows[some]
    rng = np.random.default_rng(7)
    share = np.clip((positives + 1) / (n + 2), 0.01, 0.99)
    model = Model(kinds[use], float(np.log(share / (1 - share))), np.zeros(use.sum()), rng.normal(0, 0.05, (use.sum(), FACTORS)))
    state = [np.zeros(1), np.zeros(1), model.weights * 0, model.weights * 0, model.factors * 0, model.factors * 0]
    for step in range(1, STEPS + 1):
        raw, total = _raw(model, places, rows, n)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / max(n, 1)
        slope_w = np.bincount(places, error[rows], len(model.terms)) + 1e-5 * model.weights
        slope_v = _sums(error[rows, None] * (total[rows] - model.factors[places]), places, len(model.terms)) + 1e-4 * model.factors
        changes = []
        for k, slope in enumerate((error.sum(keepdims=True), slope_w, slope_v)):
            state[2 * k] = 0.9 * state[2 * k] + 0.1 * slope
            state[2 * k + 1] = 0.99 * state[2 * k + 1] + 0.01 * slope**2
            changes.append(0.05 * state[2 * k] / (1 - 0.9**step) / (np.sqrt(state[2 * k + 1] / (1 - 0.99**step)) + 1e-8))
        model.bias -= float(changes[0][0])
        model.weights -= changes[1]
        model.factors -= changes[2]
    return model


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """A score between 0 and 1 for every text; one without known terms gets the bias alone."""
    hashes, rows = terms(texts)
    at = np.minimum(np.searchsorted(model.terms, hashes), max(len(model.terms) - 1, 0))
    known = model.terms[at] == hashes if len(model.terms) else np.zeros(len(hashes), bool)
    return 1 / (1 + np.exp(-np.clip(_raw(model, at[known], rows[known], len(texts))[0], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on about ``training_rows`` labelled texts, all of them if there are fewer.

    The sample is bounded, so one task can hold it. Rows without a label are left out; null
    texts count as empty; of repeated labels the highest counts. Without any labelled text, the
    model scores everything alike.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    share = training_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(known), "id").select(F.xxhash64("id").alias("id"), "label", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "text"):
                hashes, rows = terms(piece.column("text"))
                starts = np.searchsorted(rows, np.arange(piece.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("label"), pa.ListArray.from_arrays(pa.array(starts), pa.array(hashes.view(np.int64)))], ["id", "label", "terms"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("label", pa.int32()), ("terms", pa.list_(pa.int64()))])).sort_by("id").combine_chunks()
        lists = table["terms"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int64()))
        rows = np.repeat(np.arange(table.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(int))
        model = fit(lists.flatten().to_numpy().view(np.uint64), rows, table["label"].to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    sample = texts.mapInArrow(hashed, "id long, label int, terms array<long>")
    return pickle.loads(sample.repartition(1).mapInArrow(fitted, "model binary").first().model)


def scorer(spark: SparkSession, model: Model) -> Callable[[F.Column], F.Column]:
    """A column function: the score of each whole text. The model has a bounded size."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pieces = sliced(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES // 8)
        return pa.array(np.concatenate([np.zeros(0), *(predict(shared.value, piece.column("text")) for piece in pieces)]))

    return score


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted): one row for each row of ``docs``, scored on the whole text.

    Null texts count as empty and get the score of a text that says nothing. Null ids and
    repeated rows are carried along; other columns are left out.
    """
    score = scorer(docs.sparkSession, model)
    scored = docs.select(F.col(id_col), score(F.col(text_col).cast("string")).alias("score"))
    return scored.select(id_col, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def held_out() -> F.Column:
    """A quarter of the documents, by id, never teach the model."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and prediction."""
    docs = load(spark, data_dir, "documents")
    model = train(docs, load(spark, data_dir, "labels").where(~held_out()))
    return toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
