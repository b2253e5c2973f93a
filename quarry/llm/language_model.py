"""Scores of texts under a word-pair model smoothed by deleted interpolation."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.components import stored
from quarry.llm.wordarrays import lower_ascii, mix, sliced, words

SLICE_BYTES = 8 << 20
#: Tokens for each part of the counts; a task sums one part at a time.
PART_TOKENS = 2_000_000
EM_STEPS = 30
#: Steps for each doubling of a probability when the weights are learned.
STEPS = 4
END = pd.util.hash_array(np.array(["\x00end of text"], object), categorize=False)[0]


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(value: pa.Scalar, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(value.as_buffer(), n * np.dtype(kind).itemsize, "zstd"), kind)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word codes, one row for each slice, with the hashes of the slice's words.

    A text's fold is 0 if it is held out, 1 if its counts estimate the probabilities, 2 if they
    teach the weights. The latter have slices of their own.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        weigh = batch.column("fold").to_numpy() == 2
        for own in (False, True):
            for piece in sliced(batch.filter(pa.array(weigh == own)), "text", SLICE_BYTES):
                found = words(lower_ascii(piece.column("text")))
                codes = np.insert(found.codes, found.starts[1:], len(found.vocabulary))  # every text ends with the end token
                starts = found.starts + np.arange(len(found.starts))
                hashes = np.append(found.hashes(), END) if len(found.vocabulary) else np.array([END])
                columns = {
                    "slice": pa.array([number]),
                    "weigh": pa.array([own]),
                    "tokens": pa.array([len(codes)]),
                    "ids": pa.array([piece.column("id").to_pylist()], pa.list_(pa.int64())),
                    "folds": pa.array([piece.column("fold").to_pylist()], pa.list_(pa.int32())),
                    "starts": pa.array([starts.tolist()], pa.list_(pa.int64())),
                    "codes": pa.array([_packed(codes.astype("<i4"))], pa.binary()),
                    "hashes": pa.array([hashes.astype("<u8").tobytes()], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)
                number += 1


class Slice(NamedTuple):
    """Tokens of a slice. ``pairs`` has the hashes of its distinct word pairs in order, and
    ``pair`` the place of each token's pair in it. The end token stands before a text."""

    folds: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    before: np.ndarray
    hashes: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Slice]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            folds, starts = (row.column(name).flatten().to_numpy() for name in ("folds", "starts"))
            codes = _unpacked(row.column("codes")[0], "<i4", starts[-1])
            hashes = np.frombuffer(row.column("hashes")[0].as_buffer(), "<u8")
            before = np.empty_like(codes)
            before[1:] = codes[:-1]
            before[starts[:-1]] = codes[-1]
            pairs, pair = np.unique(mix(hashes)[before] + hashes[codes], return_inverse=True)
            yield row, Slice(folds, starts, codes, before, hashes, pairs, pair)
            pa.default_memory_pool().release_unused()


def _counted(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The counts of each slice's words and pairs, in order of their hashes, cut into ``parts``
    ranges of hashes. Words have the parts from 0, pairs those from ``parts``."""
    for row, s in _slices(batches):
        learned = np.repeat(s.folds, np.diff(s.starts)) > 0
        order = np.argsort(s.hashes)
        counts = np.bincount(s.codes[learned], minlength=len(s.hashes))[order], np.bincount(s.pair[learned], minlength=len(s.pairs))
        for first, keys, n in zip((0, parts), (s.hashes[order], s.pairs), counts):
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
            spans = list(zip(cuts[:-1], cuts[1:]))
            same = lambda name: pa.array(row.column(name).to_pylist() * len(spans))
            columns = [pa.array(first + part[cuts[:-1]]), same("slice"), same("weigh"), pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([_packed(n[a:b].astype("<i4")) for a, b in spans], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "slice", "weigh", "keys", "n"])


def _summed(group: pa.Table) -> pa.Table:
    """Sum one part over all slices, and give each slice the sums of its own keys, in its order.

    The sums are those of the texts that estimate the probabilities, then those of all. The
    first row has the number of tokens and of different keys for both.
    """
    keys = [np.frombuffer(x.as_buffer(), "<u8") for x in group["keys"].combine_chunks()]
    sizes = np.array([len(x) for x in keys])
    n = np.concatenate([_unpacked(x, "<i4", size) for x, size in zip(group["n"].combine_chunks(), sizes)])
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    weigh = np.repeat(group["weigh"].to_numpy(), sizes)
    sums = np.stack([np.bincount(place, n * ~weigh), np.bincount(place, n)]).astype("<i8")
    ends = np.cumsum(sizes)
    own = [_packed(sums[:, place[end - size : end]]) for end, size in zip(ends, sizes)]
    totals = [[*sums.sum(axis=1).tolist(), *(sums > 0).sum(axis=1).tolist()]] + [None] * (len(own) - 1)
    return pa.table({"slice": group["slice"], "part": group["part"], "size": pa.array(sizes), "sums": pa.array(own, pa.binary()), "totals": pa.array(totals, pa.list_(pa.int64()))})


def _with_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Slice, np.ndarray, np.ndarray]]:
    """Slices with the sums of their words, by code, and of their pairs, by place."""
    for row, s in _slices(batches):
        parts = row.column("known").flatten()
        order = np.argsort(parts.field("part").to_numpy())
        sizes, sums = parts.field("size").to_numpy(), parts.field("sums")
        found = np.concatenate([_unpacked(sums[int(i)], "<i8", 2 * sizes[i]).reshape(2, -1) for i in order], axis=1)
        have = np.empty((2, len(s.hashes)), np.int64)
        have[:, np.argsort(s.hashes)] = found[:, : len(s.hashes)]
        yield row, s, have, found[:, len(s.hashes) :]


def bits(counts: np.ndarray) -> np.ndarray:
    """How many binary digits each count has; 0 for 0."""
    return np.frexp(counts.astype(float))[1].astype(np.int64)


def learned_weights(buckets: np.ndarray, pair: np.ndarray, word: np.ndarray, uniform: float, n: np.ndarray) -> np.ndarray:
    """Shares of the pair, word and uniform estimates for each bucket of contexts, by
    expectation-maximisation.

    Each entry stands for ``n`` tokens of texts that the estimates haven't seen, with the
    probabilities that they give. A context never seen (bucket 0) tells nothing.
    """
    weights = np.tile([0.5, 0.4, 0.1], (64, 1))
    given = np.stack([pair, word, np.full(len(pair), uniform)], axis=1)
    for _ in range(EM_STEPS):
        parts = weights[buckets] * given
        parts *= (n / parts.sum(axis=1))[:, None]
        total = np.stack([np.bincount(buckets, column, 64) for column in parts.T], axis=1)
        total = total + [0.5, 0.4, 0.1]  # one more token, so that no weight is ever zero
        weights = total / total.sum(axis=1, keepdims=True)
    weights[0, 0] = 0
    weights[0] /= weights[0].sum()
    return weights


def language_model_scores(docs: DataFrame, held_out: F.Column, weigh: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row for each row.

    The model learns from the texts for which ``held_out`` is false. It counts every word and
    every pair of neighbouring words in them. A token's probability mixes how often the word
    follows the one before, how often it occurs at all, and a uniform share; the weights depend
    on the frequency of the word before. They are learned on the texts that ``weigh`` picks,
    with the counts of the others. ``score`` is the log10 probability of the whole text, its end
    included. ``base_score`` is that of single words with one added to every count.

    Words are cut at ASCII white space, A to Z lowered, and told apart by a 64-bit hash, as are
    pairs. Null texts count as empty: they have the end token only. Null ids and repeated rows
    are carried along and counted. Each text is coded once. Each slice of texts sends a pair
    once, with its count, and gets back the sum over all slices.
    """
    spark = docs.sparkSession
    fold = F.when(held_out, 0).when(weigh, 2).otherwise(1)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), fold.alias("fold"))
    slices = stored(texts.mapInArrow(_coded, "slice long, weigh boolean, tokens long, ids array<long>, folds array<int>, starts array<long>, codes binary, hashes binary"), "slices")
    tokens = slices.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // PART_TOKENS + 1)
    counts = slices.mapInArrow(lambda batches: _counted(batches, parts), "part long, slice long, weigh boolean, keys binary, n binary")
    sums = stored(counts.groupBy("part").applyInArrow(_summed, "slice long, part long, size long, sums binary, totals array<long>"), "sums")
    of_words = sums.where(F.col("part") < parts).agg(*[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(4)]).first()

    known = sums.groupBy("slice").agg(F.collect_list(F.struct("part", "size", "sums")).alias("known"))
    ready = slices.join(known, "slice")
    weights = _weights(ready.where("weigh"), of_words[0], of_words[2])
    scored = ready.mapInArrow(lambda batches: _scored(batches, weights, of_words[1], of_words[3]), "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)


def _weights(ready: DataFrame, tokens: int, kinds: int) -> np.ndarray:
    """Learn the weights from a histogram of the probabilities, whose size doesn't grow with the texts."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, s, have, pairs in _with_sums(batches):
            after, together, single = have[0][s.before], pairs[0][s.pair], have[0][s.codes]
            step = lambda part, whole: np.where(part > 0, np.rint(-STEPS * np.log2(np.maximum(part, 1) / np.maximum(whole, 1))) + 1, 0).astype(np.int64)
            found, n = np.unique((bits(after) << 20) + (step(together, after) << 10) + step(single, tokens), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

    table = ready.mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cell, n = table["cell"].to_numpy(), table["n"].to_numpy()
    chance = lambda step: np.where(step > 0, 2.0 ** ((1 - step) / STEPS), 0)
    return learned_weights(cell >> 20, chance(cell >> 10 & 1023), chance(cell & 1023), 1 / (kinds + 1), n)


def _scored(batches: Iterator[pa.RecordBatch], weights: np.ndarray, tokens: int, kinds: int) -> Iterator[pa.RecordBatch]:
    for row, s, have, pairs in _with_sums(batches):
        count, after = have[1][s.codes], have[1][s.before]
        pair, word, uniform = weights[bits(have[1])].T
        chance = pair[s.before] * pairs[1][s.pair] / np.maximum(after, 1) + word[s.before] * count / max(tokens, 1) + uniform[s.before] / (kinds + 1)
        base = np.log10((count + 1) / (tokens + kinds + 1))
        added = lambda values: pa.array(np.add.reduceat(values, s.starts[:-1]))
        yield pa.RecordBatch.from_arrays(
            [row.column("ids").flatten(), pa.array(s.folds == 0), pa.array(np.diff(s.starts)), added((count > 0).astype(np.int64)), pa.array(np.full(len(s.folds), tokens)), added(base), added(np.log10(chance))],
            ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; one in seven, by id, teaches nothing."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7))
    return language_model_scores(load(spark, data_dir, "documents"), fold == 2, fold == 3)
