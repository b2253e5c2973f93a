"""Texts as integer arrays: words of an Arrow column, coded and hashed with numpy.

A word is a run of characters other than the blank and the control characters 9 to 13. The
functions run inside tasks, on slices whose size is bounded by ``sliced``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class Words:
    """The words of n texts: ``codes[starts[i]:starts[i + 1]]`` index ``vocabulary`` for text i."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word of the vocabulary, the same in every process."""
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def sliced(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``most`` bytes of text; a longer text is a piece alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to
        pa.default_memory_pool().release_unused()  # workers outlive their tasks and would keep it


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A to Z only."""
    return pc.ascii_lower(texts)


def words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat = lists.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    counts = np.concatenate(([0], np.cumsum(full, dtype=np.int64)))
    starts = counts[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(starts, coded.indices.to_numpy().astype(np.int64), coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of the splitmix generator)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text of each, in text order.

    A text with fewer words, but at least one, gives the hash of its whole word sequence.
    """
    hashes = found.hashes()[found.codes] if len(found.codes) else np.zeros(0, np.uint64)
    lengths = np.diff(found.starts)
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    left = found.starts[1:].repeat(lengths) - np.arange(n)  # words from here to the text's end
    short = lengths.repeat(lengths) < size
    first = np.zeros(n, bool)
    first[found.starts[:-1][lengths > 0]] = True
    for k in range(size):
        there = left > k
        step = np.zeros(n, np.uint64)
        step[: n - k] = hashes[k:]
        rolled = np.where(there, mix(rolled + np.uint64(0x9E3779B97F4A7C15)) + step, rolled)
    keep = (left >= size) | (short & first)
    return mix(rolled[keep]), found.rows()[keep]
