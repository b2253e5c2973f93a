"""Quality rules for texts, tried in the order that rejects most for the least work."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.wordarrays import mix, sliced, words

#: Rows on which costs and selectivities are estimated. They decide the order only, no verdict.
SAMPLE_ROWS = 200


class Text:
    """Measures of one text, each computed when first asked for."""

    def __init__(self, text: str, codes: np.ndarray, sizes: np.ndarray):
        self.text, self.codes, self.sizes = text, codes, sizes
        self.n_words = len(codes)

    @cached_property
    def word_chars(self) -> int:
        return int(self.sizes.sum())

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\n\v\f\r")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of three words that the text holds twice or more."""
        if self.n_words < 4:
            return 0
        a, b, c = self.codes[:-2], self.codes[1:-1], self.codes[2:]
        runs = mix(mix(a.astype(np.uint64)) * np.uint64(3) + mix(b.astype(np.uint64) + np.uint64(1 << 32)) * np.uint64(5) + c.astype(np.uint64))
        order = np.argsort(runs, kind="stable")
        same = runs[order][1:] == runs[order][:-1]
        again = np.zeros(self.n_words, bool)
        at = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            again[at + k] = True
        return int(again.sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 5 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured_texts(texts: pa.Array) -> list[Text]:
    """One ``Text`` for each value; null counts as empty."""
    found = words(texts)
    sizes = pc.utf8_length(found.vocabulary).to_numpy(zero_copy_only=False)[found.codes] if len(found.codes) else found.codes
    return [Text(text or "", found.codes[a:b], sizes[a:b]) for text, a, b in zip(texts.to_pylist(), found.starts[:-1], found.starts[1:])]


def ordered_rules(sample: Sequence[str | None], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Sort rules by the share of the sample that they reject per second of work, highest first."""
    gains = {}
    for rule in rules:
        texts = measured_texts(pa.array(sample, pa.string()))  # anew, so no rule profits from what another has measured
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, texts))
        gains[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(id, ``measures``, kept, rejected_by): one row for each row of ``docs``.

    A text is kept if no rule rejects it. The rules run as a cascade: the first one that rejects
    ends the work on a text. Their order follows costs and selectivities measured on a few rows;
    it decides which rule is named in ``rejected_by``, never what is kept. ``measures`` names
    what to report of every text, rejected or not; leave it empty to save the work.

    Null texts count as empty. Null ids and repeated rows are carried along; other columns are
    left out. An empty table gives an empty table.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    order = ordered_rules([row.text for row in texts.select("text").take(SAMPLE_ROWS)], rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "text"):
                found = measured_texts(piece.column("text"))
                rejected_by = pa.array([next((rule.name for rule in order if rule.rejects(text)), None) for text in found], pa.string())
                numbers = [pa.array([getattr(text, name) for text in found], pa.int64()) for name in measures]
                yield pa.RecordBatch.from_arrays([piece.column("id"), *numbers, rejected_by.is_null(), rejected_by], ["id", *measures, "kept", "rejected_by"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, ", ".join([f"id {kind}", *(f"{name} long" for name in measures), "kept boolean", "rejected_by string"])).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return quality(load(spark, data_dir, "documents")).select("doc_id", *MEASURES, base_failed.alias("base_failed"), "kept", "rejected_by")
