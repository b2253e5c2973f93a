"""Fill-in-the-middle samples: a text's middle part moved behind its suffix, and back again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.wordarrays import sliced

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)


@dataclass(frozen=True)
class Choice:
    """How texts are drawn: ``percent`` of them are rearranged, and of these ``suffix_first_percent``
    start with the suffix. ``seed`` and a text's id decide everything else."""

    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50

    def draws(self, key: object) -> tuple[int, ...]:
        """Four numbers for a text's two cuts, whether it is rearranged, and its form."""
        digest = hashlib.sha256(f"{self.seed}:{'' if key is None else key}".encode()).digest()
        return tuple(int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4))


def rotate(block: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange ``block[start:cut]`` and ``block[cut:end]`` in place: reverse both, then the whole."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        block[a:b] = block[a:b][::-1]


def line_end(text: bytes, lines: int, at: int = 0) -> int:
    """Where the next ``lines`` lines from ``at`` on end; a line includes its line feed."""
    for _ in range(lines):
        at = text.find(b"\n", at) + 1
        if not at:
            return len(text)
    return at


def characters(text: bytes | bytearray) -> int:
    """Code points of UTF-8 bytes."""
    return len(text.decode("utf-8", "replace"))


def rearranged(text: bytes, key: object, choice: Choice) -> tuple[int, str, int | None, int | None, bytes]:
    """(lines, form, characters of the prefix, of the middle, output) of one text."""
    lines = text.count(b"\n") + (not text.endswith(b"\n") if text else 0)
    one, other, whether, form = choice.draws(key)
    if not text or any(mark in text for mark in SENTINELS) or whether % 100 >= choice.percent:
        return lines, "plain", None, None, text
    before, upto = sorted((one % (lines + 1), other % (lines + 1)))
    first = line_end(text, before)
    second = line_end(text, upto - before, first)
    block = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):  # from the back, so that places stay right
        block[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    suffix_first = form % 100 < choice.suffix_first_percent
    rotate(block, 0 if suffix_first else middle, suffix, len(block))
    return lines, "spm" if suffix_first else "psm", characters(text[:first]), characters(text[first:second]), bytes(block)


def restored_text(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` turned into ``output``: the rotation undone, sentinels removed.

    Rearranged texts hold each sentinel once, because texts with a sentinel stay plain.
    """
    if form == "plain":
        return output
    block = bytearray(output)
    start = 0 if form == "spm" else block.index(SUFFIX)
    rotate(block, start, block.index(PREFIX if form == "spm" else MIDDLE), len(block))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = block.index(mark)
        del block[at : at + len(mark)]
    return bytes(block)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", choice: Choice = Choice()) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output): one row for each row of ``docs``.

    A text of ``n`` lines is cut at two line borders drawn from its id. Form ``psm`` holds
    prefix, suffix, middle, form ``spm`` suffix, prefix, middle, each behind its sentinel. Texts
    that are empty, hold a sentinel or aren't drawn stay ``plain``, without cuts. Null texts
    count as empty; null ids all draw alike; repeated rows are carried along; other columns are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "text"):
                rows = [rearranged(text or b"", key, choice) for key, text in zip(piece.column("key").to_pylist(), piece.column("text").to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary())]
                yield pa.RecordBatch.from_arrays([piece.column("id"), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).cast("string").cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", id_col)


def restore(samples: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """Add the column ``restored``: the text from which ``fill_in_middle`` made the output."""

    @F.arrow_udf("binary")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restored_text(output, form) for output, form in zip(outputs.to_pylist(), forms.to_pylist())], pa.binary())

    return samples.withColumn("restored", back(F.col(output_col).cast("binary"), F.col(form_col)).cast("string"))


def document_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with hashes of its output and of the text restored from it."""
    samples = restore(fill_in_middle(load(spark, data_dir, "documents")))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
