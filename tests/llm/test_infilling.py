"""Fill-in-the-middle samples against a plain version that joins slices, and exact round trips."""

import hashlib
import random
import re

import pytest

from quarry.llm.infilling import Choice, fill_in_middle, rearranged, restore, restored_text, rotate

DOCS = "doc_id long, text string, id long, output string, n string"


def joined(text, key, choice):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{choice.seed}:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= choice.percent:
        return len(units), "plain", None, None, text or ""
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < choice.suffix_first_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(5)
    pieces = ["a", "é", "\n", "\n\n", "\r\n", "<", "P>", "<S", ">", "😀", " ", "word", "\x00"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(300)]
    return [None, "", "\n", "x", "x\n", "<P>", "a\n<M>b\nc", "no end\nof line", "line\n" * 200_000, "x" * 4_000_000, *made]


@pytest.mark.parametrize("choice", [Choice(), Choice(seed=3, percent=60, suffix_first_percent=20)])
def test_samples_equal_joined_slices_and_restore_exactly(spark, choice):
    texts = dict(enumerate(odd_texts()))
    rows = [(i, text, 1, "clash", "clash") for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[7], rows[7]], DOCS)
    found = restore(fill_in_middle(docs, choice=choice)).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == joined(texts[r.doc_id], r.doc_id, choice)
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_null_ids_and_empty_tables(spark):
    samples = restore(fill_in_middle(spark.createDataFrame([(None, "a\nb\nc")], "doc_id string, text string"))).collect()
    assert [(r.doc_id, r.restored) for r in samples] == [(None, "a\nb\nc")]
    assert restore(fill_in_middle(spark.createDataFrame([], DOCS))).count() == 0


def test_rotation_in_place():
    block = bytearray(b"..abcXY..")
    rotate(block, 2, 5, 7)
    assert block == b"..XYabc.."
    for key in range(200):
        text = "é\n<\nP>\n".encode() * (key % 7)
        _, form, _, _, output = rearranged(text, key, Choice())
        assert restored_text(output, form) == text
