"""Scores, rules and secrets of whole tables against plain versions. All texts, credentials included,
are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import language_model, quality, secrets

DOCS = "doc_id long, text string, n_words string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}


def made_texts():
    rng = random.Random(8)
    pieces = ["password: ", "API_key='", "Token=", "AKIA", "ABCDEF0123456789XY", "0123456789abcdef", "secret", " = ", "é", "😀", "\n", "\n\n", " ", "\t", "word", "Word", "a b c", "#*$", "|", "\x1c", "\xa0", "x" * 12]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(400)]
    texts += [" ".join(rng.choices(["the", "of", "rare%d" % i, "end"], k=rng.randrange(40, 90))) for i in range(100)]
    return [None, "", " \n", "token=" + "k" * 900_000, "same words " * 20_000, *texts, texts[3], texts[3]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder whose documents are ``made_texts``."""
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(made_texts())], DOCS).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(frame):
    rows = {r.doc_id: r for r in frame.collect()}
    assert len(rows) == len(made_texts())
    return rows


def test_word_counts_behind_the_scores(spark, folder):
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None] for i, text in enumerate(made_texts())}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, words in tokens.items() if i not in held_out for w in words)
    total, kinds = sum(counts.values()), len(counts)
    for i, r in rows_of(language_model.document_scores(spark, folder)).items():
        base = sum(n * math.log10((counts[w] + 1) / (total + kinds + 1)) for w, n in Counter(tokens[i]).items())
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held_out, len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_tables_without_texts_to_learn_from(spark, tmp_path):
    for n in (0, 1, 3):
        path = str(tmp_path / str(n))
        spark.createDataFrame([(i, "a b", "", "") for i in range(n)], DOCS).write.parquet(f"{path}/documents.parquet")
        rows = language_model.document_scores(spark, path).collect()
        assert len(rows) == n and all(math.isfinite(r.score) for r in rows)


def test_measures_of_the_quality_rules(spark, folder):
    for i, r in rows_of(quality.document_quality(spark, folder)).items():
        text = made_texts()[i] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures, i
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert r.base_failed == failed and not (failed and r.kept)


def test_spans_of_secrets(spark, folder):
    for i, r in rows_of(secrets.document_secrets(spark, folder)).items():
        found = []
        for place, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
            spans = [m.span() for m in pattern.finditer(made_texts()[i] or "") if len(m[group]) >= least]
            assert getattr(r, f"n_{kind}") == len(spans), (i, kind)
            found += [(start, place, f"{kind}:{start}:{end}") for start, end in spans]
        base = [span for _, _, span in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(","))
