"""The audit of sources against a brute-force version with exact integers. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm import divergence

DOCS = "text string, lang string, source string, term string, n long"


def brute_force(docs, most=200):
    uses, present, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang].add(source)
        uses[lang, source].update(terms)
        present[lang].update(set(terms))
    rows = []
    for lang, sources in groups.items():
        kept = [t for t, n in present[lang].items() if n >= 3]
        counts = {s: {t: uses[lang, s][t] for t in kept} for s in sources}
        counts[None] = {t: sum(counts[s][t] for s in sources) for t in kept}
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in counts.items()}
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(sum(f(share[s][t], share[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(f(share[s][t], share[None][t]), t) for t in kept if counts[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                rows += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < most]
    return rows


def test_report_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcéß😀 ", k=rng.randrange(1, 5))) for _ in range(700)]
    docs = []
    for i in range(600):
        source = rng.choice(["hot", "hot", "s1", "s2", "s3", None])
        shift = 0 if source == "hot" else 200
        words = [vocabulary[min(699, shift + int(rng.expovariate(0.01)))] for _ in range(rng.randrange(60))]
        docs.append((rng.choice([" ", "\n", ", ", "1"]).join(w.upper() if rng.random() < 0.2 else w for w in words), rng.choice(["xx", "yy", None]), source))
    docs += [(None, "xx", "silent"), ("", "only", "one"), ("x y", "few", "a"), ("x", "few", "b"), docs[0], docs[0], ("long " * 900_000, "yy", "s1"), ("q" * 4_000_000, "yy", "s1")]
    found = divergence.source_divergence(spark.createDataFrame([(*d, "clash", 1) for d in docs], DOCS), cells=1 << 8).collect()  # several blocks
    assert sorted(map(tuple, found)) == sorted(brute_force(docs))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_are_exact_for_large_counts():
    rng = random.Random(4)
    for _ in range(500):
        total = rng.randrange(1, 9 * 10**15)
        count = rng.randrange(total)
        assert divergence.share(np.array([count]), np.array([total]))[0] == 1 + 10**9 * (count + 1) // total


def test_equal_subtrees_are_one_node_and_followed_once():
    leaves = np.array([[0, 1] * 512, [0, 0] * 512, [0, 1] * 512])
    roots, levels = divergence.consed(leaves)
    assert roots[0] == roots[2] != roots[1]
    assert all(len(left) <= 2 for left, _ in levels)
    other, x, y, times = divergence.leaf_pairs(roots[0], roots[1:], levels)
    assert list(zip(other, x, y, times)) == [(0, 0, 0, 512), (0, 1, 0, 512), (1, 0, 0, 512), (1, 1, 1, 512)]
