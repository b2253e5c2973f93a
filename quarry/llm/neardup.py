"""Near-duplicate documents: circulant MinHash signatures, banding and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.components import components, stored
from quarry.llm.wordarrays import lower_ascii, mix, shingles, sliced, words

SLOTS = 1 << 20
BANDS = 20
ROWS = 6
#: Bits of the marks that bound how much two sets differ.
MARK_BITS = 512
#: Rounds that compare every member of a bucket with one central member only.
CENTRE_ROUNDS = 2


@lru_cache(maxsize=1)
def _permutations(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two permutations of the slots. Row p of the second is what slot p gets under
    ``width`` successive circular shifts."""
    rng = np.random.default_rng(20_240_229)
    first = rng.permutation(SLOTS)
    second = rng.permutation(SLOTS).astype(np.uint32)
    ring = np.concatenate([second, second[: width - 1]])
    return first, np.lib.stride_tricks.sliding_window_view(ring, width)


def signature(hashes: np.ndarray, width: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of a set of 64-bit hashes.

    One permutation scatters the elements over the slots; coordinate k is the smallest value
    that the other one, shifted k places, gives to any of them.
    """
    first, shifted = _permutations(width)
    slots = first[(hashes % np.uint64(SLOTS)).astype(np.int64)]
    out = np.full(width, SLOTS, np.uint32)
    for at in range(0, len(slots), 4096):
        np.minimum(out, shifted[slots[at : at + 4096]].min(axis=0), out=out)
    return out


def _sets(piece: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text: hashes in order, and where each text's begin."""
    hashes, rows = shingles(words(lower_ascii(piece.column("text"))), size)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(piece.num_rows + 1))


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    powers = (np.uint64(0x100000001B3) ** np.arange(ROWS, dtype=np.uint64)).astype(np.uint64)
    for batch in batches:
        for piece in sliced(batch, "text"):
            hashes, starts = _sets(piece, size)
            keys = np.zeros((piece.num_rows, 2), np.uint64)
            bands = []
            for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                if a == b:
                    bands.append(None)
                    continue
                own = hashes[a:b]
                keys[i] = mix(own).sum(), mix(own ^ np.uint64(0x5555555555555555)).sum()
                rows = signature(own).reshape(BANDS, ROWS).astype(np.uint64)
                bands.append(mix((mix(rows) * powers).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(starts).astype(np.int64)), pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n", "key1", "key2", "bands"],
            )


def _marks(hashes: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """For every text, which of ``MARK_BITS`` remainders an odd number of its shingles has.

    An element that only one of two sets holds changes one bit, so the marks of two sets never
    differ in more bits than the sets in elements.
    """
    n, words_each = len(starts) - 1, MARK_BITS // 64
    places = np.repeat(np.arange(n), np.diff(starts)) * MARK_BITS + (mix(hashes) % np.uint64(MARK_BITS)).astype(np.int64)
    odd = (np.bincount(places, minlength=n * MARK_BITS) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * words_each), pa.array(np.packbits(odd).view(np.int64)))


def _listed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in sliced(batch, "text"):
            hashes, starts = _sets(piece, size)
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(np.diff(starts).astype(np.int64)), _marks(hashes, starts), lists], ["id", "n", "marks", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are alike: (id, n_shingles, component_id).

    Two documents are linked if 100 times the size of the intersection of their sets is at
    least ``percent`` times the size of their union. Words are cut at ASCII white space and
    compared with A to Z lowered. ``component_id`` is the smallest id that links lead to, the
    row's own included.

    1. Every text gets a circulant MinHash signature, cut into bands. Texts with equal sets
       become one, so copies cost nothing from here on.
    2. Texts that agree in a band are candidates. In every bucket all members are compared with
       a central one first; afterwards only members of different components are compared, and
       only where the shingles that nobody else has, and marks of 512 bits that bound how much
       two sets differ, leave room for a link. A large group of near copies thus costs about as
       many full comparisons as it has members and links between components.
    3. Links count only once confirmed on the full sets.

    A text with fewer words than a shingle has its whole word sequence as its one shingle. Null
    texts and texts without words have none and are linked with nothing. Rows without an id are
    left out; rows that repeat an id count once (of different texts, one is taken). Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    signed = stored(
        texts.mapInArrow(lambda b: _signed(b, shingle_words), "id long, n long, key1 long, key2 long, bands array<long>").dropDuplicates(["id"]),
        "signed",
    )
    by_set = ["key1", "key2", "n"]
    alike = signed.where("n > 0").groupBy(*by_set).agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"))
    banded = alike.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    buckets = stored(banded.join(shared.select("band"), "band"), "buckets")
    sets = stored(
        texts.join(buckets.select("id").distinct(), "id", "left_semi").mapInArrow(lambda b: _listed(b, shingle_words), "id long, n long, marks array<long>, shingles array<long>").dropDuplicates(["id"]),
        "sets",
    )
    found = _linked(buckets, sets, percent)
    classes = alike.select(*by_set, F.col("id").alias("node")).join(found, "node", "left")
    classes = classes.select(*by_set, F.coalesce("component_id", "node").alias("component_id"))
    return signed.join(classes, by_set, "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _linked(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component_id) of the members of ``buckets`` that have a confirmed link."""
    owners = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("owners"))
    own = owners.where("owners = 1").groupBy("id").agg(F.count("*").alias("own"))
    # common: the most shingles that a text can share with any other
    sizes = stored(sets.select("id", "n").join(own, "id", "left").select("id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")), "sizes")
    members = stored(buckets.join(sizes, "id").where(F.expr(f"100 * common >= {percent} * n")), "members")
    room = F.expr(f"100 * least(l.common, r.common) >= {percent} * (l.n + r.n - least(l.common, r.common))")
    differ = " + ".join(f"bit_count(l.marks[{i}] ^ r.marks[{i}])" for i in range(MARK_BITS // 64))
    alike = F.expr(f"{100 + percent} * ({differ}) <= {100 - percent} * (l.n + r.n)")
    confirmed, found = None, None
    for turn in range(CENTRE_ROUNDS + 1):
        left = members if found is None else members.join(found.withColumnRenamed("node", "id"), "id", "left")
        left = left.withColumn("component", F.coalesce("component_id", "id") if found is not None else F.col("id"))
        several = left.groupBy("band").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 != c2")
        left = stored(left.join(several.select("band"), "band").select("band", "id", "n", "common", "component"), "open")
        if turn < CENTRE_ROUNDS:
            # the member with the smallest share of own shingles, later the best one outside the smallest component
            outside = left if turn == 0 else left.join(several, "band").where("component != c1")
            right = outside.groupBy("band").agg(F.min_by(F.struct("id", "n", "common", "component"), F.struct(F.expr("(n - common) / n"), "id")).alias("m")).select("band", "m.*")
            pairs = left.alias("l").join(right.alias("r"), "band").where(F.expr("l.component != r.component") & room)
        else:
            left = left.join(sets.select("id", "marks"), "id")
            pairs = left.alias("l").join(left.alias("r"), "band").where(F.expr("l.id < r.id and l.component != r.component") & room & alike)
        pairs = pairs.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()
        one, two = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"s_{x}")) for x in "ab")
        both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("s_a", "s_b")))
        links = both.where(F.expr(f"100 * common >= {percent} * (n_a + n_b - common)")).select("a", "b")
        confirmed = stored(links if confirmed is None else links.union(confirmed), "confirmed")
        found = stored(components(confirmed), "components")
    return found


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among the documents, by three-word shingles and a Jaccard
    similarity of 0.85: doc_id, n_shingles, component_id and whether the document is kept (the
    smallest id of its group)."""
    found = near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
