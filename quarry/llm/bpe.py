"""Byte-pair encoding and decoding of whole texts with a public tokenizer's vocabulary."""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.wordarrays import sliced

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces whose ids a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Pieces of up to so many bytes are merged side by side, longer ones alone.
SHORT = 32
#: How many short pieces are merged side by side; their trees then fit a core's cache.
TOGETHER = 4096
SLICE_BYTES = 2 << 20


def _byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return {b: chr(b) if b in seen else chr(next(spare)) for b in range(256)}


#: Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the blank before it, or white space. No piece crosses the border of such a chunk.
CHUNK = f" ?[^{SPACE}]++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]++"


@lru_cache(maxsize=1)
def _piece_pattern() -> re.Pattern[str]:
    """What a byte-level vocabulary treats as one piece; merges never cross pieces.

    Letters and digits are those of Unicode, listed as ranges because ``re`` has no class for them.
    """
    kinds = {"L": [], "N": []}
    for kind, same in groupby(range(sys.maxunicode + 1), key=lambda c: unicodedata.category(chr(c))[0]):
        if kind in kinds:
            first, *_, last = [*(same := list(same)), same[-1]]
            kinds[kind].append(f"{re.escape(chr(first))}-{re.escape(chr(last))}")
    letters, digits = "".join(kinds["L"]), "".join(kinds["N"])
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]++| ?[{digits}]++| ?[^{SPACE}{letters}{digits}]++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]++")


class PairTree:
    """Segment tree over the ranks of adjacent pairs of one piece.

    Every node holds the least (rank, place) below it, as one number, so the root is the
    leftmost pair of the lowest rank. A merge changes three leaves at most, each in a
    logarithmic number of steps.
    """

    def __init__(self, ranks: list[int | None]):
        self.width = width = 1 << max(0, len(ranks) - 1).bit_length()
        self.none = none = 1 << 62
        leaves = [none if r is None else r * width + i for i, r in enumerate(ranks)]
        self.nodes = nodes = [none] * width + leaves + [none] * (width - len(leaves))
        for at in range(width - 1, 0, -1):
            left, right = nodes[2 * at], nodes[2 * at + 1]
            nodes[at] = left if left < right else right

    def lowest(self) -> int | None:
        """The place of the next merge, or None."""
        root = self.nodes[1]
        return None if root == self.none else root % self.width

    def update(self, place: int, rank: int | None) -> None:
        nodes, at = self.nodes, self.width + place
        nodes[at] = self.none if rank is None else rank * self.width + place
        while at > 1:
            at >>= 1
            left, right = nodes[2 * at], nodes[2 * at + 1]
            least = left if left < right else right
            if nodes[at] == least:
                break
            nodes[at] = least


class PairForest:
    """The trees of many short pieces, updated side by side: row i belongs to piece i."""

    def __init__(self, ranks: np.ndarray, none: int):
        self.width, self.none = ranks.shape[1], none
        self.nodes = np.full((len(ranks), 2 * self.width), none, np.int32)
        self.nodes[:, self.width :] = np.where(ranks < none, ranks * self.width + np.arange(self.width), none)
        for at in range(self.width - 1, 0, -1):
            self.nodes[:, at] = np.minimum(self.nodes[:, 2 * at], self.nodes[:, 2 * at + 1])

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of ``rows``, those that have a merge left, with its place and rank."""
        roots = self.nodes[rows, 1]
        rows, roots = rows[left := roots < self.none], roots[left]
        return rows, roots % self.width, roots // self.width

    def update(self, rows: np.ndarray, places: np.ndarray, ranks: np.ndarray) -> None:
        at = places + self.width
        self.nodes[rows, at] = np.where(ranks < self.none, ranks * self.width + places, self.none)
        for _ in range(self.width.bit_length() - 1):
            least = np.minimum(self.nodes[rows, at], self.nodes[rows, at ^ 1])
            at >>= 1
            self.nodes[rows, at] = least


class Pieces(dict):
    """Piece or chunk of text -> its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        described = json.loads(vocabulary)
        ids, special = described["model"]["vocab"], described["added_tokens"]
        characters = _byte_characters()
        self.of_byte = [ids[characters[b]] for b in range(256)]
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in reversed(list(enumerate(merges)))}
        pairs = np.array([[a << 32 | b, *found] for (a, b), found in self.merges.items()], np.int64).reshape(-1, 3)
        self.pairs, self.pair_ranks, _ = pairs[np.argsort(pairs[:, 0])].T
        self.result = np.zeros(len(merges), np.int64)
        self.result[pairs[:, 1]] = pairs[:, 2]
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in special}
        self.cut = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if special else None
        self.piece, self.chunk = _piece_pattern(), re.compile(CHUNK)

    def learn(self, chunks: set[str]) -> None:
        """Find the ids of chunks not seen before."""
        if len(self) + len(chunks) > REMEMBERED:
            self.clear()
        cut = {chunk: self.piece.findall(chunk) for chunk in chunks if chunk not in self}
        new = [(piece, piece.encode()) for piece in {piece for pieces in cut.values() for piece in pieces} if piece not in self]
        for width in (8, 16, SHORT):
            short = [x for x in new if width // 2 < len(x[1]) <= width or len(x[1]) <= width == 8]
            for at in range(0, len(short), TOGETHER):
                some = short[at : at + TOGETHER]
                self.update(zip((x[0] for x in some), self.merged_together([x[1] for x in some], width)))
        for piece, raw in new:
            if len(raw) > SHORT:
                self[piece] = np.array(self.merged([self.of_byte[b] for b in raw]), "<u4").tobytes()
        self.update({chunk: b"".join(map(self.__getitem__, pieces)) for chunk, pieces in cut.items() if len(pieces) > 1})

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; the number of merges for pairs that are never merged."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], len(self.result) * SHORT)

    def merged_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """``merged`` for many short pieces at once, packed."""
        n, end, none = len(pieces), width, len(self.result) * SHORT  # column ``end`` stands for "no neighbour": id -1, in no pair
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        lengths = np.array([len(p) for p in pieces])[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :end] = np.where(np.arange(width) < lengths, np.array(self.of_byte)[raw], -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.append(np.arange(-1, width - 1), 0), (n, 1))
        before[:, 0] = end
        ranks = np.full((n, end), none, np.int64)
        row, place = np.nonzero(np.arange(width) < lengths - 1)
        ranks[row, place] = self.ranks(symbols[row, place], symbols[row, place + 1])
        forest, rows = PairForest(ranks, none), np.arange(n)
        while True:
            rows, at, rank = forest.lowest(rows)
            if not len(rows):
                break
            gone = after[rows, at]
            right, left = np.minimum(after[rows, gone], end), before[rows, at]
            symbols[rows, at] = self.result[rank]
            symbols[rows, gone] = -1
            after[rows, at], before[rows, right] = right, at
            forest.update(rows, gone, np.full(len(rows), forest.none))
            forest.update(rows, at, self.ranks(symbols[rows, at], symbols[rows, right]))
            inner = left < end
            forest.update(rows[inner], left[inner], self.ranks(symbols[rows, left], symbols[rows, at])[inner])
        alive = symbols[:, :end] >= 0
        packed, ends = symbols[:, :end][alive].astype("<u4").tobytes(), np.cumsum(alive.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until none can be merged."""
        n, merges = len(symbols), self.merges
        if n < 2:
            return symbols
        tree = PairTree([merges[p][0] if (p := (symbols[i], symbols[i + 1])) in merges else None for i in range(n - 1)])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (at := tree.lowest()) is not None:
            gone = after[at]
            symbols[at] = merges[symbols[at], symbols[gone]][1]
            symbols[gone] = -1
            after[at] = after[gone]
            if gone < n - 1:
                tree.update(gone, None)
            if after[at] < n:
                before[after[at]] = at
                tree.update(at, merges.get((symbols[at], symbols[after[at]]), (None,))[0])
            else:
                tree.update(at, None)
            if (left := before[at]) >= 0:
                tree.update(left, merges.get((symbols[left], symbols[at]), (None,))[0])
        return [s for s in symbols if s >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        parts = [[part if i % 2 else self.chunk.findall(part) for i, part in enumerate(self.cut.split(text) if self.cut else [text])] for text in texts]
        self.learn({chunk for text in parts for part in text[::2] for chunk in part})
        return [b"".join(self.special[part] if i % 2 else b"".join(map(self.__getitem__, part)) for i, part in enumerate(text)) for text in parts]


@lru_cache(maxsize=1)
def _pieces(vocabulary: str) -> Pieces:
    return Pieces(vocabulary)


@lru_cache(maxsize=1)
def _token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for; all that decoding needs of a vocabulary."""
    described = json.loads(vocabulary)
    ids, special = described["model"]["vocab"], described["added_tokens"]
    back = {c: b for b, c in _byte_characters().items()}
    found = [b""] * (1 + max([*ids.values(), *(t["id"] for t in special)]))
    for token, i in ids.items():
        found[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
    for t in special:
        found[t["id"]] = t["content"].encode()
    return found


def _text(ids: bytes, bytes_of: list[bytes]) -> str:
    """The text of packed ids."""
    return b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _vocabulary(spark: SparkSession, path: str | None):
    """The vocabulary file (a few MB, whatever the data), sent once to each executor."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None, decoded_col: str | None = None) -> DataFrame:
    """Token ids of every whole text: (id, n_tokens, ids), one row for each row of ``docs``.

    ``ids`` packs the ids as little-endian unsigned 32-bit integers. Each text is cut into
    pieces; within a piece a segment tree finds merge after merge. Special tokens in a text are
    recognised. Null and empty texts have no tokens; null ids and repeated rows are carried
    along; other columns are left out. ``vocabulary_path`` is a tokenizer description in JSON
    with byte-level BPE, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    ``decoded_col`` names a further column for what ``decode`` would give, found in the same pass.
    """
    vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocabulary.value)
        for batch in batches:
            for piece in sliced(batch, "text", SLICE_BYTES):
                ids = pieces.encode([text or "" for text in piece.column("text").to_pylist()])
                columns = {"id": piece.column("id"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
                if decoded_col:
                    columns["decoded"] = pa.array([_text(x, _token_bytes(vocabulary.value)) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(run, f"id {kind}, n_tokens long, ids binary{', decoded string' if decoded_col else ''}")
    return found.withColumnsRenamed({"id": id_col, "decoded": decoded_col or "decoded"})


def decode(tokens: DataFrame, ids_col: str = "ids", vocabulary_path: str | None = None) -> DataFrame:
    """Add the column ``decoded``: the text of the packed ids, special tokens included.

    Bytes that are not UTF-8, which cannot arise from encoded whole texts, become U+FFFD. Null
    ids give a null text.
    """
    vocabulary = _vocabulary(tokens.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def text(packed: pa.Array) -> pa.Array:
        bytes_of = _token_bytes(vocabulary.value)
        return pa.array([None if ids is None else _text(ids, bytes_of) for ids in (x.as_py() for x in packed)], pa.string())

    return tokens.withColumn("decoded", text(F.col(ids_col)))


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the text that comes back."""
    return decode(encode(docs)).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the decoded text."""
    return round_trip(load(spark, data_dir, "documents"))
