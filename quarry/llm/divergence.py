"""How the sources of each language differ in the words they use, and by which words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.components import stored
from quarry.llm.wordarrays import sliced, words

#: A language keeps the terms that stand in so many of its documents.
MIN_DOCS = 3
#: So many terms are reported for each source.
MOST_TERMS = 200
#: Shares are counted in billionths.
UNIT = 10**9
#: Terms are priced in blocks; a block's counts of all sources have about so many cells.
CELLS = 1 << 17
#: What each byte of a text becomes: small letters and bytes beyond ASCII stay, all others part terms.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def _only_letters(texts: pa.Array) -> pa.Array:
    """The texts with capitals A to Z in lower case and blanks for all that parts terms; null is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])  # starts at the buffer's beginning
    _, offsets, data = texts.buffers()
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(_LETTERS[raw]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of every term, and texts with it, by language and source, for one slice after the other."""
    for batch in batches:
        for piece in sliced(batch, "text"):
            found = words(_only_letters(piece.column("text")))
            lang, source = (piece.column(name).dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            kinds = len(found.vocabulary) + 1  # the last one, without letters, stands for the group itself
            by_text, n = np.unique(found.rows() * kinds + found.codes, return_counts=True)
            terms, place = np.unique(group[by_text // kinds] * kinds + by_text % kinds, return_inverse=True)
            groups = np.unique(group)
            uses, docs = (np.append(np.bincount(place, w, len(terms)), np.zeros(len(groups))).astype(np.int64) for w in (n, None))
            at = np.append(terms, groups * kinds + kinds - 1)
            term = pa.concat_arrays([found.vocabulary.cast(pa.string()), pa.array([""])]).take(pa.array(at % kinds))
            group = at // kinds
            columns = [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))), term, pa.array(uses), pa.array(docs)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, term, n, uses) for every kept term, ``uses`` being its (source, n) pairs.

    The term '' is no term: its ``uses`` name all sources of the language.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    slices = texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    merged = slices.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where((F.col("docs") >= MIN_DOCS) | (F.col("term") == "")).drop("docs")


def share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / total), exact for totals below 9 * 10^15: three digits at a time."""
    left, found = counts + 1, 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total)
        found = found * 1000 + digits
    return found + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q)"""
    return (p - q) ** 2 // q


def consed(leaves: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Segment trees over the rows of ``leaves``, in which equal subtrees are one node.

    Returns the root of every row and, from the leaves up, the left and right child of the nodes of
    each level. The number of columns is a power of two.
    """
    nodes, levels = leaves, []
    while nodes.shape[1] > 1:
        n = nodes.max() + 1
        pairs, place = np.unique(nodes[:, ::2] * n + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // n, pairs % n))
        nodes = place.reshape(len(nodes), -1)
    return nodes[:, 0], levels


def leaf_pairs(root: int, others: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Walk down one tree and each of ``others`` together: (other, leaf, other's leaf, times).

    Equal pairs of nodes are followed once, with the number of times they occur.
    """
    other, x, y, times = np.arange(len(others)), np.full(len(others), root), others, np.ones(len(others))
    for left, right in reversed(levels):
        x, y = np.append(left[x], right[x]), np.append(left[y], right[y])
        n = max(x.max(), y.max()) + 1
        pairs, place = np.unique((np.tile(other, 2) * n + x) * n + y, return_inverse=True)
        times = np.bincount(place, np.tile(times, 2))
        other, x, y = pairs // n // n, pairs // n % n, pairs % n
    return other, x, y, times.astype(np.int64)


class Audit:
    """Prices of one language's sources against each other, and the terms that mark each source."""

    def __init__(self, sources: list[str], totals: list[int]):
        """``totals``: each source's tokens plus kept terms, then those of the whole language."""
        self.sources, self.totals = pa.array(sources, pa.string()), np.array(totals, np.int64)
        self.pairs = np.zeros((len(sources), len(sources)), np.int64)
        self.best: list[list[tuple[int, bytes]]] = [[] for _ in sources]

    def add(self, terms: pa.Array, counts: np.ndarray) -> None:
        """Price a block: a column for each term, a row for each source and one for the language."""
        width = 1 << (counts.shape[1] - 1).bit_length()
        padded = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
        values, leaves = np.unique(padded, return_inverse=True)
        leaves = leaves.reshape(padded.shape)
        roots, levels = consed(leaves)
        for a in range(len(self.sources)):
            other, x, y, times = leaf_pairs(roots[a], roots[a + 1 :], levels)  # the last is the language
            term = values[x] >= 0
            other, x, y, times = other[term] + a + 1, x[term], y[term], times[term]
            p, q = share(values[x], self.totals[a]), share(values[y], self.totals[other])
            rival = other < len(self.sources)
            np.add.at(self.pairs[a], other[rival], (excess(p, q) * times)[rival])
            np.add.at(self.pairs[:, a], other[rival], (excess(q, p) * times)[rival])
            marks = ~rival & (p > q) & (values[x] > 0)
            self._keep_best(a, terms, leaves[a], leaves[-1], len(values), (x * len(values) + y)[marks], excess(p, q)[marks])

    def _keep_best(self, a: int, terms: pa.Array, own: np.ndarray, whole: np.ndarray, n: int, pairs: np.ndarray, prices: np.ndarray) -> None:
        """Find the terms whose leaves make the priced pairs, and keep those of the highest prices."""
        if len(self.best[a]) == MOST_TERMS:
            pairs, prices = pairs[enough := prices >= -self.best[a][-1][0]], prices[enough]
        if not len(pairs):
            return
        wanted = (own * n + whole)[: len(terms)]
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        places = np.flatnonzero(pairs[at] == wanted)
        found = zip((-prices[at[places]]).tolist(), terms.take(pa.array(places)).cast(pa.binary()).to_pylist())
        self.best[a] = sorted([*self.best[a], *found])[:MOST_TERMS]

    def rows(self, lang: str) -> pa.RecordBatch:
        """What the blocks add up to: (lang, source, part, item, value)."""
        n, names = len(self.sources), self.sources.to_pylist()
        rows = [(names[a], "pair", names[b], int(self.pairs[a, b])) for a in range(n) for b in range(n) if a != b]
        rows += [(names[a], "term", term.decode(), -price) for a in range(n) for price, term in self.best[a]]
        return pa.RecordBatch.from_pylist([dict(zip(("lang", "source", "part", "item", "value"), (lang, *row))) for row in rows], _PRICED)


_PRICED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", cells: int = CELLS) -> DataFrame:
    """How far each source is from the others of its language, and the terms it uses more than the language.

    Columns: lang, source, part, item, value, rank. Terms are runs of letters A to Z, in lower case,
    and characters beyond ASCII. Part ``pair`` has a row for each other source, part ``term`` one for
    each of the MOST_TERMS most telling terms. The value adds up floor((p - q)^2 / q), p being a
    term's share in the source and q its share in the other one, or in the language. All arithmetic is
    exact. Null texts, languages and sources count as ''; sources without terms take part;
    repeated rows count each; an empty table gives an empty report; other columns don't matter.

    The table of sources goes to every task. The report itself has its size squared.
    """
    spark = docs.sparkSession
    counts = stored(term_counts(docs, text_col, lang_col, source_col), "terms")
    kept = counts.where("term != ''")
    groups = counts.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kinds = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    sources: dict[str, dict[str, int]] = {}
    for r in groups.orderBy("lang", "source").collect():
        sources.setdefault(r.lang, {})[r.source] = r.n + kinds.get(r.lang, 0)
    shared = spark.sparkContext.broadcast((sources, kinds))

    def priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, kinds = shared.value
        lang, audit = None, None
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            borders = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)]
            for start, end in zip(borders, borders[1:]):
                if start == end:
                    continue
                if langs[start] != lang:
                    if audit:
                        yield audit.rows(lang)
                    lang, totals = langs[start], sources[langs[start]]
                    audit = Audit(list(totals), [*totals.values(), sum(totals.values()) - (len(totals) - 1) * kinds[lang]])
                step = max(1, cells // (len(audit.sources) + 1))
                for at in range(start, end, step):
                    block = batch.slice(at, min(step, end - at))
                    uses = block.column("uses")
                    place = np.repeat(np.arange(block.num_rows), pc.list_value_length(uses).to_numpy())
                    source = pc.index_in(uses.flatten().field("source"), audit.sources).to_numpy()
                    table = np.zeros((len(audit.sources) + 1, block.num_rows), np.int64)
                    table[source, place] = uses.flatten().field("n").to_numpy()
                    table[-1] = block.column("n").to_numpy()
                    audit.add(block.column("term"), table)
        if audit:
            yield audit.rows(lang)

    # equal counts side by side make equal subtrees
    blocks = kept.sortWithinPartitions("lang", F.desc("n"))
    found = stored(blocks.mapInArrow(priced, "lang string, source string, part string, item string, value long"), "prices")
    names = groups.select("lang", "source")
    pairs = names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source != item").withColumn("part", F.lit("pair"))
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, "value")
    columns = ["lang", "source", "part", "item", "value"]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = found.where("part = 'term'").select(*columns, rank.alias("rank")).where(F.col("rank") <= MOST_TERMS)
    return pairs.select(*columns, rank.alias("rank")).union(terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of ``documents`` within each language."""
    return source_divergence(load(spark, data_dir, "documents"))
