"""Near-equal lines across documents, found by a segment-partition edit join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.components import components, stored

#: Lines are alike if so many inserted, deleted or replaced characters turn one into the other.
EDITS = 2
#: Shorter lines are alike only if they are equal: a few edits would turn one into any other.
MIN_CHARS = 20
#: Letters whose numbers in two lines, each kept in three bits, tell most pairs apart.
LETTERS = "abcdefghijklmnoprstuw"


def _segments(length: str, edits: int) -> list[tuple[str, str]]:
    """Start and size, as SQL, of the edits + 1 segments of a line of a given length."""
    parts = edits + 1
    starts = [f"({length} * {i} div {parts})" for i in range(parts + 1)]
    return [(a, f"({b} - {a})") for a, b in zip(starts[:-1], starts[1:])]


def segment_keys(line: str = "line", length: str = "n", edits: int = EDITS) -> tuple[Column, list[int]]:
    """The keys under which a line looks for others, and which of them it is indexed under.

    Of two lines within ``edits``, the longer one holds a whole segment of the shorter one,
    moved by as many places as there are edits before it. So a line looks up, for every length
    from its own down to ``edits`` less, the substrings at the places a segment can have moved
    to. The keys hold the length and the number of the segment.
    """
    own, probes = [], []
    for fewer in range(edits + 1):
        shorter = f"({length} - {fewer})"
        for i, (start, size) in enumerate(_segments(shorter, edits)):
            low, high = max(-i, fewer - (edits - i)), min(i, fewer + edits - i)
            for move in range(low, high + 1):
                key = f"xxhash64({shorter}, {i}, substring({line}, {start} + {move + 1}, {size}))"
                if fewer == move == 0:
                    own.append(len(probes))
                probes.append(key)
    return F.expr(f"array({', '.join(probes)})"), own


def edit_distance(one: str, two: str, edits: int = EDITS) -> Column:
    """Edit distance of two text columns, exact up to ``edits`` and larger beyond.

    Only the diagonal band that ``edits`` leaves open is computed, one column of the table at a
    time: the differences between its cells are bits of one number, so a column takes a few
    bit operations. Texts whose lengths differ by more than ``edits`` aren't allowed.
    """
    width = 2 * edits + 1
    full = (1 << width) - 1

    def column(state: Column, match: Column) -> Column:
        up, down = state["up"], state["down"]  # where a cell is one more or less than the cell above
        level = ((match.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(match).bitwiseOR(down).bitwiseAND(F.lit(full))
        more = down.bitwiseOR(F.bitwise_not(level.bitwiseOR(up))).bitwiseAND(F.lit(full))
        less, moved = level.bitwiseAND(up), F.shiftright(level, 1)
        return F.struct(
            less.bitwiseOR(F.bitwise_not(moved.bitwiseOR(more))).bitwiseAND(F.lit(full)).cast("long").alias("up"),
            moved.bitwiseAND(more).cast("long").alias("down"),
            (state["corner"] + 1 - F.shiftright(level, 2 * edits)).cast("long").alias("corner"),
        )

    def distance(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        same = lambda char, j: sum((F.when(F.get(a, j + (k - edits)) == char, 1 << k).otherwise(0) for k in range(width)), F.lit(0)).cast("long")
        start = F.struct(F.lit(full & ~((1 << edits) - 1)).cast("long").alias("up"), F.lit(0).cast("long").alias("down"), F.lit(edits).cast("long").alias("corner"))
        # from the last cell of the band back up to the cell of both whole texts
        below = F.lit(1 << 2 * edits) - F.pow(F.lit(2), F.size(a) - F.size(b) + edits).cast("long")
        back = lambda s: s["corner"] - F.bit_count(s["up"].bitwiseAND(below)) + F.bit_count(s["down"].bitwiseAND(below))
        return F.aggregate(F.transform(b, same), start, column, back)

    # the one-element array gives the split texts a name, so they are split once
    return F.transform(F.array(F.struct(F.split(one, "").alias("a"), F.split(two, "").alias("b"))), distance)[0]


def mostly_intact(one: str, two: str, edits: int = EDITS) -> Column:
    """Whether all but ``edits`` short pieces of one text are found near their place in the other.

    Texts within ``edits`` always pass, and most others are told apart without a full comparison.
    """
    size = f"greatest(length({one}) div 64, 5)"
    near = f"substring({two}, greatest(i * {size} + {1 - edits}, 1), {size} + {2 * edits})"
    return F.expr(f"size(filter(sequence(0, greatest(length({one}) div {size}, 1) - 1), i -> not contains({near}, substring({one}, i * {size} + 1, {size})))) <= {edits}")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row for each line: (id, line_no, first_id, first_line_no, n_links, kept).

    Lines are alike if they are equal or, from ``min_chars`` characters on, at most ``edits``
    character edits apart; alike lines, and those alike to them in turn, form a class. ``first_id`` and ``first_line_no`` (from 0)
    name the first line of the class, the only one that is kept. ``n_links`` is the number of
    other texts within ``edits`` of the line's own.

    Equal lines count once in the search, however many there are. Lines are told apart by a
    64-bit hash. Texts are cut at line feeds. Null texts give no rows; a null id sorts first; rows
    that repeat an id and a text repeat its lines.
    """
    return _classed_lines(docs, id_col, text_col, edits, min_chars).drop("long")


def _classed_lines(docs: DataFrame, id_col: str, text_col: str, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``repeated_lines``, and whether each line is ``long`` enough to be compared by edits."""
    texts = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("line_no", "line"))
    texts = texts.withColumn("key", F.xxhash64("line")).withColumn("long", F.length("line") >= max(min_chars, edits + 1))
    links = _links(texts.where("long"), edits)
    found = components(links)
    degree = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("n_links"))
    classes = stored(found.join(degree, F.col("node") == F.col("a")).select(F.col("node").alias("key"), "component_id", "n_links"), "classes")
    places = texts.select("id", "line_no", "long", "key").join(classes, "key", "left").select("id", "line_no", "long", F.coalesce("component_id", "key").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    first = places.groupBy("class").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("members")).where("members > 1")
    joined = places.join(first, "class", "left")
    own = F.struct("id", "line_no")
    first = F.coalesce("first", own)
    return joined.select(F.col("id").alias(id_col), "line_no", first["id"].alias("first_id"), first["line_no"].alias("first_line_no"), "n_links", first.eqNullSafe(own).alias("kept"), "long")


def _links(texts: DataFrame, edits: int) -> DataFrame:
    """(a, b): keys of different lines within ``edits``, each pair once."""
    probes, own = segment_keys(edits=edits)
    counts = " + ".join(f"shiftleft(cast(pmod(n - length(replace(line, '{c}', '')), 8) as long), {3 * i})" for i, c in enumerate(LETTERS))
    lines = texts.select("key", "line", F.length("line").alias("n")).select("key", F.expr(counts).alias("letters"), probes.alias("probes")).dropDuplicates(["key"])
    # both sides take the same columns, so Spark computes and shuffles the keys once
    index = lines.select(F.col("key").alias("a"), F.col("letters").alias("letters_a"), F.explode(F.array(*[F.col("probes")[i] for i in own])).alias("segment"))
    probe = lines.select(F.col("key").alias("b"), F.col("letters").alias("letters_b"), F.explode(F.array_distinct("probes")).alias("segment"))
    # an edit changes the numbers of two letters by one at most
    apart = [f"abs(((shiftright(letters_a, {3 * i}) - shiftright(letters_b, {3 * i}) + 4) & 7) - 4)" for i in range(len(LETTERS))]
    near = index.join(probe, "segment").where(F.expr(f"a != b and {' + '.join(apart)} <= {2 * edits}"))
    pairs = stored(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
    wanted = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "wanted")
    lines = stored(texts.select("key", "line").join(wanted, "key").dropDuplicates(["key"]), "lines")
    both = pairs.join(lines.select(F.col("key").alias("a"), F.col("line").alias("one")), "a").join(lines.select(F.col("key").alias("b"), F.col("line").alias("two")), "b")
    # few bytes but much work: spread by pair, so that Spark doesn't put them into few tasks
    both = both.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    return stored(both.where(F.abs(F.length("one") - F.length("two")) <= edits).where(mostly_intact("one", "two", edits)).where(edit_distance("one", "two", edits) <= edits).select("a", "b"), "line_links")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without long lines that an earlier document or line holds, other columns as they are.

    Short lines stay, since lists, verse and code need them. A document that loses lines goes if
    no line with a letter or digit is left, or if all its lines, short ones included, are repeats.
    """
    lines = _classed_lines(docs, id_col, text_col)
    gone = lines.groupBy(F.col(id_col).alias("_id")).agg(F.collect_set(F.expr("if(kept or not long, null, line_no)")).alias("_gone"), F.max("kept").alias("_some")).where(F.size("_gone") > 0)
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    joined = docs.join(gone, docs[id_col] == gone["_id"], "left").where(F.col("_gone").isNull() | (F.col("_some") & left.rlike(r"[\p{L}\p{N}]")))
    return joined.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(left)).select(docs.columns)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all documents: class, links and whether the line is kept."""
    return repeated_lines(load(spark, data_dir, "documents"))
