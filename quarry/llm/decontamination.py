"""Benchmark passages in documents, found by SimHash windows and confirmed on their shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.components import stored

SHINGLE_WORDS = 5
PERCENT = 80
#: Fingerprints of 64 bits. Texts with a weighted similarity of 0.8 differ in 10 bits on average,
#: with a spread of 3, so 22 bits leave none of them out in practice.
RADIUS = 22


def _words(text: str) -> Column:
    """Words between ASCII white space, A to Z lowered; a text without words gives an empty one."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # lower() also changes other letters, translate() takes far longer
    lowered = F.when(F.octet_length(whole) == F.length(whole), F.lower(whole)).otherwise(F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.split(F.btrim(lowered, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")


def _shingles(words: str, step: int = 1) -> Column:
    """Hashes of the runs of ``SHINGLE_WORDS`` words that start at every ``step``-th word, in order;
    empty if there are fewer words."""
    places = f"sequence(0, size({words}) - {SHINGLE_WORDS}, {step})"
    hashed = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    return F.expr(f"if(size({words}) < {SHINGLE_WORDS}, array(), transform({places}, i -> xxhash64({hashed})))")


def probe_step(fewest: int) -> int:
    """Largest step at which probing the shingles of a text still meets every match, if no item has
    fewer than ``fewest`` shingles.

    A matching window of m shingles, at least 0.8 times as many as its item has, lacks at most m / 9
    of them in the item. So one of its probed places is common if these are more than m / 9. The
    step that this allows is smallest at a multiple of 9, and grows from one multiple to the next.
    """
    low, lacking = -(-PERCENT * fewest // 100), lambda m: m * (100 - PERCENT) // (100 + PERCENT)
    return min(m // (lacking(m) + 1) for m in range(low, low + (100 + PERCENT) // (100 - PERCENT) + 1))


def _starts() -> Column:
    """First words of the windows of ``n`` words that hold enough of the places ``at``.

    A text of ``length`` words that is shorter than the window is one window. With a and b
    shingles, of which c are common, c / (a + b - c) reaches the similarity only if c is at
    least ``need``. Every run of ``need`` places gives the starts from which a window covers it;
    those up to the place before the run belong to earlier runs.
    """
    size = f"(least(length, n) - {SHINGLE_WORDS - 1})"
    need = f"cast(ceil({PERCENT} * ({size} + n - {SHINGLE_WORDS - 1}) / {100 + PERCENT}) as int)"
    low = f"greatest(0, at[i + {need} - 1] - {size} + 1, if(i = 0, 0, at[greatest(i, 1) - 1] + 1))"
    runs = f"transform(sequence(0, size(at) - {need}), i -> struct({low} as low, least(at[i], greatest(length - n, 0)) as high))"
    return F.expr(f"if(size(at) < {need}, array(), flatten(transform(filter({runs}, r -> r.low <= r.high), r -> sequence(r.low, r.high))))")


def _fingerprints(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each passage (keys, shingles) its SimHash and its weighted set of shingles.

    A shingle weighs as much as it occurs. Every bit of the fingerprint is the majority of the
    shingles' bits; four counts share one sum. The set lists a shingle once for each occurrence.
    """
    weighed = passages.select(*keys, F.explode("shingles").alias("s")).groupBy(*keys, "s").agg(F.count("*").alias("weight"))
    lanes = 0x0001000100010001
    sums = [F.sum(F.expr(f"(shiftrightunsigned(s, {k}) & {lanes}L) * weight")).alias(f"b{k}") for k in range(16)]
    again = F.flatten(F.collect_list(F.expr("transform(sequence(1, weight), k -> xxhash64(s, k))")))
    summed = weighed.groupBy(*keys).agg(*sums, F.sum("weight").alias("size"), again.alias("weighted"))
    bits = [f"if(2 * (shiftrightunsigned(b{k}, {16 * lane}) & 65535) > size, shiftleft(1L, {16 * lane + k}), 0L)" for k in range(16) for lane in range(4)]
    return summed.select(*keys, F.expr(" | ".join(bits)).alias("print"), "weighted")


def _blocks() -> list[tuple[int, int]]:
    """First bit and mask of RADIUS + 1 blocks: fingerprints within the radius agree in one."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return [(a, (1 << (b - a)) - 1) for a, b in zip(cuts[:-1], cuts[1:])]


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, start_word, n_words, similarity): passages of documents that match an item.

    A window of as many words as the item has matches if the weighted Jaccard similarity of
    their five-word shingles is at least 0.8.

    1. Texts are probed at every few words for shingles of an item; no other text can match.
       Windows as long as an item are laid in them at every place where enough of their shingles are
       found in items of that length, in any order. No other window can reach the similarity.
    2. Windows and items get SimHash fingerprints. Both are looked up by the blocks of their
       bits, so that all pairs within the radius meet, each once.
    3. The similarity of these pairs is computed on the whole weighted sets.

    Words are cut at ASCII white space and compared with A to Z lowered. Null texts, texts and
    items of fewer than five words match nothing. Null ids and repeated rows are carried along;
    repeated items match alike.
    """
    items = benchmark.select(F.col(item_col).alias("item"), _words(item_text_col).alias("words")).select("item", F.size("words").alias("n"), _shingles("words").alias("shingles")).where(F.size("shingles") > 0).dropDuplicates()
    items = stored(items, "items")
    known = stored(items.select("n", F.explode("shingles").alias("s")).distinct(), "item_shingles")
    fewest = items.agg(F.min(F.size("shingles"))).first()[0]
    texts = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), F.col(text_col).alias("text"))
    probed = texts.select("doc", _words("text").alias("words")).select("doc", F.explode(_shingles("words", probe_step(fewest or 1))).alias("s"))
    hit = stored(probed.join(known, "s", "left_semi").select("doc").distinct(), "probed")
    texts = texts.join(hit, texts["doc"].eqNullSafe(hit["doc"]), "left_semi").select("doc", _words("text").alias("words"))
    texts = stored(texts.select("doc", F.size("words").alias("length"), _shingles("words").alias("shingles")).distinct(), "probed_texts")
    placed = texts.select("doc", "length", F.posexplode("shingles").alias("at", "s")).join(known, "s")
    starts = placed.groupBy("doc", "length", "n").agg(F.sort_array(F.collect_set("at")).alias("at")).select("doc", F.explode(_starts()).alias("start"), "n").distinct()
    wanted = stored(starts.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("windows")), "windows")
    cut = texts.join(wanted, texts["doc"].eqNullSafe(wanted["doc"])).select(wanted["doc"], "shingles", F.explode("windows").alias("w"))
    cut = cut.select("doc", "w.start", "w.n", F.expr(f"slice(shingles, w.start + 1, w.n - {SHINGLE_WORDS - 1})").alias("shingles"))

    windows = stored(_fingerprints(cut, ["doc", "start", "n"]), "window_prints")
    index = stored(_fingerprints(items, ["item", "n"]).withColumn("key", F.xxhash64("item", "n")), "item_prints")
    blocks = _blocks()
    keys = F.array(*[F.expr(f"shiftrightunsigned(print, {first}) & {mask}L") for first, mask in blocks])
    # the sets are many times larger than the fingerprints, so they join the pairs later
    left = windows.select("doc", "start", "n", "print", F.posexplode(keys).alias("block", "bits")).alias("l")
    right = stored(index.select("key", "n", "print", F.posexplode(keys).alias("block", "bits")), "item_blocks").alias("r")
    earlier = " and ".join(f"({k} >= l.block or (shiftrightunsigned(l.print ^ r.print, {first}) & {mask}L) != 0)" for k, (first, mask) in enumerate(blocks))
    near = left.join(right, F.expr(f"l.n = r.n and l.block = r.block and l.bits = r.bits and bit_count(l.print ^ r.print) <= {RADIUS} and {earlier}"))
    near = near.select("l.doc", "l.start", "l.n", "r.key").alias("p").join(index.alias("r"), "key")
    near = near.join(windows.alias("l"), F.expr("p.doc <=> l.doc and p.start = l.start and p.n = l.n"))
    common = F.size(F.array_intersect("l.weighted", "r.weighted"))
    similarity = common / (F.size("l.weighted") + F.size("r.weighted") - common)
    found = near.select("l.doc.id", "r.item", "l.start", F.col("l.n").alias("n_words"), similarity.alias("similarity")).where(F.col("similarity") >= PERCENT / 100)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("start").alias("start_word"), "n_words", "similarity")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items it holds: doc_id, contaminated, item_ids,
    n_matches and the highest similarity."""
    docs = load(spark, data_dir, "documents")
    found = contamination(docs, load(spark, data_dir, "benchmark"))
    found = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.count("*").alias("n_matches"), F.max("similarity").alias("similarity"))
    joined = docs.select("doc_id").join(found, "doc_id", "left")
    return joined.select("doc_id", F.col("n_matches").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"), F.coalesce("n_matches", F.lit(0)).alias("n_matches"), "similarity")
