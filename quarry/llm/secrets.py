"""Secret scans over versioned texts, with a ledger of what has been scanned before."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load, path_exists, scratch_dir

from quarry.llm.components import stored


class Rule(NamedTuple):
    """Matches of ``pattern`` are secrets if they also match ``needs``. Raise ``version`` with any change."""

    kind: str
    version: int
    pattern: str
    needs: str = ""


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", 1, ASSIGNED + r"[A-Za-z0-9+/_.=-]+", ASSIGNED + r"[A-Za-z0-9+/_.=-]{12}"),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
_OPEN, _CLOSE = "\x01", "\x02"


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Leftmost, non-overlapping matches of a rule, in code points.

    Matches are bracketed by two control characters and their places summed up from the lengths
    of the parts; the same characters in the text itself are replaced first.
    """
    marked = F.regexp_replace(F.translate(text, _OPEN + _CLOSE, "\x03\x03"), F.lit(rule.pattern), F.lit(f"{_OPEN}$0{_CLOSE}"))
    parts = F.split(marked, _OPEN)
    found = F.aggregate(
        F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))),
        F.struct(F.length(parts[0]).alias("at"), F.array().cast(SPANS).alias("found")),
        lambda state, part: F.struct(
            (state["at"] + F.length(part) - 1).alias("at"),
            F.when(
                F.substring_index(part, _CLOSE, 1).rlike(rule.needs),
                F.array_append(state["found"], F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (state["at"] + F.length(F.substring_index(part, _CLOSE, 1))).alias("end"))),
            ).otherwise(state["found"]).alias("found"),
        ),
        lambda state: state["found"],
    )
    return F.when(text.rlike(rule.needs or rule.pattern), found).otherwise(F.array().cast(SPANS))


def scan_versions(versions: DataFrame, path_cols: Sequence[str], text_col: str, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(path_cols, blob, spans): the secrets in every row of ``versions``.

    A text is known by its SHA-256, its blob. The Parquet folder ``ledger`` holds for each blob
    which rule versions have seen it and what they found. Only pairs of blob and rule version
    that are missing there are scanned, each blob once however many paths and versions hold it;
    the findings are added to the ledger and joined to all paths. A stopped run leaves the
    ledger as it was.

    Null texts count as empty. Null paths and repeated rows are carried along. ``spans`` is
    sorted by start, then by the order of the rules, and empty where nothing was found.
    """
    spark = versions.sparkSession
    blobs = versions.select(F.struct(*path_cols).alias("path"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    wanted = [f"{rule.kind}@{rule.version}" for rule in rules]
    entries = f"blob binary, scanned array<string>, spans {SPANS}"
    held = blobs.groupBy("blob").agg(F.min("path").alias("path"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(entries).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        held = held.join(seen, "blob", "left")
    else:
        held = held.withColumn("seen", F.array().cast("array<string>"))
    missing = F.array_except(F.array(*map(F.lit, wanted)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = stored(held.select("blob", "path", missing.alias("missing")).where(F.size("missing") > 0), "unseen")
    found = [F.when(F.array_contains("missing", name), spans(F.col("text"), rule, rank)).otherwise(F.array().cast(SPANS)) for rank, (name, rule) in enumerate(zip(wanted, rules))]
    same = blobs.alias("l").join(unseen.alias("r"), F.expr("l.blob = r.blob and l.path <=> r.path")).select("l.blob", "text", "missing")
    same.select("blob", F.col("missing").alias("scanned"), F.flatten(F.array(*found)).alias("spans")).write.mode("append").parquet(ledger)

    current = spark.read.schema(entries).parquet(ledger).where(F.size("spans") > 0).select("blob", "scanned", F.explode("spans").alias("span"))
    valid = F.array_contains("scanned", F.concat(F.col("span.kind"), F.lit("@"), F.element_at(F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, str(rule.version))]), F.col("span.kind"))))
    current = current.where(valid).groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    return blobs.select("path", "blob").join(current, "blob", "left").select("path.*", F.lower(F.hex("blob")).alias("blob"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and
    the spans of all kinds."""
    found = scan_versions(load(spark, data_dir, "documents"), ["doc_id"], "text", scratch_dir(spark, "ledger"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    joined = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{rule.kind}')) as long)").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
