"""Main text of web pages, told from boilerplate by a style tree of each site."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load

from quarry.llm.components import stored
from quarry.llm.wordarrays import sliced

#: A branch goes if its importance, from 0 (alike on all pages of the site) to 1, is lower.
MIN_IMPORTANCE = 0.4
#: Fewer pages with a branch tell nothing about it.
MIN_PAGES = 4

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements whose content is no markup, up to their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; they don't end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold no main text.
NOISE = {"head", "nav", "footer", "aside", "form", "button", "select", "template", "svg", "canvas", "menu", "dialog", "object", "video", "audio", "math"} | RAW
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
NOISE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe)(?=$|[\s_-])", re.I)
LANDMARKS = {"article", "main"}
#: An opening tag ends these open elements of the same kind.
IMPLIED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """Text of one block; ``path`` is its place in the style tree. Noise is left out already."""

    path: str
    text: str


def blocks(page: str) -> list[Block]:
    """The blocks of a page that no element marks as boilerplate, in page order."""
    found, parts = [], []
    stack = [("", "", False, False)]  # tag, path, noise, inside a landmark

    def close() -> None:
        _, path, noise, _ = stack[-1]
        text = "" if noise else " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(path, text))
        parts.clear()

    at = 0
    while token := _TOKEN.search(page, at):
        parts.append(page[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if stack[-1][0] == "p" or stack[-1][0] in IMPLIED.get(tag, ()):
            stack.pop()
        _, path, noise, main = stack[-1]
        marks = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(token[3])} if token[3] else {}
        names = f"{marks.get('class', '')} {marks.get('id', '')}"
        hidden = "hidden" in marks or marks.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", marks.get("style", ""))
        landmark = tag in LANDMARKS or marks.get("role") in LANDMARKS
        noise = noise or bool(hidden) or tag in NOISE or (tag == "header" and not main) or marks.get("role", "").lower() in NOISE_ROLES or (not landmark and tag not in ("html", "body") and bool(NOISE_NAMES.search(names)))
        stack.append((tag, f"{path}/{tag}" + (f".{marks['class']}" if marks.get("class") else ""), noise, main or landmark))
    parts.append(page[at:])
    close()
    return found


def _host() -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, importance) of the branches of each site, from ``pages`` (host, html).

    The pages of a host are merged by path. A branch's importance is the entropy of its looks
    and texts over the pages that have it, divided by the largest possible one. Pages of a host
    with the same blocks count once, so copies don't make their content look like boilerplate.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "html"):
                rows = []
                for host, page in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist()):
                    branches: dict[str, list[str]] = {}
                    found = blocks(page or "")
                    for block in found:
                        branches.setdefault(block.path, []).append(block.text)
                    content = "\n".join(part for block in found for part in block)
                    rows += [(host, path, "\n".join(texts), content) for path, texts in branches.items()]
                hosts, paths, *texts = zip(*rows) if rows else ((), (), (), ())
                hashed = [pd.util.hash_array(np.array(column, object), categorize=False).view(np.int64) if rows else np.zeros(0, np.int64) for column in texts]
                yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), *map(pa.array, hashed)], ["host", "path", "feature", "content"])

    seen = pages.mapInArrow(features, "host string, path string, feature long, content long").distinct().groupBy("host", "path", "feature").agg(F.count("*").alias("n"))
    entropy = F.expr("(log2(sum(n)) - sum(n * log2(n)) / sum(n)) / log2(sum(n))")
    return seen.groupBy("host", "path").agg(F.sum("n").alias("pages"), entropy.alias("importance")).where(F.col("pages") >= MIN_PAGES).drop("pages")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text): the main text of each row of ``pages``, from its whole html.

    Elements that are boilerplate by their kind, role or name go first, then the branches that
    look and read alike on most pages of the same site. The texts of the blocks left are joined
    by blanks, in page order, with references decoded and white space collapsed. Null and empty
    pages give an empty text; null ids and repeated rows are carried along; a page without a
    host is compared with the others that have none.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")).withColumn("host", _host())
    low = style_tree(rows.select("host", "html")).where(F.col("importance") < MIN_IMPORTANCE)
    low = stored(low.groupBy("host").agg(F.collect_list("path").alias("low")), "low_branches")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced(batch, "html"):
                texts = []
                for page, branches in zip(piece.column("html").to_pylist(), piece.column("low").to_pylist()):
                    gone = set(branches or ())
                    texts.append(" ".join(block.text for block in blocks(page or "") if block.path not in gone))
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(low, "host", "left").select("id", "url", "html", "low").mapInArrow(extract, f"id {kind}, url string, text string")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return main_text(load(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
