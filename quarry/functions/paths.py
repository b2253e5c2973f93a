"""File-path expressions for file-system listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_dir(path: Column | str) -> Column:
    """The path up to, not including, its last '/' ('' when there is none)."""
    return F.regexp_extract(_c(path), r"(?s)^(.*)/", 1)


def ancestors(path: Column | str) -> Column:
    """'/' and every prefix of the path that ends just before a '/', the empty one excepted.

    '/a/b/c.txt' gives ['/', '/a', '/a/b'].
    """
    parts = F.split(_c(path), "/", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"),
    )
    real = F.filter(F.when(F.size(parts) > 1, prefixes).otherwise(F.array()), lambda p: p != "")
    return F.array_distinct(F.concat(F.array(F.lit("/")), real))


def top_directory(path: Column | str) -> Column:
    """'/' plus the first component of the path ('/warehouse' for '/warehouse/x/y')."""
    return F.concat(F.lit("/"), F.regexp_extract(_c(path), r"^/?([^/]*)", 1))


def size_bits(length: Column | str) -> Column:
    """0 for an empty file, else the number of binary digits of the length."""
    n = _c(length)
    return F.when(n == 0, F.lit(0)).otherwise(F.length(F.bin(n))).cast("int")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
