"""Stored intermediate tables and connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import scratch_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    A lost executor then costs a reread, not the steps before, and Spark knows the size.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest one around it.

    ``larger`` moves the neighbours above the node, otherwise those below it and the node itself.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    sides = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if larger else links.select(high, low)
    around = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = sides.join(around, "a").where(F.col("b") > F.col("a") if larger else F.lit(True)).select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.union(around.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``links`` (a long, b long).

    The component is the smallest node that can be reached. Two alternating steps tie nodes to
    ever smaller neighbours until only stars around the smallest nodes are left; the number of
    repeats grows with the logarithm of the longest chain. Self-links and repeated links do no
    harm; an empty table gives an empty table.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("x")
    before = links.agg(*state).first()
    while before["n"]:
        links = stored(_toward_smallest(_toward_smallest(links, larger=True), larger=False), "links")
        now = links.agg(*state).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())
