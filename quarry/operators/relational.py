"""Grouping, ranking and set operators.

All of them are plain DataFrame compositions. Aggregations run as partial (map-side) and
final hash aggregates, so a key that holds a large share of the rows is pre-combined on
every executor before the shuffle. Per-group rankings go through ``top_k_per_group``, which
splits every group into salted sub-groups first so that no single task ranks a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups per group for the first ranking stage of ``top_k_per_group``.
DEFAULT_SALT_BUCKETS = 64


def count_by(df: DataFrame, keys: Sequence[str] | str, alias: str = "count") -> DataFrame:
    """Rows per key, repeats and null keys included (null keys form one group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def average_by(df: DataFrame, keys: Sequence[str] | str, value: Column | str, alias: str) -> DataFrame:
    """Mean of the non-null values per key as a double; null when a group has none."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.avg(v).cast("double").alias(alias))


def top_k(df: DataFrame, by: Sequence[Column] | Column, k: int = 10) -> DataFrame:
    """The first ``k`` rows in the order ``by``.

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``: every
    task keeps only its own best ``k`` rows, and no full sort happens.
    """
    by = [by] if isinstance(by, Column) else list(by)
    return df.orderBy(*by).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt: Column | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """The best ``k`` rows of every group by ``order``, numbered 1..k in ``rank_col``.

    Two stages keep hot groups spread: first each group is split into ``salt_buckets``
    sub-groups by a hash of ``salt`` (default: all columns) and every sub-group keeps its
    own best ``k``; the final ranking then sees at most ``k * salt_buckets`` rows per group.
    The result is exact, because a row among the best ``k`` of its group is also among the
    best ``k`` of its sub-group. ``order`` must be a total order for a repeatable result.
    """
    group = list(group)
    salt_expr = salt if salt is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt_expr, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate relations by column position, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for every key, all columns kept.

    Uses ``max_by`` over a struct, a partial aggregate: a key that receives a large share
    of the rows is reduced on every executor before the shuffle, unlike a window.
    """
    key = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_r"))
        .select(*[F.col("_r")[c].alias(c) for c in cols])
    )


def distinct_by(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """One row per key, for inputs whose rows with equal key are identical copies."""
    key = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(key)


def surplus_copies(df: DataFrame, key: str) -> DataFrame:
    """Every row beyond the first of its ``key``: a key delivered three times gives two rows.

    Rows with equal key are identical, so which copy is "first" does not matter. The copies
    are regenerated from one grouped count, which keeps a much-repeated key off one task.
    """
    cols = df.columns
    counted = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*[F.col(c) for c in cols])).alias("_r")
    )
    extra = counted.where(F.col("_n") > 1).withColumn("_i", F.explode(F.sequence(F.lit(2), F.col("_n"))))
    return extra.select(*[F.col("_r")[c].alias(c) for c in cols])
