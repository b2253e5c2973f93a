"""Ordered operations within keys that stay spread when one key holds many rows.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task. When one
key holds more than ``split_rows`` rows (measured with one partial aggregate), the rows are
instead range-partitioned on (key, order): a key with many rows spans several consecutive
range partitions. Each partition handles its own slice with a window over (partition, key),
and the slices are stitched together through a small table with one row per partition
(neighbours) or per (partition, key) (running sums). Below the bound the plain window is
used, which is cheaper when no task would be overloaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.context import bounded_broadcast

# Rows of one key that one task may sort on its own before the key is split.
DEFAULT_SPLIT_ROWS = 1_000_000


def largest_group(df: DataFrame, key: Sequence[str]) -> int:
    """Rows of the largest key (a partial aggregate; 0 for an empty frame)."""
    row = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").alias("m")).first()
    return int(row.m or 0)


def _ranged(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Range-partition on (key, order) and record each row's partition index.

    Range boundaries come from sampling and may differ between two evaluations, so the
    assignment is checkpointed once (to the shared checkpoint folder) and every later step
    reads the same partitions.
    """
    cols = [*key, *order]
    return df.repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def with_neighbors(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    take: Sequence[str],
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for every ``c`` in ``take``: the values of the
    previous and next row of the same key in ``order`` (null at the ends).

    ``order`` must make the rows of a key a total order.
    """
    key, order, take = list(key), list(order), list(take)
    if largest_group(df, key) <= split_rows:
        w0 = Window.partitionBy(*key).orderBy(*order)
        return df.select(
            "*",
            *[F.lag(c).over(w0).alias(f"prev_{c}") for c in take],
            *[F.lead(c).over(w0).alias(f"next_{c}") for c in take],
        )
    r = _ranged(df, key, order)
    w = Window.partitionBy("_pid", *key).orderBy(*order)
    local = r.select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in take],
        *[F.lead(c).over(w).alias(f"next_{c}") for c in take],
        F.lag(F.lit(1)).over(w).isNull().alias("_first"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
    )
    ordering = F.struct(*[F.col(c) for c in [*key, *order]])
    payload = F.struct(*[F.col(c) for c in [*key, *take]])
    ends = r.groupBy("_pid").agg(
        F.min_by(payload, ordering).alias("_head"), F.max_by(payload, ordering).alias("_tail")
    )
    # One row per non-empty partition: the tail of the partition before it and the head of
    # the partition after it.
    wp = Window.orderBy("_pid")
    links = bounded_broadcast(
        ends.select(
            "_pid",
            F.lag("_tail").over(wp).alias("_before"),
            F.lead("_head").over(wp).alias("_after"),
            "_head",
            "_tail",
        )
    )
    j = local.join(links, "_pid")

    def same(s: Column) -> Column:
        return _all([s[k].eqNullSafe(F.col(k)) for k in key])

    # Only the partition's first key run can continue from the previous partition, and only
    # its last key run into the next one.
    head_run = F.col("_first") & same(F.col("_head")) & F.col("_before").isNotNull() & same(F.col("_before"))
    tail_run = F.col("_last") & same(F.col("_tail")) & F.col("_after").isNotNull() & same(F.col("_after"))
    out = j.select(
        *df.columns,
        *[F.when(head_run, F.col("_before")[c]).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in take],
        *[F.when(tail_run, F.col("_after")[c]).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in take],
    )
    return out


def running_sum(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    alias: str,
    split_rows: int = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the rows of the same key up to and including
    this one in ``order`` (which must be a total order within a key)."""
    key, order = list(key), list(order)
    if largest_group(df, key) <= split_rows:
        w0 = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(alias, F.sum(value).over(w0))
    r = _ranged(df, key, order)
    w = Window.partitionBy("_pid", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = r.withColumn("_local", F.sum(value).over(w))
    totals = r.groupBy("_pid", *key).agg(F.sum(value).alias("_total"))
    wk = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.col(k).alias(f"_o_{k}") for k in key],
        F.coalesce(F.sum("_total").over(wk), F.lit(0)).alias("_offset"),
    )
    # Null keys form a group of their own, so the keys are matched null-safely.
    cond = _all([F.col("_pid") == F.col("_opid"), *[F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in key]])
    return local.join(offsets, cond).select(*df.columns, (F.col("_local") + F.col("_offset")).alias(alias))


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out
