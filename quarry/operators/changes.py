"""Row-level changes as DataFrame transforms: delete, update and merge.

They return the changed relation; writing it as a new table version is a separate step
(``quarry.sources.versioned``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.context import DEFAULT_BROADCAST_ROWS


class AmbiguousMergeError(ValueError):
    """Several source rows would change the same target row."""


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows whose predicate is true; rows where it is false or null stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign columns in the rows whose predicate is true.

    The predicate and every right-hand side are evaluated on the old row (one projection),
    so ``{"a": col("b"), "b": col("a")}`` swaps the two columns.
    """
    hit = F.coalesce(predicate, F.lit(False))
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.when(hit, e.cast(types[c])).otherwise(F.col(c)) for c, e in assignments.items()}
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    on: str,
    update: Mapping[str, Column] | None = None,
    delete_when: Column | None = None,
    insert_when: Column | None = None,
    insert: Mapping[str, Column] | None = None,
    source_max_rows: int = DEFAULT_BROADCAST_ROWS,
    check_unique: bool = True,
    source_rows: int | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on key column ``on``; returns the merged target.

    Expressions name target columns as ``t.<col>`` and source columns as ``s.<col>``.

    - A matched target row is deleted when ``delete_when`` is true; otherwise the columns
      in ``update`` are assigned (default: every same-named source column).
    - An unmatched source row is inserted when ``insert_when`` holds (default: always),
      with the values of ``insert`` (default: same-named source columns, null elsewhere).
    - Unmatched target rows stay unchanged. Null keys never match.

    Raises ``AmbiguousMergeError`` when several source rows match one target row; callers
    whose source is unique by key by construction may skip the check (``check_unique``).

    Plan: when the source provably holds at most ``source_max_rows`` rows (counted, or
    given as ``source_rows``), the source keys are broadcast and the target is never
    shuffled: target rows whose key is not among them pass through an anti join unchanged,
    the few target rows whose key is (a semi join) are joined to the source, and that small
    join yields the updated and inserted rows. Beyond the bound the merge is one full outer
    join.
    """
    tcols, scols = target.columns, source.columns
    types = dict(target.dtypes)
    upd = dict(update) if update is not None else {c: F.col(f"s.{c}") for c in scols if c in tcols and c != on}
    ins = dict(insert) if insert is not None else {c: F.col(f"s.{c}") for c in scols if c in tcols}
    deleted = F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False)
    inserted = F.coalesce(insert_when, F.lit(False)) if insert_when is not None else F.lit(True)

    keyed = source.where(F.col(on).isNotNull())
    if check_unique:
        dup = keyed.groupBy(on).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        if dup.join(target.select(on), on, "left_semi").limit(1).count() > 0:
            raise AmbiguousMergeError(f"several source rows match one target row on {on!r}")

    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    key_t, key_s = F.col(f"t.{on}"), F.col(f"s.{on}")
    matched = F.col("t._t").isNotNull() & F.col("s._s").isNotNull()

    # Per target column: its value in a kept or updated row, and in an inserted row.
    updated = {
        c: (F.when(matched, upd[c]).otherwise(F.col(f"t.{c}")) if c in upd else F.col(f"t.{c}")).cast(types[c])
        for c in tcols
    }
    fresh_values = {c: (ins[c] if c in ins else F.lit(None)).cast(types[c]) for c in tcols}

    n = source_rows if source_rows is not None else source.limit(source_max_rows + 1).count()
    if n <= source_max_rows:
        # Semi and anti joins need no distinct keys; one broadcast serves both.
        keys = F.broadcast(keyed.select(F.col(on).alias("_k")))
        untouched = target.join(keys, F.col(on) == F.col("_k"), "left_anti")
        touched = target.join(keys, F.col(on) == F.col("_k"), "left_semi")
        joined = s.join(touched.withColumn("_t", F.lit(True)).alias("t"), key_s == key_t, "left")
        hit = F.col("t._t").isNotNull()
        out = joined.where((hit & ~deleted) | (~hit & inserted)).select(
            *[F.when(hit, updated[c]).otherwise(fresh_values[c]).alias(c) for c in tcols]
        )
        return untouched.select(*tcols).unionByName(out)

    joined = t.join(s, key_t == key_s, "full")
    kept = joined.where(F.col("t._t").isNotNull() & ~(matched & deleted)).select(
        *[updated[c].alias(c) for c in tcols]
    )
    fresh = joined.where(F.col("t._t").isNull() & inserted).select(*[fresh_values[c].alias(c) for c in tcols])
    return kept.unionByName(fresh)
