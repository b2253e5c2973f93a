"""A table that accepts row changes and keeps every earlier version readable.

Each row is stored once, with the versions from which it is in the table (``_since``) and from
which it isn't any more. A version is a filter over these rows. Three folders of plain Parquet
lie below the table's root, each with one partition ``_commit=<N>`` for each write, N being the
first version that it made:

- ``rows``: the rows it added: the table's columns, ``_row`` (a number within the commit),
  ``_since`` and, for rows that a later version of the same write drops again, ``_until``.
- ``ends``: the rows of earlier commits that it dropped, once more, with ``_of`` (their commit),
  ``_row`` and ``_until``. So what a version changed can be read without the rest of the table.
- ``versions``: one row for each version that it made, written last. What a stopped write leaves in
  the other folders belongs to no version and is passed over.

No file is ever rewritten, so stored rows grow with the changes alone. A table has one writer at a
time. A second one finds its partition there and fails before it changes anything.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.context import DEFAULT_BROADCAST_ROWS, bounded_broadcast, path_exists
from quarry.operators.changes import merge, update_where

VERSIONS = "version long, committed_at timestamp, operation string, num_rows long, ended long, tag string, schema string, _commit long"
PLACE = ["_commit", "_row", "_since", "_until"]


class VersionNotFoundError(LookupError):
    """The requested version was never committed."""


class CommitConflictError(RuntimeError):
    """Another writer committed the same version first."""


class VersionedTable:
    """Handle on a versioned table stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The versions known to this handle; refreshed on first use and after its own writes.
        self._known: list[Row] | None = None

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, schema: T.StructType, initial: DataFrame | None = None
    ) -> VersionedTable:
        """Create the table as version 0: empty, or holding ``initial`` (by position)."""
        table = cls(spark, root)
        empty = spark.range(0, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        df = initial if initial is not None else empty
        table._known = []
        added = _conform(df, schema)
        table._change("CREATE TABLE", None, added, _conform(empty, schema).withColumns({"_commit": F.lit(0), "_row": F.lit(0)}))
        return table

    # -- versions ------------------------------------------------------------------------

    def history(self) -> DataFrame:
        """All versions, newest first: version, committed_at, operation, num_rows, tag."""
        stored = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")
        return stored.select("version", "committed_at", "operation", "num_rows", "tag").orderBy(F.desc("version"))

    def _versions(self) -> list[Row]:
        """One small row per version, in order."""
        if self._known is None:
            self._known = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions").orderBy("version").collect()
        return self._known

    def refresh(self) -> VersionedTable:
        """Forget the known versions (another handle may have made more)."""
        self._known = None
        return self

    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self._versions()[-1].schema))

    def latest_version(self) -> int:
        return self._versions()[-1].version

    def tags(self) -> list[str]:
        return [v.tag for v in self._versions() if v.tag is not None]

    # -- reads ---------------------------------------------------------------------------

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest)."""
        return self._state(version).drop(*PLACE)

    def _state(self, version: int | None = None) -> DataFrame:
        """The rows of a version, with their places."""
        versions = self._versions()
        v = versions[-1].version if version is None else int(version)
        upto = [x for x in versions if x.version <= v]
        if not upto or upto[-1].version != v:
            raise VersionNotFoundError(f"version {v} of {self.root} does not exist")
        rows = self._stored("rows", upto).where((F.col("_since") <= v) & (F.col("_until").isNull() | (F.col("_until") > v)))
        ended = sum(x.ended for x in upto)
        if not ended:
            return rows
        ends = self._stored("ends", upto).where(F.col("_until") <= v).select(F.col("_of").alias("_commit"), "_row")
        return rows.join(F.broadcast(ends) if ended <= DEFAULT_BROADCAST_ROWS else ends, ["_commit", "_row"], "left_anti")

    def intervals(self) -> DataFrame:
        """The rows of all versions, each once, with the first version that holds it (``_since``)
        and the first one after that which doesn't (``_until``, null for rows of the latest)."""
        versions = self._versions()
        rows = self._stored("rows", versions)
        if not any(v.ended for v in versions):
            return rows.drop("_commit", "_row")
        ends = self._stored("ends", versions).select(F.col("_of").alias("_commit"), "_row", F.col("_until").alias("_end"))
        rows = rows.join(ends, ["_commit", "_row"], "left")
        return rows.withColumn("_until", F.coalesce("_end", "_until")).drop("_commit", "_row", "_end")

    def changes(self, after: int = 0) -> DataFrame:
        """The rows that came (``sign`` 1) and went (-1) with each ``version`` later than ``after``.

        An updated row went with its old values and came with its new ones. Only what later writes
        stored is read.
        """
        commit = max(v["_commit"] for v in self._versions() if v.version <= after + 1)
        rows, ends = (self._stored(folder, self._versions()).where(F.col("_commit") >= commit) for folder in ("rows", "ends"))
        columns = self.schema().names
        parts = [(rows, "_since", 1), (rows.where("_until IS NOT NULL"), "_until", -1), (ends, "_until", -1)]
        came, closed, went = (df.select(*columns, F.col(version).alias("version"), F.lit(sign).alias("sign")) for df, version, sign in parts)
        return came.union(closed).union(went).where(F.col("version") > after)

    def _stored(self, folder: str, versions: list[Row]) -> DataFrame:
        """What the commits of ``versions`` wrote, without what stopped writes left behind."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema().fields)
        schema = f"{fields}, {'_since' if folder == 'rows' else '_of'} long, _row long, _until long, _commit long"
        commits = {v["_commit"] for v in versions}
        unfinished = sorted(set(range(max(commits))) - commits - {v.version for v in versions})
        stored = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").where(F.col("_commit") <= max(commits))
        return stored.where(~F.col("_commit").isin(unfinished)) if unfinished else stored

    # -- writes --------------------------------------------------------------------------

    def append(self, df: DataFrame, operation: str = "WRITE", tag: str | None = None) -> int:
        """Append rows (by column position); returns the new version."""
        return self._change(operation, tag, added=_conform(df, self.schema()))

    def overwrite(self, df: DataFrame, operation: str = "OVERWRITE", tag: str | None = None) -> int:
        """Replace the whole state; returns the new version."""
        return self._change(operation, tag, added=_conform(df, self.schema()), ended=self._state())

    def delete(self, predicate: Column, tag: str | None = None) -> int:
        """Remove rows whose predicate is true (null keeps the row)."""
        return self._change("DELETE", tag, ended=self._state().where(predicate))

    def update(self, predicate: Column, assignments: Mapping[str, Column], tag: str | None = None) -> int:
        """Assign columns in rows whose predicate is true."""
        hit = self._state().where(predicate)
        return self._change("UPDATE", tag, added=update_where(hit, F.lit(True), assignments).drop(*PLACE), ended=hit)

    def merge(self, source: DataFrame, on: str, tag: str | None = None, **kwargs) -> int:
        """Merge ``source`` into the latest state (see ``quarry.operators.changes.merge``).

        Only the rows whose key is in ``source`` are stored anew.
        """
        keys = bounded_broadcast(source.select(F.col(on).alias("_key")).where("_key IS NOT NULL"))
        hit = self._state().join(keys, F.col(on) == F.col("_key"), "left_semi")
        return self._change("MERGE", tag, added=merge(hit.drop(*PLACE), source, on, **kwargs), ended=hit)

    def _change(self, operation: str, tag: str | None, added: DataFrame | None = None, ended: DataFrame | None = None) -> int:
        """Make one version, from which the rows ``added`` are there and those ``ended`` are gone."""
        schema = self.schema() if self._versions() else added.schema
        if added is not None:
            added = added.withColumns({"_since": F.lit(1), "_until": F.lit(None)})
        if ended is not None:
            ended = ended.withColumn("_until", F.lit(1))
        return self.commit_intervals(operation, [tag], added, ended, schema)

    def places(self) -> DataFrame:
        """The latest version's rows with ``_commit`` and ``_row``, which name a row to be ended."""
        return self._state().drop("_since", "_until")

    def commit_intervals(
        self,
        operation: str,
        tags: list[str | None],
        added: DataFrame | None,
        ended: DataFrame | None,
        schema: T.StructType | None = None,
    ) -> int:
        """Make one version for each of ``tags``, all with one write; returns the last one.

        Here the first of them is number 1. ``added`` holds the table's columns, ``_since`` and
        ``_until`` (null for rows that the last one still has), ``ended`` the ``places`` of rows of the
        latest version and the number ``_until`` from which they are gone.
        """
        schema = schema or self.schema()
        n, before = self._next(), self._versions()
        came, went, closed = Counter(), Counter(), Counter()
        shift = {name: (F.col(name) + F.lit(n - 1)).cast("long").alias(name) for name in ("_since", "_until")}
        columns = [F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields]
        if added is not None:
            path = f"{self.root}/rows/_commit={n}"
            added.select(*columns, F.monotonically_increasing_id().alias("_row"), *shift.values()).write.parquet(path)
            rows = self.spark.read.schema("_since long, _until long").parquet(path)
            for r in rows.groupBy("_since", "_until").count().collect() if len(tags) > 1 else [(n, None, rows.count())]:
                came[r[0]] += r[2]
                went[r[1]] += r[2]
        if ended is not None:
            path = f"{self.root}/ends/_commit={n}"
            ended.select(*columns, F.col("_commit").cast("long").alias("_of"), F.col("_row").cast("long"), shift["_until"]).write.parquet(path)
            ends = self.spark.read.schema("_until long").parquet(path)
            closed.update(dict(map(tuple, ends.groupBy("_until").count().collect())) if len(tags) > 1 else {n: ends.count()})
        now, total, made = dt.datetime.now(dt.timezone.utc), before[-1].num_rows if before else 0, []
        for version, tag in enumerate(tags, n):
            total += came[version] - went[version] - closed[version]
            made.append((version, now, operation, total, closed[version], None if tag is None else str(tag), schema.json()))
        fields = [field.split(" ") for field in VERSIONS.split(", ")]
        rows = F.array(*[F.struct(*[F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, fields)]) for row in made])
        self.spark.range(1, numPartitions=1).select(F.inline(rows)).write.parquet(f"{self.root}/versions/_commit={n}")
        self._known = before + [Row(*[name for name, _ in fields])(*row, n) for row in made]
        return self._known[-1].version

    def _next(self) -> int:
        """The number of the next version; numbers of writes that never finished stay unused."""
        known = self._versions()
        n = known[-1].version + 1 if known else 0
        while any(path_exists(self.spark, f"{self.root}/{folder}/_commit={n}") for folder in ("rows", "ends", "versions")):
            if path_exists(self.spark, f"{self.root}/versions/_commit={n}"):
                raise CommitConflictError(f"version {n} of {self.root} is already committed")
            n += 1
        return n


def latest_version_sql(root: str) -> str:
    """SQL that reads the latest version of the table at ``root``, whichever it is by then."""
    done = f"_commit IN (SELECT _commit FROM parquet.`{root}/versions`)"
    ends = f"SELECT _of, _row FROM parquet.`{root}/ends` WHERE {done}"
    return f"SELECT r.* FROM parquet.`{root}/rows` r LEFT ANTI JOIN ({ends}) e ON r._commit = e._of AND r._row = e._row WHERE r._until IS NULL AND r.{done}"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df`` to ``schema`` by position, casting each column to its declared type."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )
