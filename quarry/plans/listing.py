"""Storage reports over recursive file-system listings taken at several times.

A listing row is (path, listed_at, length, modification_time, replication, block_size,
owner). Rows with equal (listed_at, path) are copies of one entry and count once. Reports
compare listings with the previous one through a small table that maps every listing time
to the one before it, so the comparison is a join on (time, path) that spreads evenly,
whatever the directory sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import bounded_broadcast, load, scratch_dir
from quarry.functions import paths as P
from quarry.operators.relational import top_k

# Replicas every file should have: the cluster's configured replication.
CONFIGURED_REPLICATION = 3


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """The files below ``root`` as (path, length, modification_time), from Spark's binary
    file source with its content column pruned (no file is read). Like every Spark file
    source it skips hidden names (starting with ``.`` or ``_``) and empty files; ``walk_files`` doesn't."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", "length", F.col("modificationTime").alias("modification_time"))


_ENTRY = "path string, is_folder boolean, length bigint, modification_time timestamp"
# Entries that a task hands on at a time.
ENTRIES_AT_ONCE = 50_000


def _opened(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root`` and the path on it. A plain path or ``file:`` URI is taken as
    spelled, blanks and all; other URIs are those that Arrow knows, such as ``hdfs`` and ``s3``."""
    for local in ("file://", "file:", ""):
        if root.startswith(f"{local}/"):
            return fs.LocalFileSystem(), root.removeprefix(local)
    return fs.FileSystem.from_uri(root)


def walk_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as (path, length, modification_time), whatever its name or size.

    Unlike Spark's file sources, this lists hidden and empty files and those in hidden folders. Paths
    are relative to ``root``, spelled as stored. The tree is walked level by level: tasks list the
    folders of one level, spread over the cluster, and find those of the next. What they find is kept in
    the shared folder, so neither files nor folders pass through the driver. Folders that vanish
    meanwhile count as empty; a missing root is an error.
    """
    home, top = _opened(root)
    if home.get_file_info(top).type != fs.FileType.Directory:
        raise FileNotFoundError(root)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, top = _opened(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = home.get_file_info(fs.FileSelector(f"{top.rstrip('/')}/{folder}", allow_not_found=True))
                for at in range(0, len(found), ENTRIES_AT_ONCE):
                    some = [x for x in found[at : at + ENTRIES_AT_ONCE] if x.type in (fs.FileType.File, fs.FileType.Directory)]
                    columns = {
                        "path": pa.array([f"{folder}/{x.base_name}".lstrip("/") for x in some], pa.string()),
                        "is_folder": pa.array([x.type == fs.FileType.Directory for x in some], pa.bool_()),
                        "length": pa.array([x.size for x in some], pa.int64()),
                        "modification_time": pa.array([x.mtime_ns // 1000 for x in some], pa.timestamp("us", "UTC")),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    kept = scratch_dir(spark, "walk")
    levels, folders, n = [], spark.createDataFrame([("",)], "path string"), 1
    while n:
        spread_out = folders.repartition(min(n, 8 * spark.sparkContext.defaultParallelism))
        path = f"{kept}/level={len(levels)}"
        spread_out.mapInArrow(listed, _ENTRY).write.parquet(path)
        levels.append(spark.read.schema(_ENTRY).parquet(path))
        folders = levels[-1].where("is_folder").select("path")
        n = folders.count()
    return reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")


def directory_inventory(files: DataFrame) -> DataFrame:
    """Files and bytes directly in every directory of (path, length) rows."""
    return (
        files.withColumn("directory", P.parent_dir("path"))
        .groupBy("directory")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    )


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows with copies removed."""
    return load(spark, data_dir, "file_listing").dropDuplicates(["listed_at", "path"])


def latest_listing(files: DataFrame) -> DataFrame:
    """Rows of the listing with the greatest time (a scalar subquery picks it)."""
    return files.where(F.col("listed_at") == files.select(F.max("listed_at")).scalar())


def listing_steps(files: DataFrame) -> DataFrame:
    """(listed_at, prev_at): every listing time with the time of the listing before it.

    One row per listing time (listings are taken a few times a month, so the table stays
    tiny); it is broadcast to joins when its row count is within the bound.
    """
    times = files.select("listed_at").distinct()
    w = Window.orderBy("listed_at")
    return bounded_broadcast(times.select("listed_at", F.lag("listed_at").over(w).alias("prev_at")))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes directly in every directory of each listing."""
    files = entries(spark, data_dir).withColumn("directory", P.parent_dir("path"))
    return files.groupBy("listed_at", "directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes below every directory of each listing, at any depth."""
    files = entries(spark, data_dir).select("listed_at", "length", F.explode(P.ancestors("path")).alias("directory"))
    return files.groupBy("listed_at", "directory").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directories of the latest listing holding at least two files smaller than a block."""
    files = latest_listing(entries(spark, data_dir)).withColumn("directory", P.parent_dir("path"))
    agg = files.groupBy("directory").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("length") < F.col("block_size")).alias("small_files"),
        F.sum("length").cast("bigint").alias("bytes"),
    )
    return agg.where(F.col("small_files") >= 2).select("directory", "files", "small_files", "bytes")


def listing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files added, removed or modified between each listing and the one before it."""
    files = entries(spark, data_dir).select("listed_at", "path", "length", "modification_time")
    steps = listing_steps(files)
    later = files.join(steps.where(F.col("prev_at").isNotNull()), "listed_at").alias("b")
    nxt = steps.where(F.col("prev_at").isNotNull()).select(
        F.col("prev_at").alias("listed_at"), F.col("listed_at").alias("next_at")
    )
    earlier = files.join(nxt, "listed_at").alias("a")
    j = earlier.join(
        later, (F.col("a.next_at") == F.col("b.listed_at")) & (F.col("a.path") == F.col("b.path")), "full"
    )
    change = (
        F.when(F.col("a.path").isNull(), "added")
        .when(F.col("b.path").isNull(), "removed")
        .when(
            ~F.col("a.length").eqNullSafe(F.col("b.length"))
            | ~F.col("a.modification_time").eqNullSafe(F.col("b.modification_time")),
            "modified",
        )
    )
    return j.select(
        F.coalesce(F.col("b.listed_at"), F.col("a.next_at")).alias("listed_at"),
        F.coalesce(F.col("b.path"), F.col("a.path")).alias("path"),
        change.alias("change"),
        F.col("b.length").alias("length"),
    ).where(F.col("change").isNotNull())


def replication_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the latest listing with fewer replicas than configured."""
    files = latest_listing(entries(spark, data_dir))
    return files.where(F.col("replication") < CONFIGURED_REPLICATION).select("path", "replication", "length", "owner")


def file_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per power-of-two size class in each listing."""
    files = entries(spark, data_dir).withColumn("size_bits", P.size_bits("length"))
    return files.groupBy("listed_at", "size_bits").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


def owner_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per owner in each listing, plus a total row per listing."""
    files = entries(spark, data_dir)
    rolled = files.rollup("listed_at", "owner").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )
    return rolled.where(F.col("_g") < 3).select(
        "listed_at", "owner", (F.col("_g") == 1).alias("is_total"), "files", "bytes"
    )


def largest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest files of the latest listing, ties by path."""
    files = latest_listing(entries(spark, data_dir)).select("path", "length", "modification_time")
    return top_k(files, [F.col("length").desc(), F.col("path").asc()], 20)


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per top-level directory in each listing and the change since the previous one."""
    files = entries(spark, data_dir)
    per_top = files.groupBy("listed_at", P.top_directory("path").alias("top_directory")).agg(
        F.sum("length").cast("bigint").alias("bytes")
    )
    steps = listing_steps(files)
    cur = per_top.join(steps, "listed_at").alias("c")
    nxt = steps.where(F.col("prev_at").isNotNull()).select(
        F.col("prev_at").alias("listed_at"), F.col("listed_at").alias("next_at")
    )
    prev = per_top.join(nxt, "listed_at").alias("p")
    j = cur.join(
        prev,
        (F.col("c.listed_at") == F.col("p.next_at")) & (F.col("c.top_directory") == F.col("p.top_directory")),
        "full",
    )
    bytes_now = F.coalesce(F.col("c.bytes"), F.lit(0))
    has_prev = F.col("c.prev_at").isNotNull() | F.col("p.next_at").isNotNull()
    return j.select(
        F.coalesce(F.col("c.listed_at"), F.col("p.next_at")).alias("listed_at"),
        F.coalesce(F.col("c.top_directory"), F.col("p.top_directory")).alias("top_directory"),
        bytes_now.cast("bigint").alias("bytes"),
        F.when(has_prev, bytes_now - F.coalesce(F.col("p.bytes"), F.lit(0))).cast("bigint").alias("delta_bytes"),
    )


def listing_stale_files(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Files that every listing shows unchanged and that are more than ``days`` days older than
    the latest one, counted per owner and top directory."""
    files = load(spark, data_dir, "file_listing")
    latest, listings = F.lit(files.select(F.max("listed_at")).scalar()), files.select(F.count_distinct("listed_at")).scalar()
    version = F.struct("length", "modification_time")
    per_path = files.groupBy("path").agg(
        F.count_distinct("listed_at").alias("seen"), F.min(version).alias("first"), F.max(version).alias("last"), F.max_by("owner", "listed_at").alias("owner")
    )
    stale = per_path.where((F.col("seen") == listings) & (F.col("first") == F.col("last")) & (F.col("last.modification_time") < latest - F.expr(f"interval {days} days")))
    return stale.groupBy("owner", P.top_directory("path").alias("top_directory")).agg(F.count("*").alias("files"), F.sum("last.length").alias("bytes"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_FILES = "f AS (SELECT DISTINCT ON (listed_at, path) * FROM file_listing)"
_DIR = "regexp_extract(path, '^(.*)/', 1)"
_LATEST = f"{_FILES}, l AS (SELECT * FROM f WHERE listed_at = (SELECT max(listed_at) FROM f))"

FILE_INVENTORY_SQL = f"""
WITH {_FILES}
SELECT listed_at, {_DIR} AS directory, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes FROM f GROUP BY 1, 2
"""

DIRECTORY_ROLLUP_SQL = f"""
WITH {_FILES},
a AS (SELECT listed_at, length, path, '/' AS directory FROM f
      UNION
      SELECT listed_at, length, path, left(path, p - 1) AS directory
      FROM f, unnest(list_filter(range(1, length(path) + 1), lambda i: substr(path, i, 1) = '/')) AS t(p) WHERE p > 1)
SELECT listed_at, directory, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes FROM a GROUP BY 1, 2
"""

SMALL_FILE_REPORT_SQL = f"""
WITH {_LATEST}
SELECT {_DIR} AS directory, count(*)::BIGINT AS files, count(*) FILTER (WHERE length < block_size)::BIGINT AS small_files,
       sum(length)::BIGINT AS bytes
FROM l GROUP BY 1 HAVING small_files >= 2
"""

LISTING_DIFF_SQL = f"""
WITH {_FILES},
t AS (SELECT listed_at, lag(listed_at) OVER (ORDER BY listed_at) AS prev_at FROM (SELECT DISTINCT listed_at FROM f)),
b AS (SELECT f.*, t.prev_at FROM f JOIN t USING (listed_at) WHERE t.prev_at IS NOT NULL),
a AS (SELECT f.*, t.listed_at AS next_at FROM f JOIN t ON f.listed_at = t.prev_at)
SELECT coalesce(b.listed_at, a.next_at) AS listed_at, coalesce(b.path, a.path) AS path,
       CASE WHEN a.path IS NULL THEN 'added' WHEN b.path IS NULL THEN 'removed' ELSE 'modified' END AS change,
       b.length
FROM a FULL JOIN b ON a.next_at = b.listed_at AND a.path = b.path
WHERE a.path IS NULL OR b.path IS NULL OR a.length IS DISTINCT FROM b.length
   OR a.modification_time IS DISTINCT FROM b.modification_time
"""

REPLICATION_AUDIT_SQL = f"""
WITH {_LATEST} SELECT path, replication, length, owner FROM l WHERE replication < 3
"""

FILE_SIZE_HISTOGRAM_SQL = f"""
WITH {_FILES}
SELECT listed_at, (CASE WHEN length = 0 THEN 0 ELSE floor(log2(length))::INTEGER + 1 END)::INTEGER AS size_bits,
       count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes FROM f GROUP BY 1, 2
"""

OWNER_USAGE_SQL = f"""
WITH {_FILES}
SELECT listed_at, owner, false AS is_total, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes FROM f GROUP BY 1, 2
UNION ALL
SELECT listed_at, NULL AS owner, true AS is_total, count(*)::BIGINT, sum(length)::BIGINT FROM f GROUP BY 1
"""

LISTING_STALE_FILES_SQL = f"""
WITH {_FILES},
p AS (SELECT path, arg_max(owner, listed_at) AS owner, max(length) AS length FROM f GROUP BY path
      HAVING count(*) = (SELECT count(DISTINCT listed_at) FROM f) AND min(length) = max(length)
         AND min(modification_time) = max(modification_time)
         AND max(modification_time) < (SELECT max(listed_at) FROM f) - INTERVAL 90 DAY)
SELECT owner, '/' || regexp_extract(path, '^/?([^/]*)', 1) AS top_directory, count(*)::BIGINT AS files, sum(length)::BIGINT AS bytes
FROM p GROUP BY 1, 2
"""

LARGEST_FILES_SQL = f"""
WITH {_LATEST} SELECT path, length, modification_time FROM l ORDER BY length DESC, path LIMIT 20
"""

STORAGE_GROWTH_SQL = f"""
WITH {_FILES},
t AS (SELECT listed_at, lag(listed_at) OVER (ORDER BY listed_at) AS prev_at FROM (SELECT DISTINCT listed_at FROM f)),
g AS (SELECT listed_at, '/' || regexp_extract(path, '^/?([^/]*)', 1) AS top_directory, sum(length) AS bytes
      FROM f GROUP BY 1, 2),
c AS (SELECT g.*, t.prev_at FROM g JOIN t USING (listed_at)),
p AS (SELECT g.*, t.listed_at AS next_at FROM g JOIN t ON g.listed_at = t.prev_at)
SELECT coalesce(c.listed_at, p.next_at) AS listed_at, coalesce(c.top_directory, p.top_directory) AS top_directory,
       coalesce(c.bytes, 0)::BIGINT AS bytes,
       CASE WHEN c.prev_at IS NOT NULL OR p.next_at IS NOT NULL THEN coalesce(c.bytes, 0) - coalesce(p.bytes, 0) END::BIGINT
           AS delta_bytes
FROM c FULL JOIN p ON c.listed_at = p.next_at AND c.top_directory = p.top_directory
"""
