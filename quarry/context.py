"""Session-level helpers: input tables, scratch folders and size-checked broadcasts."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a side may hold before it is broadcast; beyond it the join shuffles instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than there are cores.

    A table stored as a few large row groups scans in a few tasks; CPU-heavy work after it
    (parsing, tokenizing) would then run on a few cores. Large inputs already split into
    many partitions and are returned unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data.

    Taken from ``spark.checkpoint.dir``, or from the folder set with
    ``SparkContext.setCheckpointDir``. Jobs that write intermediate tables or stream
    checkpoints keep them below this folder, never on a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location all executors can reach."
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared root for one run of a job."""
    return f"{shared_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unchanged and the join falls back to a shuffle (adaptive execution may still switch it
    to a broadcast once the real size is known).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority added)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def reads_from(df: DataFrame, spark: SparkSession, path: str) -> bool:
    """Whether any input file of ``df`` lies at or below ``path``.

    Both sides are qualified by the file system, so ``file:///x`` and ``file:/x`` compare equal.
    Spark names input files percent-encoded. Each folder is looked at once, not each file.
    """
    target = qualified(spark, path)
    names: dict[str, set[str]] = {}
    for file in df.inputFiles():
        folder, _, name = unquote(file).rpartition("/")
        names.setdefault(folder, set()).add(name)
    for folder, held in names.items():
        folder = qualified(spark, folder)
        if f"{folder}/".startswith(f"{target}/") or (target.startswith(f"{folder}/") and target[len(folder) + 1 :] in held):
            return True
    return False
