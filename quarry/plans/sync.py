"""Keeping a replica of a table in step with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.context import path_exists
from quarry.sources.files import write_parquet

SYNC_SCHEMA = "source_rows bigint, replica_rows bigint, missing bigint, extra bigint, action string"


def compare(source: DataFrame, replica: DataFrame) -> DataFrame:
    """One row: source_rows, replica_rows, missing and extra, comparing rows as multisets.

    Both sides are tagged, unioned and counted per distinct row in one aggregation (nulls
    compare equal), so a row present n times on one side and m on the other adds
    max(n - m, 0) to missing and max(m - n, 0) to extra.
    """
    cols = source.columns
    s = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_r"))
    r = replica.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_r"))
    per_row = s.unionByName(r).groupBy(*cols).agg(F.sum("_s").alias("ns"), F.sum("_r").alias("nr"))
    return per_row.agg(
        F.coalesce(F.sum("ns"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("nr"), F.lit(0)).cast("bigint").alias("replica_rows"),
        F.coalesce(F.sum(F.greatest(F.col("ns") - F.col("nr"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("nr") - F.col("ns"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra"),
    )


def sync_replica(source: DataFrame, replica_path: str) -> DataFrame:
    """Compare the Parquet replica at ``replica_path`` with ``source`` and reload it when
    it is absent, empty ('initial') or differs ('refresh'); otherwise 'none'.

    Returns one row describing the state before any reload. Refuses to overwrite a path
    the source reads from.
    """
    spark = source.sparkSession
    if path_exists(spark, replica_path):
        replica = spark.read.schema(source.schema).parquet(replica_path)
    else:
        replica = spark.createDataFrame([], source.schema)
    counts = compare(source, replica).first()
    if counts.replica_rows == 0:
        action = "initial"
    elif counts.missing + counts.extra > 0:
        action = "refresh"
    else:
        action = "none"
    if action != "none":
        write_parquet(source, replica_path)
    row = (counts.source_rows, counts.replica_rows, counts.missing, counts.extra, action)
    return spark.createDataFrame([row], SYNC_SCHEMA)
