"""Keyed aggregates maintained by a streaming query and read back as one table.

A streaming aggregation in update mode emits, for every micro-batch, the keys whose
aggregate changed, with the new values. ``write_updates`` stores each micro-batch's rows in
its own folder ``<out>/batch=<id>``, replacing that folder if the batch is run again after a
failure, so the stored result is exactly-once together with the query's checkpoint.
``current_values`` reads the latest row of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.relational import latest_per_key


# Waiting files that a micro-batch takes, in bytes. Every micro-batch has a fixed cost, because it commits
# each partition of the state, so their number must follow the size of the input, not its number of files.
BYTES_PER_TRIGGER = 1 << 30


def table_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int | None = BYTES_PER_TRIGGER
) -> DataFrame:
    """A table below ``data_dir`` as a file stream, be it one file or a folder of part files.

    A micro-batch takes files of up to ``bytes_per_trigger`` bytes together, and at least one file.
    Without ``bytes_per_trigger``, all files there arrive in one micro-batch.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if file_system.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def write_updates(out_path: str):
    """A ``foreachBatch`` function storing each micro-batch's updated rows under ``out_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return write


def current_values(spark: SparkSession, out_path: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest stored row of every key."""
    rows = spark.read.parquet(out_path)
    latest = latest_per_key(rows.select(*columns, "batch"), list(key), ["batch"])
    return latest.select(*columns)


def run_to_end(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
