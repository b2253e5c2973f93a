"""Applying the staff change feed to a versioned table as a stream of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load, scratch_dir
from quarry.plans.staff import batch_winners
from quarry.plans.tables import apply_winners
from quarry.sources.versioned import VersionedTable
from quarry.streaming.snapshots import run_to_end, table_stream


def apply_micro_batch(table: VersionedTable, work_dir: str):
    """A ``foreachBatch`` function applying every change batch of a micro-batch in order.

    Each change batch becomes one table version tagged with its batch id (see
    ``quarry.plans.tables.apply_winners``). Batches at or below the last tag are skipped,
    so a micro-batch replayed after a failure applies nothing twice.
    """

    def apply(changes: DataFrame, micro_batch_id: int) -> None:
        spark = changes.sparkSession
        changes.where(F.col("staff_id").isNull()).write.mode("overwrite").parquet(
            f"{work_dir}/quarantine/micro={micro_batch_id}"
        )
        path = f"{work_dir}/winners/micro={micro_batch_id}"
        batch_winners(changes).write.mode("overwrite").parquet(path)
        apply_winners(table.refresh(), spark.read.parquet(path))

    return apply


def start_change_apply(changes: DataFrame, table: VersionedTable, checkpoint: str, work_dir: str):
    """Start a streaming query applying a change stream to ``table``; rejected changes and
    per-micro-batch winners are kept below ``work_dir``."""
    return (
        changes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply_micro_batch(table, work_dir))
        .trigger(availableNow=True)
        .start()
    )


def staff_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed. Its files arrive together, so that no batch is split."""
    return table_stream(spark, data_dir, "staff_changes", bytes_per_trigger=None)


def streaming_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff register after the change stream is applied batch by batch."""
    staff = load(spark, data_dir, "staff")
    work = scratch_dir(spark, "streaming_change_apply")
    table = VersionedTable.create(spark, f"{work}/table", staff.schema, staff)
    run_to_end(
        start_change_apply(staff_changes_stream(spark, data_dir), table, f"{work}/checkpoint", f"{work}/work")
    )
    return table.refresh().read().select("staff_id", "name", "department", "age", "updated_at")
