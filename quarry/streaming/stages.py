"""The per-stage task summary maintained over a stream of event-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.context import scratch_dir
from quarry.functions import eventlog as EL
from quarry.plans.eventlog import STAGE_KEY, stage_summary
from quarry.streaming.snapshots import current_values, run_to_end, write_updates, table_stream

SUMMARY_COLUMNS = [
    *STAGE_KEY,
    "tasks",
    "failed_tasks",
    "executor_run_time_ms",
    "memory_bytes_spilled",
    "disk_bytes_spilled",
    "shuffle_bytes_written",
]


def start_stage_summary(lines: DataFrame, out_path: str, checkpoint: str):
    """Start a streaming query summarising task-end events per stage attempt.

    Lines that are not events are skipped without stopping the query.
    """
    tasks = EL.task_ends(EL.events(lines, only=(EL.TASK_END,)))
    return (
        stage_summary(tasks)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_updates(out_path))
        .trigger(availableNow=True)
        .start()
    )


def current_summary(spark: SparkSession, out_path: str) -> DataFrame:
    return current_values(spark, out_path, STAGE_KEY, SUMMARY_COLUMNS)


def eventlog_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "eventlog_lines")


def streaming_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage summary of the event-log lines, maintained by a restartable streaming query."""
    work = scratch_dir(spark, "streaming_stage_summary")
    run_to_end(start_stage_summary(eventlog_lines_stream(spark, data_dir), f"{work}/summary", f"{work}/checkpoint"))
    return current_summary(spark, f"{work}/summary")
