"""Jobs over Spark application event logs.

The input is the lines of event-log files as stored (``log_path``, ``line_no``, ``line``).
An application's id comes from its log folder, so rolled files of one application are read
together. All jobs share one parse (``quarry.functions.eventlog``) and aggregate with
partial aggregates, so a long-running application that wrote a large share of the lines is
pre-combined on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load, scratch_dir, spread
from quarry.functions import eventlog as EL
from quarry.operators.graph import longest_paths
from quarry.operators.relational import top_k
from quarry.operators.sequence import running_sum
from quarry.plans.words import histogram_quantiles
from quarry.sources.files import read_numbered_lines, write_parquet

STAGE_KEY = ["app_id", "stage_id", "stage_attempt_id"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "eventlog_lines"))


def _task_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return EL.task_ends(EL.events(_lines(spark, data_dir), only=(EL.TASK_END,)))


def read_event_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """The lines of the Spark event-log files below ``log_dir``, compressed (``.zstd``) or not, as
    (log_path, line_no, line), exactly as written and with line numbers counted per file."""
    lines = read_numbered_lines(spark, log_dir, exact=True)
    return lines.select(F.regexp_replace("file", r"\.zstd$", "").alias("log_path"), "line_no", F.col("value").alias("line"))


def load_event_folder(spark: SparkSession, log_dir: str, target: str) -> DataFrame:
    """Load all event logs below ``log_dir`` into one table at ``target``, in one pass.

    Returns the events: (app_id, log_file, line_no, event, line). Lines that are not events are
    stored beside them, in partitions of their own by reason (``status=blank``, ``malformed`` or
    ``no_event``), with file and position.
    """
    lines = EL.name_events(spread(read_event_logs(spark, log_dir)))
    rows = lines.select(
        EL.app_id("log_path").alias("app_id"), F.substring_index("log_path", "/", -1).alias("log_file"), "line_no", "event", "line", "status"
    )
    rows.write.partitionBy("status").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).where("status = 'event'").drop("status")


def stage_summary_from_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """The per-stage-attempt task summary of the event-log files below ``log_dir``."""
    return stage_summary(EL.task_ends(EL.events(spread(read_event_logs(spark, log_dir)), only=(EL.TASK_END,))))


def stage_summary(tasks: DataFrame) -> DataFrame:
    """Tasks, failures, run time, spill and shuffle bytes per application and stage attempt."""
    return tasks.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(False))).alias("failed_tasks"),
        F.coalesce(F.sum("run_time_ms"), F.lit(0)).cast("bigint").alias("executor_run_time_ms"),
        F.coalesce(F.sum("memory_spilled"), F.lit(0)).cast("bigint").alias("memory_bytes_spilled"),
        F.coalesce(F.sum("disk_spilled"), F.lit(0)).cast("bigint").alias("disk_bytes_spilled"),
        F.coalesce(F.sum("shuffle_written"), F.lit(0)).cast("bigint").alias("shuffle_bytes_written"),
    )


def measured_tasks(tasks: DataFrame) -> DataFrame:
    """Successful task ends that report an executor run time."""
    return tasks.where((F.col("failed") == F.lit(False)) & F.col("run_time_ms").isNotNull())


def eventlog_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application and stage attempt: tasks, failures, run time, spill and shuffle bytes."""
    return stage_summary(_task_ends(spark, data_dir))


def eventlog_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines; events and rejected lines go to separate tables. Returns the rejects."""
    parsed = EL.parse_lines(_lines(spark, data_dir))
    out = scratch_dir(spark, "eventlog_parse")
    write_parquet(
        parsed.where(F.col("status") == "event").select("app_id", "log_path", "line_no", "e"), f"{out}/events"
    )
    write_parquet(
        parsed.where(F.col("status") != "event").select("log_path", "line_no", F.col("status").alias("reason")),
        f"{out}/rejected",
    )
    return spark.read.parquet(f"{out}/rejected")


def eventlog_task_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed table of finished tasks, written as Parquet; lines that are not events are
    quarantined. Returns the task table as stored."""
    parsed = EL.parse_lines(_lines(spark, data_dir))
    out = scratch_dir(spark, "eventlog_tasks")
    evs = parsed.where(F.col("status") == "event").select(
        "app_id", "log_path", "line_no", F.col("e.Event").alias("event"), "e"
    )
    tasks = EL.task_ends(evs).drop("failure_class")
    write_parquet(tasks, f"{out}/tasks")
    write_parquet(
        parsed.where(F.col("status") != "event").select("log_path", "line_no", F.col("status").alias("reason")),
        f"{out}/rejected",
    )
    return spark.read.parquet(f"{out}/tasks")


def eventlog_app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application: name, start and end, jobs, stage attempts, tasks, failures, files."""
    p = EL.parse_lines(_lines(spark, data_dir))
    ev = F.col("e.Event")
    is_ev = F.col("status") == "event"
    start = F.when(ev == EL.APP_START, F.struct(F.col("e.Timestamp").alias("ts"), F.col("e.`App Name`").alias("n")))
    summary = p.groupBy("app_id").agg(
        F.count_if(is_ev).alias("_events"),
        F.min(start).alias("_start"),
        F.max(F.when(ev == EL.APP_END, F.col("e.Timestamp"))).alias("end_ms"),
        F.count_if(ev == EL.APP_END).alias("_ends"),
        F.count_distinct(F.when(ev == EL.JOB_START, F.col("e.`Job ID`"))).alias("jobs"),
        F.count_distinct(
            F.when(
                ev == EL.STAGE_SUBMITTED,
                F.struct(F.col("e.`Stage Info`.`Stage ID`"), F.col("e.`Stage Info`.`Stage Attempt ID`")),
            )
        ).alias("stage_attempts"),
        F.count_if(ev == EL.TASK_END).alias("tasks"),
        F.count_if((ev == EL.TASK_END) & F.coalesce(F.col("e.`Task Info`.Failed"), F.lit(False))).alias(
            "failed_tasks"
        ),
        F.count_distinct("log_path").alias("log_files"),
    )
    return summary.where(F.col("_events") > 0).select(
        "app_id",
        F.col("_start.n").alias("app_name"),
        F.col("_start.ts").alias("start_ms"),
        "end_ms",
        (F.col("_ends") > 0).alias("finished"),
        "jobs",
        "stage_attempts",
        "tasks",
        "failed_tasks",
        "log_files",
    )


def eventlog_executor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, failures and run time per executor and host of each application."""
    tasks = _task_ends(spark, data_dir)
    return tasks.groupBy("app_id", "executor_id", "host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.coalesce(F.col("failed"), F.lit(False))).alias("failed_tasks"),
        F.coalesce(F.sum("run_time_ms"), F.lit(0)).cast("bigint").alias("executor_run_time_ms"),
    )


def eventlog_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed tasks per application and failure class."""
    tasks = _task_ends(spark, data_dir)
    return (
        tasks.where(F.col("failed") == F.lit(True))
        .groupBy("app_id", "failure_class")
        .agg(F.count(F.lit(1)).alias("failed_tasks"))
    )


def eventlog_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: stages, submission, completion, duration and result."""
    evs = EL.events(_lines(spark, data_dir), only=(EL.JOB_START, EL.JOB_END))
    starts = (
        evs.where(F.col("event") == EL.JOB_START)
        .select(
            "app_id",
            F.col("e.`Job ID`").alias("job_id"),
            F.when(F.col("e.`Stage IDs`").isNotNull(), F.size("e.`Stage IDs`")).cast("int").alias("num_stages"),
            F.col("e.`Submission Time`").alias("submitted_ms"),
        )
        .groupBy("app_id", "job_id")
        .agg(F.max("num_stages").alias("num_stages"), F.min("submitted_ms").alias("submitted_ms"))
    )
    ends = (
        evs.where(F.col("event") == EL.JOB_END)
        .select(
            "app_id",
            F.col("e.`Job ID`").alias("job_id"),
            F.struct(F.col("e.`Completion Time`").alias("t"), F.col("e.`Job Result`.Result").alias("r")).alias("c"),
        )
        .groupBy("app_id", "job_id")
        .agg(F.max("c").alias("c"))
    )
    j = starts.join(ends, ["app_id", "job_id"], "left")
    return j.select(
        "app_id",
        "job_id",
        "num_stages",
        "submitted_ms",
        F.col("c.t").alias("completed_ms"),
        (F.col("c.t") - F.col("submitted_ms")).alias("duration_ms"),
        F.col("c.r").alias("result"),
    )


def eventlog_stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowest against median successful task run time per stage attempt."""
    tasks = measured_tasks(_task_ends(spark, data_dir))
    agg = tasks.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("measured_tasks"),
        F.max("run_time_ms").alias("max_run_ms"),
        F.median("run_time_ms").cast("double").alias("median_run_ms"),
    )
    return agg.withColumn(
        "skew_ratio",
        F.when(F.col("median_run_ms") != 0, F.col("max_run_ms") / F.col("median_run_ms")),
    )


def eventlog_top_spill_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stage attempts that spilled the most bytes (memory plus disk)."""
    s = eventlog_stage_summary(spark, data_dir)
    spilled = s.select(*STAGE_KEY, (F.col("memory_bytes_spilled") + F.col("disk_bytes_spilled")).alias("spilled_bytes"))
    return top_k(
        spilled.where(F.col("spilled_bytes") > 0),
        [F.col("spilled_bytes").desc(), *[F.col(c).asc() for c in STAGE_KEY]],
        10,
    )


def eventlog_max_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak number of tasks running at once in each application, and when it is first reached.

    A task runs over [launch, finish). Launches count +1 and finishes -1; the changes are
    first summed per (application, instant), so the running count at an instant is the
    cumulative sum of those net changes in time order. The cumulative sum is taken over
    range partitions of (application, instant), so a long-running application's instants
    are summed by several tasks. Tasks that lack a time run at no instant; an application of only such
    tasks has a peak of 0, never reached.
    """
    return peak_concurrency(_task_ends(spark, data_dir))


def peak_concurrency(tasks: DataFrame) -> DataFrame:
    """``max_running`` and ``first_peak_ms`` for each application of ``tasks``."""
    timed = F.col("launch_ms").isNotNull() & F.col("finish_ms").isNotNull()
    steps = tasks.select(
        "app_id",
        F.explode(
            F.array(
                F.struct(F.when(timed, F.col("launch_ms")).alias("t"), F.when(timed, 1).otherwise(0).alias("d")),
                F.struct(F.when(timed, F.col("finish_ms")).alias("t"), F.when(timed, -1).otherwise(0).alias("d")),
            )
        ).alias("s"),
    ).select("app_id", F.col("s.t").alias("t"), F.col("s.d").alias("d"))
    # The per-instant changes are a small aggregate; checkpointing them lets the running
    # sum look at them twice (group sizes, then the sum) without parsing the lines again.
    net = steps.groupBy("app_id", "t").agg(F.sum("d").alias("d")).checkpoint(eager=True)
    running = running_sum(net, ["app_id"], ["t"], "d", "running")
    return running.groupBy("app_id").agg(
        F.max("running").cast("bigint").alias("max_running"),
        F.min_by("t", F.struct(-F.col("running"), F.col("t").isNull(), F.col("t"))).alias("first_peak_ms"),
    )


def eventlog_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest chain of dependent stage durations in every job; 0 for jobs without stages."""
    evs = EL.events(_lines(spark, data_dir), only=(EL.JOB_START, EL.STAGE_SUBMITTED, EL.STAGE_COMPLETED))
    job_stages = evs.where(F.col("event") == EL.JOB_START).select(
        "app_id", F.col("e.`Job ID`").alias("job_id"), F.explode_outer("e.`Stage IDs`").alias("stage_id")
    ).dropDuplicates()
    info = F.col("e.`Stage Info`")
    stages = (
        evs.where(F.col("event").isin(EL.STAGE_SUBMITTED, EL.STAGE_COMPLETED))
        .select(
            "app_id",
            info["Stage ID"].alias("stage_id"),
            F.when(F.col("event") == EL.STAGE_SUBMITTED, info["Submission Time"]).alias("sub"),
            F.when(F.col("event") == EL.STAGE_COMPLETED, info["Completion Time"]).alias("done"),
            F.when(F.col("event") == EL.STAGE_SUBMITTED, info["Parent IDs"]).alias("parents"),
        )
        .groupBy("app_id", "stage_id")
        .agg(
            F.min("sub").alias("sub"),
            F.max("done").alias("done"),
            F.array_distinct(F.flatten(F.collect_list("parents"))).alias("parents"),
        )
    )
    dag = job_stages.join(stages, ["app_id", "stage_id"], "left").select(
        "app_id",
        "job_id",
        F.col("stage_id").alias("node"),
        F.coalesce(F.col("done") - F.col("sub"), F.lit(0)).cast("bigint").alias("weight"),
        F.coalesce(F.col("parents"), F.array().cast("array<int>")).alias("parents"),
    )
    paths = longest_paths(dag, ["app_id", "job_id"])
    return paths.select(
        "app_id",
        F.col("job_id").cast("int").alias("job_id"),
        F.col("length").alias("critical_path_ms"),
        F.col("nodes").alias("path_stages"),
    )


def approx_task_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of successful task run time per application.

    Run times are first counted per (application, run time), a partial aggregate; the
    quantiles are then read off each application's cumulative histogram at the nearest rank,
    so they are exact (which also meets any approximation bound).
    """
    tasks = measured_tasks(_task_ends(spark, data_dir))
    hist = tasks.groupBy("app_id", "run_time_ms").agg(F.count(F.lit(1)).alias("n"))
    out = histogram_quantiles(
        hist, "app_id", "run_time_ms", "n", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, "measured_tasks"
    )
    return out.select("app_id", "measured_tasks", "p50_ms", "p95_ms", "p99_ms")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_EVENTS_CTE = """ev AS (
    SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, log_path, line_no, line::JSON AS j,
           line ->> '$.Event' AS event
    FROM eventlog_lines
    WHERE NOT regexp_full_match(line, '\\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.Event') = 'VARCHAR'),
te AS (
    SELECT app_id, (j ->> '$."Stage ID"')::INTEGER AS stage_id, (j ->> '$."Stage Attempt ID"')::INTEGER AS stage_attempt_id,
           (j ->> '$."Task Info"."Task ID"')::BIGINT AS task_id,
           j ->> '$."Task Info"."Executor ID"' AS executor_id, j ->> '$."Task Info"."Host"' AS host,
           (j ->> '$."Task Info"."Launch Time"')::BIGINT AS launch_ms, (j ->> '$."Task Info"."Finish Time"')::BIGINT AS finish_ms,
           (j ->> '$."Task Info"."Failed"')::BOOLEAN AS failed,
           j ->> '$."Task End Reason"."Reason"' AS end_reason,
           j ->> '$."Task End Reason"."Class Name"' AS failure_class,
           (j ->> '$."Task Metrics"."Executor Run Time"')::BIGINT AS run_time_ms,
           (j ->> '$."Task Metrics"."Memory Bytes Spilled"')::BIGINT AS memory_spilled,
           (j ->> '$."Task Metrics"."Disk Bytes Spilled"')::BIGINT AS disk_spilled,
           (j ->> '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"')::BIGINT AS shuffle_written
    FROM ev WHERE event = 'SparkListenerTaskEnd')"""

EVENTLOG_STAGE_SUMMARY_SQL = f"""
WITH {_EVENTS_CTE}
SELECT app_id, stage_id, stage_attempt_id, count(*)::BIGINT AS tasks,
       count(*) FILTER (WHERE failed)::BIGINT AS failed_tasks,
       coalesce(sum(run_time_ms), 0)::BIGINT AS executor_run_time_ms,
       coalesce(sum(memory_spilled), 0)::BIGINT AS memory_bytes_spilled,
       coalesce(sum(disk_spilled), 0)::BIGINT AS disk_bytes_spilled,
       coalesce(sum(shuffle_written), 0)::BIGINT AS shuffle_bytes_written
FROM te GROUP BY app_id, stage_id, stage_attempt_id
"""

EVENTLOG_PARSE_QUARANTINE_SQL = """
SELECT log_path, line_no,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
            WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
            ELSE 'no_event' END AS reason
FROM eventlog_lines
WHERE regexp_full_match(line, '\\s*') OR NOT json_valid(line) OR json_type(line) <> 'OBJECT'
   OR json_type(line, '$.Event') IS DISTINCT FROM 'VARCHAR'
"""

EVENTLOG_TASK_TABLE_SQL = f"""
WITH {_EVENTS_CTE}
SELECT app_id, stage_id, stage_attempt_id, task_id, executor_id, host, launch_ms, finish_ms, failed, end_reason,
       run_time_ms, memory_spilled, disk_spilled, shuffle_written FROM te
"""

EVENTLOG_EXECUTOR_SUMMARY_SQL = f"""
WITH {_EVENTS_CTE}
SELECT app_id, executor_id, host, count(*)::BIGINT AS tasks, count(*) FILTER (WHERE failed)::BIGINT AS failed_tasks,
       coalesce(sum(run_time_ms), 0)::BIGINT AS executor_run_time_ms
FROM te GROUP BY app_id, executor_id, host
"""

EVENTLOG_FAILURE_REASONS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT app_id, failure_class, count(*)::BIGINT AS failed_tasks FROM te WHERE failed GROUP BY app_id, failure_class
"""

EVENTLOG_STAGE_SKEW_SQL = f"""
WITH {_EVENTS_CTE}
SELECT app_id, stage_id, stage_attempt_id, count(*)::BIGINT AS measured_tasks, max(run_time_ms)::BIGINT AS max_run_ms,
       median(run_time_ms)::DOUBLE AS median_run_ms,
       CASE WHEN median(run_time_ms) <> 0 THEN max(run_time_ms) / median(run_time_ms) END::DOUBLE AS skew_ratio
FROM te WHERE failed = false AND run_time_ms IS NOT NULL GROUP BY app_id, stage_id, stage_attempt_id
"""

EVENTLOG_TOP_SPILL_STAGES_SQL = f"""
WITH {_EVENTS_CTE}
SELECT app_id, stage_id, stage_attempt_id,
       (coalesce(sum(memory_spilled), 0) + coalesce(sum(disk_spilled), 0))::BIGINT AS spilled_bytes
FROM te GROUP BY app_id, stage_id, stage_attempt_id HAVING spilled_bytes > 0
ORDER BY spilled_bytes DESC, app_id, stage_id, stage_attempt_id LIMIT 10
"""

EVENTLOG_JOB_SUMMARY_SQL = f"""
WITH {_EVENTS_CTE},
s AS (SELECT app_id, (j ->> '$."Job ID"')::INTEGER AS job_id, json_array_length(j, '$."Stage IDs"')::INTEGER AS num_stages,
             (j ->> '$."Submission Time"')::BIGINT AS submitted_ms FROM ev WHERE event = 'SparkListenerJobStart'),
e AS (SELECT app_id, (j ->> '$."Job ID"')::INTEGER AS job_id, (j ->> '$."Completion Time"')::BIGINT AS completed_ms,
             j ->> '$."Job Result"."Result"' AS result FROM ev WHERE event = 'SparkListenerJobEnd')
SELECT s.app_id, s.job_id, s.num_stages, s.submitted_ms, e.completed_ms, e.completed_ms - s.submitted_ms AS duration_ms,
       e.result
FROM s LEFT JOIN e ON s.app_id = e.app_id AND s.job_id = e.job_id
"""

EVENTLOG_APP_SUMMARY_SQL = f"""
WITH {_EVENTS_CTE},
a AS (SELECT app_id,
             max(j ->> '$."App Name"') FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
             max((j ->> '$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
             max((j ->> '$.Timestamp')::BIGINT) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms,
             count(*) FILTER (WHERE event = 'SparkListenerApplicationEnd') > 0 AS finished,
             count(DISTINCT (j ->> '$."Job ID"')::INTEGER) FILTER (WHERE event = 'SparkListenerJobStart')::BIGINT AS jobs,
             count(DISTINCT ((j ->> '$."Stage Info"."Stage ID"') || '/' || (j ->> '$."Stage Info"."Stage Attempt ID"')))
                 FILTER (WHERE event = 'SparkListenerStageSubmitted')::BIGINT AS stage_attempts,
             count(*) FILTER (WHERE event = 'SparkListenerTaskEnd')::BIGINT AS tasks,
             count(*) FILTER (WHERE event = 'SparkListenerTaskEnd' AND (j ->> '$."Task Info"."Failed"')::BOOLEAN)::BIGINT
                 AS failed_tasks
      FROM ev GROUP BY app_id),
f AS (SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, count(DISTINCT log_path)::BIGINT AS log_files
      FROM eventlog_lines GROUP BY 1)
SELECT a.*, f.log_files FROM a JOIN f ON a.app_id = f.app_id
"""

EVENTLOG_MAX_CONCURRENCY_SQL = f"""
WITH {_EVENTS_CTE},
s AS (SELECT app_id, launch_ms AS t, 1 AS d FROM te WHERE launch_ms IS NOT NULL AND finish_ms IS NOT NULL
      UNION ALL SELECT app_id, finish_ms AS t, -1 AS d FROM te WHERE launch_ms IS NOT NULL AND finish_ms IS NOT NULL),
n AS (SELECT app_id, t, sum(d) AS d FROM s GROUP BY app_id, t),
r AS (SELECT app_id, t, sum(d) OVER (PARTITION BY app_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS running FROM n)
SELECT app_id, max(running)::BIGINT AS max_running,
       min(t) FILTER (WHERE running = (SELECT max(running) FROM r r2 WHERE r2.app_id = r.app_id))::BIGINT AS first_peak_ms
FROM r GROUP BY app_id
"""
