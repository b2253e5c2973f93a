"""Reports over the event logs of SQL gateways and other long sessions: statements, executors
and scheduler pools.

Only lines that are events count (see ``quarry.functions.eventlog``). All files of an
application are read together, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import load, spread
from quarry.functions import eventlog as EL
from quarry.operators.sequence import running_sum

STATEMENT_START = "SparkListenerSQLExecutionStart"
STATEMENT_END = "SparkListenerSQLExecutionEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
HOUR_MS = 3_600_000
ATTEMPT = ["app_id", "stage_id", "stage_attempt_id"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, "gateway_log_lines"))


def executor_lifetimes(lines: DataFrame) -> DataFrame:
    """(app_id, executor_id, added_ms, removed_ms) of every executor that was added."""
    events = EL.events(lines, only=(EXECUTOR_ADDED, EXECUTOR_REMOVED))
    at = F.col("e.Timestamp")
    lives = events.groupBy("app_id", F.col("e.`Executor ID`").alias("executor_id")).agg(
        F.min(F.when(F.col("event") == EXECUTOR_ADDED, at)).alias("added_ms"),
        F.max(F.when(F.col("event") == EXECUTOR_REMOVED, at)).alias("removed_ms"),
    )
    return lives.where("executor_id is not null and added_ms is not null")


def eventlog_executor_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executors added, removed and alive at every moment at which their number may change."""
    lives = executor_lifetimes(_lines(spark, data_dir))
    # an executor removed before it was added was never alive
    lived = "int(removed_ms is null or removed_ms > added_ms)"
    steps = lives.select("app_id", F.expr(f"inline(array(struct(added_ms as at_ms, 1 as added, 0 as removed, {lived} as change), struct(removed_ms as at_ms, 0 as added, 1 as removed, -{lived} as change)))"))
    net = steps.where("at_ms is not null").groupBy("app_id", "at_ms").agg(*[F.sum(c).alias(c) for c in ("added", "removed", "change")]).checkpoint()
    running = running_sum(net, ["app_id"], ["at_ms"], "change", "alive")
    peak = running.groupBy("app_id").agg(F.max("alive").alias("peak_alive"))
    return running.join(peak, "app_id").select("app_id", "at_ms", "added", "removed", "alive", "peak_alive")


def merged_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Unite the overlapping or touching intervals (start, end) of every key."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.select(*keys, "start", "end", F.when(F.col("start") <= reached, 0).otherwise(1).alias("new"))
    numbered = marked.withColumn("island", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island")


def executor_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each executor was held, how long it ran tasks and its longest idle stretch.

    Task times are first united per hour, so that an executor with very many tasks is worked on
    by several Spark tasks; only what is left then meets in one place.
    """
    lines, key = _lines(spark, data_dir), ["app_id", "executor_id"]
    ends = EL.events(lines, only=(EL.APP_END,)).groupBy("app_id").agg(F.max("e.Timestamp").alias("ended_ms"))
    held = executor_lifetimes(lines).join(ends, "app_id", "left").select(*key, "added_ms", F.coalesce("removed_ms", "ended_ms").alias("until_ms")).where("until_ms is not null")
    tasks = EL.task_ends(EL.events(lines, only=(EL.TASK_END,))).select(*key, "launch_ms", "finish_ms")
    work = tasks.join(held, key).select(*key, F.greatest("launch_ms", "added_ms").alias("start"), F.least("finish_ms", "until_ms").alias("end"))
    work = work.where("launch_ms is not null and finish_ms is not null and start < end").withColumn("hour", F.expr(f"start div {HOUR_MS}"))
    busy = merged_intervals(merged_intervals(work, [*key, "hour"]), key)
    before = F.lag("end").over(Window.partitionBy(*key).orderBy("start"))
    worked = busy.withColumn("gap", F.col("start") - before).groupBy(*key).agg(
        F.sum(F.col("end") - F.col("start")).alias("busy_ms"), F.min("start").alias("first"), F.max("end").alias("last"), F.max("gap").alias("gap")
    )
    idle = F.expr("greatest(first - added_ms, until_ms - last, gap)")
    length = F.col("until_ms") - F.col("added_ms")
    return held.join(worked, key, "left").select(*key, length.alias("held_ms"), F.coalesce("busy_ms", F.lit(0)).alias("busy_ms"), F.coalesce(idle, length).alias("longest_idle_ms"))


def submitted_attempts(lines: DataFrame) -> DataFrame:
    """Stage attempts with their submission time, scheduler pool and SQL statement."""
    info, properties = F.col("e.`Stage Info`"), F.col("e.Properties")
    events = EL.events(lines, only=(EL.STAGE_SUBMITTED,))
    return events.groupBy("app_id", info["Stage ID"].alias("stage_id"), info["Stage Attempt ID"].alias("stage_attempt_id")).agg(
        F.min(info["Submission Time"]).alias("submitted_ms"),
        F.coalesce(F.min(properties["spark.scheduler.pool"]), F.lit("default")).alias("pool"),
        F.min(properties["spark.sql.execution.id"]).alias("statement"),
    )


def attempt_work(lines: DataFrame) -> DataFrame:
    """Tasks, their total time and the first launch of every stage attempt."""
    return EL.task_ends(EL.events(lines, only=(EL.TASK_END,))).groupBy(*ATTEMPT).agg(
        F.count("*").alias("tasks"), F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("task_ms"), F.min("launch_ms").alias("launched_ms")
    )


def scheduler_pool_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage attempts, tasks, task time and waiting time per application and scheduler pool."""
    lines = _lines(spark, data_dir)
    attempts = submitted_attempts(lines).join(attempt_work(lines), ATTEMPT, "left").withColumn("wait", F.col("launched_ms") - F.col("submitted_ms"))
    return attempts.groupBy("app_id", "pool").agg(
        F.count("*").alias("stage_attempts"),
        F.coalesce(F.sum("tasks"), F.lit(0)).alias("tasks"),
        F.coalesce(F.sum("task_ms"), F.lit(0)).alias("task_ms"),
        F.avg("wait").alias("avg_wait_ms"),
        F.max("wait").alias("max_wait_ms"),
    )


def sql_statement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SQL statement with its text, duration, outcome, jobs, tasks and task time."""
    lines = _lines(spark, data_dir)
    events = EL.events(lines.where(F.col("line").contains(STATEMENT_START) | F.col("line").contains(STATEMENT_END)))
    begun, ended = F.col("event").endswith(STATEMENT_START), F.col("event").endswith(STATEMENT_END)
    statements = events.where(begun | ended).groupBy("app_id", F.col("e.executionId").alias("execution_id")).agg(
        F.min(F.when(begun, F.struct("e.time", "e.description"))).alias("start"),
        F.max(F.when(ended, F.struct("e.time", F.coalesce("e.errorMessage", F.lit("")).alias("error")))).alias("end"),
    )
    statements = statements.where("start is not null and execution_id is not null").withColumn("statement", F.col("execution_id").cast("string"))
    started = EL.events(lines, only=(EL.JOB_START,)).select("app_id", F.col("e.Properties")["spark.sql.execution.id"].alias("statement"), F.col("e.`Job ID`").alias("job"))
    jobs = started.distinct().groupBy("app_id", "statement").agg(F.count("*").alias("jobs"))
    work = submitted_attempts(lines).join(attempt_work(lines), ATTEMPT).groupBy("app_id", "statement").agg(F.sum("tasks").alias("tasks"), F.sum("task_ms").alias("task_ms"))
    status = F.when(F.col("end").isNull(), "running").when(F.col("end.error") != "", "failed").otherwise("finished")
    return statements.join(jobs, ["app_id", "statement"], "left").join(work, ["app_id", "statement"], "left").select(
        "app_id",
        "execution_id",
        "start.description",
        F.col("start.time").alias("submitted_ms"),
        F.expr("end.time - start.time").alias("duration_ms"),
        status.alias("status"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("jobs", "tasks", "task_ms")],
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_EVENTS = """ev AS MATERIALIZED (
    SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, line::JSON AS j, line ->> '$.Event' AS event
    FROM gateway_log_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.Event') = 'VARCHAR'),
te AS (
    SELECT app_id, (j ->> '$."Stage ID"')::INTEGER AS stage_id, (j ->> '$."Stage Attempt ID"')::INTEGER AS attempt,
           j ->> '$."Task Info"."Executor ID"' AS executor_id, (j ->> '$."Task Info"."Launch Time"')::BIGINT AS launch,
           (j ->> '$."Task Info"."Finish Time"')::BIGINT AS finish
    FROM ev WHERE event = 'SparkListenerTaskEnd'),
st AS (
    SELECT app_id, (j ->> '$."Stage Info"."Stage ID"')::INTEGER AS stage_id,
           (j ->> '$."Stage Info"."Stage Attempt ID"')::INTEGER AS attempt,
           (j ->> '$."Stage Info"."Submission Time"')::BIGINT AS submitted,
           coalesce(j ->> '$.Properties."spark.scheduler.pool"', 'default') AS pool,
           j ->> '$.Properties."spark.sql.execution.id"' AS statement
    FROM ev WHERE event = 'SparkListenerStageSubmitted'),
ad AS (SELECT app_id, j ->> '$."Executor ID"' AS executor_id, (j ->> '$.Timestamp')::BIGINT AS t
       FROM ev WHERE event = 'SparkListenerExecutorAdded'),
re AS (SELECT app_id, j ->> '$."Executor ID"' AS executor_id, (j ->> '$.Timestamp')::BIGINT AS t
       FROM ev WHERE event = 'SparkListenerExecutorRemoved')"""

EVENTLOG_EXECUTOR_TIMELINE_SQL = f"""
WITH {_EVENTS},
s AS (SELECT app_id, t, 1 AS a, 0 AS r FROM ad UNION ALL SELECT app_id, re.t, 0, 1 FROM re JOIN ad USING (app_id, executor_id)),
n AS (SELECT app_id, t AS at_ms, sum(a)::BIGINT AS added, sum(r)::BIGINT AS removed FROM s GROUP BY 1, 2),
c AS (SELECT *, (sum(added - removed) OVER (PARTITION BY app_id ORDER BY at_ms))::BIGINT AS alive FROM n)
SELECT *, max(alive) OVER (PARTITION BY app_id) AS peak_alive FROM c
"""

EXECUTOR_IDLE_TIME_SQL = f"""
WITH {_EVENTS},
en AS (SELECT app_id, (j ->> '$.Timestamp')::BIGINT AS t FROM ev WHERE event = 'SparkListenerApplicationEnd'),
h AS (SELECT ad.app_id, ad.executor_id, ad.t AS a, coalesce(re.t, en.t) AS b
      FROM ad LEFT JOIN re USING (app_id, executor_id) LEFT JOIN en USING (app_id) WHERE coalesce(re.t, en.t) IS NOT NULL),
w AS (SELECT app_id, executor_id, greatest(launch, a) AS s, least(finish, b) AS e FROM te JOIN h USING (app_id, executor_id)
      WHERE greatest(launch, a) < least(finish, b)
      UNION ALL SELECT app_id, executor_id, b, b FROM h),
g AS (SELECT w.*, h.a, h.b, coalesce(max(e) OVER (PARTITION BY app_id, executor_id ORDER BY s, e
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), h.a) AS reached
      FROM w JOIN h USING (app_id, executor_id))
SELECT app_id, executor_id, any_value(b - a) AS held_ms,
       (any_value(b - a) - sum(greatest(s - reached, 0)))::BIGINT AS busy_ms, max(greatest(s - reached, 0)) AS longest_idle_ms
FROM g GROUP BY app_id, executor_id
"""

SCHEDULER_POOL_WAIT_SQL = f"""
WITH {_EVENTS},
t AS (SELECT app_id, stage_id, attempt, count(*) AS n, sum(finish - launch) AS ms, min(launch) AS launched FROM te GROUP BY ALL)
SELECT app_id, pool, count(*)::BIGINT AS stage_attempts, coalesce(sum(n), 0)::BIGINT AS tasks, coalesce(sum(ms), 0)::BIGINT AS task_ms,
       avg(launched - submitted)::DOUBLE AS avg_wait_ms, max(launched - submitted)::BIGINT AS max_wait_ms
FROM st LEFT JOIN t USING (app_id, stage_id, attempt) GROUP BY app_id, pool
"""

SQL_STATEMENT_REPORT_SQL = f"""
WITH {_EVENTS},
b AS (SELECT app_id, (j ->> '$.executionId')::BIGINT AS execution_id, j ->> '$.description' AS description,
             (j ->> '$.time')::BIGINT AS submitted_ms FROM ev WHERE event LIKE '%SparkListenerSQLExecutionStart'),
e AS (SELECT app_id, (j ->> '$.executionId')::BIGINT AS execution_id, (j ->> '$.time')::BIGINT AS t, j ->> '$.errorMessage' AS error
      FROM ev WHERE event LIKE '%SparkListenerSQLExecutionEnd'),
k AS (SELECT app_id, j ->> '$.Properties."spark.sql.execution.id"' AS statement, count(DISTINCT j ->> '$."Job ID"') AS jobs
      FROM ev WHERE event = 'SparkListenerJobStart' GROUP BY 1, 2),
w AS (SELECT app_id, statement, count(*) AS tasks, sum(finish - launch) AS ms FROM st JOIN te USING (app_id, stage_id, attempt) GROUP BY 1, 2)
SELECT b.*, e.t - submitted_ms AS duration_ms,
       CASE WHEN e.app_id IS NULL THEN 'running' WHEN e.error <> '' THEN 'failed' ELSE 'finished' END AS status,
       coalesce(jobs, 0)::BIGINT AS jobs, coalesce(tasks, 0)::BIGINT AS tasks, coalesce(ms, 0)::BIGINT AS task_ms
FROM b LEFT JOIN e USING (app_id, execution_id)
LEFT JOIN k ON k.app_id = b.app_id AND k.statement = execution_id::VARCHAR
LEFT JOIN w ON w.app_id = b.app_id AND w.statement = execution_id::VARCHAR
"""
