"""How busy a cluster is, how many executors its applications need and which tables they use,
from Spark event logs.

Only lines that are events count (see ``quarry.functions.eventlog``). All files of an
application are read together, in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import load, spread
from quarry.functions import eventlog as EL
from quarry.plans.gateway import HOUR_MS, STATEMENT_START

ATTEMPT = ["app_id", "stage_id", "stage_attempt_id"]
#: Databases whose tables are reported.
DATABASES = ("raw", "com", "cur")
#: A table named right behind one of these words is written.
WRITE_WORDS = ("into", "overwrite", "table", "exists", "update", r"delete\s+from")


def hourly_usage(tasks: DataFrame) -> DataFrame:
    """(hour_start_ms, task_ms, apps, peak_tasks) of every hour in which one of ``tasks`` (app_id,
    launch_ms, finish_ms) ran for at least a millisecond.

    A task is cut at full hours, so each hour is counted by itself. Starts and ends are summed per
    millisecond before they are put in order: an hour then has at most 3,600,001 rows, however
    many tasks run in it. Tasks without a time, or that end before they start, are left out.
    """
    hours = F.expr(f"explode(sequence(launch_ms div {HOUR_MS} * {HOUR_MS}, finish_ms - 1, {HOUR_MS}L))")
    parts = tasks.where("launch_ms < finish_ms").select("app_id", "launch_ms", "finish_ms", hours.alias("hour_start_ms"))
    begin, end = "greatest(launch_ms, hour_start_ms)", f"least(finish_ms, hour_start_ms + {HOUR_MS})"
    steps = parts.select("app_id", "hour_start_ms", F.expr(f"inline(array(struct({begin} as at, 1 as change), struct({end} as at, -1 as change)))"))
    steps = steps.groupBy("hour_start_ms", "app_id", "at").agg(F.sum("change").alias("change"))

    # the times of all ends less those of all starts are the time that the tasks ran
    per_app = steps.groupBy("hour_start_ms", "app_id").agg(F.sum(-F.col("change") * (F.col("at") - F.col("hour_start_ms"))).alias("ms"))
    totals = per_app.groupBy("hour_start_ms").agg(F.sum("ms").alias("task_ms"), F.count("*").alias("apps"))
    running = F.sum("change").over(Window.partitionBy("hour_start_ms").orderBy("at"))
    peaks = steps.groupBy("hour_start_ms", "at").agg(F.sum("change").alias("change")).withColumn("running", running)
    return totals.join(peaks.groupBy("hour_start_ms").agg(F.max("running").alias("peak_tasks")), "hour_start_ms")


def cluster_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task time, applications and most tasks at once per hour, over all applications together."""
    logs = [load(spark, data_dir, name).select("log_path", "line_no", "line") for name in ("eventlog_lines", "gateway_log_lines")]
    return hourly_usage(EL.task_ends(EL.events(spread(logs[0].unionByName(logs[1])), only=(EL.TASK_END,))))


def replayed_attempts(tasks: DataFrame, most: int) -> DataFrame:
    """(app_id, executors, ms): how long each stage attempt takes with 1 to ``most`` executors.

    The tasks of an attempt are taken in order of their launch, and each goes to the executor that is
    free first. Where a task goes depends on all before it, so an attempt is replayed by one task, as
    a stream: it holds one batch of rows and the time at which each executor is free. A task without
    a time, or that ends before it starts, takes no time.
    """

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, free = None, []

        def lengths() -> pa.RecordBatch:
            rows = [(current[0], len(until), max(until)) for until in free]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int64()))], ["app_id", "executors", "ms"])

        for batch in batches:
            *keys, spans = (column.to_pylist() for column in batch.columns)
            for *attempt, ms in zip(*keys, spans):
                if attempt != current:
                    if free:
                        yield lengths()
                    current, free = attempt, [[0] * n for n in range(1, most + 1)]
                for until in free:
                    heapreplace(until, until[0] + ms)
        if free:
            yield lengths()

    length = F.greatest(F.coalesce(F.col("finish_ms") - F.col("launch_ms"), F.lit(0)), F.lit(0)).cast("long")
    ordered = tasks.repartition(*ATTEMPT).sortWithinPartitions(*ATTEMPT, "launch_ms", "task_id")
    return ordered.select(*ATTEMPT, length.alias("ms")).mapInArrow(replay, "app_id string, executors int, ms long")


def executor_count_estimate(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """How long the stages of each application would take, one after the other, with any number of
    executors up to twice the ``limit`` of dynamic allocation."""
    tasks = EL.task_ends(EL.events(spread(load(spark, data_dir, "eventlog_lines")), only=(EL.TASK_END,)))
    return replayed_attempts(tasks, 2 * limit).groupBy("app_id", "executors").agg(F.sum("ms").alias("estimate_ms"))


def named_tables(text: str) -> F.Column:
    """The different namings of tables in an SQL text, in lower case; writes begin with a mark, U+0001.

    Comments and quoted text count as well. The marks are set behind the words that make a naming a
    write, in one pass over the text, and read with the names in another.
    """
    name = rf"(?:{'|'.join(DATABASES)})\.\w+"
    unmarked = F.translate(F.col(text), "\x01", "?")
    marked = F.regexp_replace(unmarked, rf"(?i)(?<!\w)((?:{'|'.join(WRITE_WORDS)})\s+)(?={name})", "$1\x01")
    return F.array_distinct(F.transform(F.regexp_extract_all(marked, F.lit(rf"(?i)\x01?(?<![\w.]){name}"), F.lit(0)), F.lower))


def table_usage(statements: DataFrame) -> DataFrame:
    """(table_name, reads, writes, apps, last_used_ms) from ``statements`` (app_id, description, time)."""
    named = statements.select("app_id", "time", F.explode(named_tables("description")).alias("named"))
    write = F.col("named").startswith("\x01")
    used = named.groupBy(F.ltrim("named", F.lit("\x01")).alias("table_name"), "app_id").agg(
        F.count_if(~write).alias("reads"), F.count_if(write).alias("writes"), F.max("time").alias("last")
    )
    return used.groupBy("table_name").agg(
        F.sum("reads").alias("reads"), F.sum("writes").alias("writes"), F.count("*").alias("apps"), F.max("last").alias("last_used_ms")
    )


def table_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that read and write each table, with their applications and the latest time."""
    lines = load(spark, data_dir, "gateway_log_lines").where(F.col("line").contains(STATEMENT_START))
    started = EL.events(spread(lines)).where(F.col("event").endswith(STATEMENT_START))
    return table_usage(started.select("app_id", "e.description", "e.time"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

_EVENTS = """SELECT regexp_extract(log_path, 'eventlog_v2_([^/]*)', 1) AS app_id, line::JSON AS j, line ->> '$.Event' AS event
    FROM {lines} WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.Event') = 'VARCHAR'"""

CLUSTER_HOURLY_USAGE_SQL = f"""
WITH ev AS ({_EVENTS.format(lines="(FROM eventlog_lines UNION ALL FROM gateway_log_lines)")}),
t AS (SELECT app_id, (j ->> '$."Task Info"."Launch Time"')::BIGINT AS a, (j ->> '$."Task Info"."Finish Time"')::BIGINT AS b
      FROM ev WHERE event = 'SparkListenerTaskEnd'),
h AS (SELECT app_id, a, b, unnest(generate_series(a // {HOUR_MS}, (b - 1) // {HOUR_MS})) * {HOUR_MS} AS hour FROM t WHERE a < b),
p AS (SELECT app_id, hour, greatest(a, hour) AS a, least(b, hour + {HOUR_MS}) AS b FROM h),
s AS (SELECT hour, a AS x, 1 AS c FROM p UNION ALL SELECT hour, b, -1 FROM p),
r AS (SELECT hour, sum(sum(c)) OVER (PARTITION BY hour ORDER BY x) AS n FROM s GROUP BY hour, x)
SELECT hour AS hour_start_ms, sum(b - a)::BIGINT AS task_ms, count(DISTINCT app_id) AS apps,
       (SELECT max(n) FROM r WHERE r.hour = p.hour)::BIGINT AS peak_tasks
FROM p GROUP BY hour
"""

TABLE_USAGE_REPORT_SQL = f"""
WITH ev AS ({_EVENTS.format(lines="gateway_log_lines")}),
s AS (SELECT row_number() OVER () AS id, app_id, (j ->> '$.time')::BIGINT AS t, lower(j ->> '$.description') AS d
      FROM ev WHERE event LIKE '%SparkListenerSQLExecutionStart'),
n AS (SELECT id, app_id, t, unnest(regexp_extract_all(d, '(?:^|[^a-z0-9_.])((?:raw|com|cur)\\.[a-z0-9_]+)', 1)) AS name, 1 AS named, 0 AS written FROM s
      UNION ALL
      SELECT id, app_id, t, unnest(regexp_extract_all(d, '\\b(?:into|overwrite|table|exists|update|delete\\s+from)\\s+((?:raw|com|cur)\\.[a-z0-9_]+)', 1)), 0, 1 FROM s),
u AS (SELECT id, app_id, t, name, sum(named) > sum(written) AS r, sum(written) > 0 AS w FROM n GROUP BY ALL)
SELECT name AS table_name, count(*) FILTER (r) AS reads, count(*) FILTER (w) AS writes, count(DISTINCT app_id) AS apps, max(t) AS last_used_ms
FROM u GROUP BY name
"""
