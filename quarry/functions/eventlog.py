"""Parsing Spark application event logs (JSON lines) with an explicit event schema.

Each line is parsed into a variant (``try_parse_json``) and cast to ``EVENT_SCHEMA``; the few
lines that a variant can't hold, such as objects that repeat a key, are read by ``from_json``;
fields that are absent or of another type read as null. A line counts as an event when it
is one complete JSON object whose ``Event`` field is a string. Rejected lines are
classified as ``blank`` (empty or white space), ``malformed`` (not one complete JSON object,
such as the cut-short last line of a running application's log) or ``no_event``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields of Spark listener events that the event-log jobs read.
EVENT_SCHEMA = (
    "struct<"
    "executionId: bigint, description: string, time: bigint, errorMessage: string, `Executor ID`: string, "
    "Properties: struct<`spark.scheduler.pool`: string, `spark.sql.execution.id`: string>, "
    "Event: string, `App Name`: string, `App ID`: string, Timestamp: bigint, "
    "`Job ID`: int, `Submission Time`: bigint, `Completion Time`: bigint, `Stage IDs`: array<int>, "
    "`Job Result`: struct<Result: string>, "
    "`Stage Info`: struct<`Stage ID`: int, `Stage Attempt ID`: int, `Parent IDs`: array<int>, "
    "`Submission Time`: bigint, `Completion Time`: bigint, `Number of Tasks`: int>, "
    "`Stage ID`: int, `Stage Attempt ID`: int, "
    "`Task End Reason`: struct<Reason: string, `Class Name`: string>, "
    "`Task Info`: struct<`Task ID`: bigint, `Executor ID`: string, Host: string, "
    "`Launch Time`: bigint, `Finish Time`: bigint, Failed: boolean>, "
    "`Task Metrics`: struct<`Executor Run Time`: bigint, `Memory Bytes Spilled`: bigint, "
    "`Disk Bytes Spilled`: bigint, `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>"
    ">"
)

TASK_END = "SparkListenerTaskEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"


def app_id(log_path: Column | str = "log_path") -> Column:
    """The application id of a log file: the text between ``eventlog_v2_`` and the next
    ``/`` for rolled logs; for a single-file log, its file name without ``.inprogress``."""
    p = F.col(log_path) if isinstance(log_path, str) else log_path
    single = F.regexp_extract(p, r"([^/]+?)(?:\.inprogress)?$", 1)
    return F.when(p.contains("eventlog_v2_"), F.regexp_extract(p, r"eventlog_v2_([^/]*)", 1)).otherwise(single)


# No limit on the length of a text, and only what the JSON standard allows.
_STRICT = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(lines: DataFrame, line: str) -> DataFrame:
    """Add ``_v``, the line parsed once into a variant, and ``_o`` for lines that this refuses.

    Both read the line in brackets, as a list: a line that goes on behind its object then isn't
    valid, or makes a list of several. A variant holds no object that repeats a key, and none beyond
    a certain size; for these, ``_o`` keeps the field ``Event`` only.

    Both run inside generators, whose output later filters cannot be rewritten into, so every
    line is parsed exactly once and after any repartitioning of the scan.
    """
    wrapped = F.concat(F.lit("["), F.col(line), F.lit("]"))
    first = lines.select("*", F.explode(F.array(F.try_parse_json(wrapped))).alias("_v"))
    listed = F.from_json(wrapped, "array<struct<Event: variant>>", _STRICT)
    return first.select("*", F.explode(F.array(F.when(F.col("_v").isNull(), listed))).alias("_o"))


def _status(line: str) -> Column:
    raw = F.col(line)
    kind = F.expr("coalesce(schema_of_variant(variant_get(_v, '$[0].Event')), schema_of_variant(get(_o, 0).Event), '')")
    return (
        F.when(F.regexp_like(raw, F.lit(r"^\s*$")), "blank")
        .when(
            F.expr("(_v IS NULL AND coalesce(size(_o), 0) != 1) OR variant_get(_v, '$[1]') IS NOT NULL")
            | ~F.regexp_like(raw, F.lit(r"^\s*\{"))
            | ~F.regexp_like(raw, F.lit(r"\}\s*$")),
            "malformed",
        )
        .when(kind != "STRING", "no_event")
        .otherwise("event")
    )


def _event(line: str) -> Column:
    """The typed fields of a parsed line."""
    typed = F.expr(f"try_variant_get(_v, '$[0]', '{EVENT_SCHEMA}')")
    return F.when(F.col("_v").isNotNull(), typed).otherwise(F.from_json(F.col(line), EVENT_SCHEMA, _STRICT))


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``app_id``, ``status`` ('event', 'blank', 'malformed', 'no_event') and ``e``, the
    parsed event (null unless ``status`` is 'event'), keeping the input columns."""
    parsed = _parsed(lines, line).withColumn("status", _status(line))
    return (
        parsed.withColumn("e", F.when(F.col("status") == "event", _event(line)))
        .withColumn("app_id", app_id("log_path") if "log_path" in lines.columns else F.lit(None))
        .drop("_v", "_o")
    )


def name_events(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status``, as ``parse_lines`` does, and ``event``, the event's name (null unless ``status``
    is 'event'), without reading the other fields."""
    named = F.expr("coalesce(variant_get(_v, '$[0].Event', 'string'), cast(get(_o, 0).Event as string))")
    parsed = _parsed(lines, line).withColumn("status", _status(line))
    return parsed.withColumn("event", F.when(F.col("status") == "event", named)).drop("_v", "_o")


def events(lines: DataFrame, only: tuple[str, ...] = ()) -> DataFrame:
    """Only the lines that are events: (app_id, log_path, line_no, event, e).

    ``only`` restricts the result to these event types; lines that do not even contain the
    quoted name are skipped before any parsing.
    """
    src = lines
    if only:
        pre = F.lit(False)
        for name in only:
            pre = pre | F.col("line").contains(f'"{name}"')
        src = src.where(pre)
    parsed = _parsed(src, "line")
    ev = parsed.where(_status("line") == "event").select(
        app_id("log_path").alias("app_id"), "log_path", "line_no", _event("line").alias("e")
    )
    ev = ev.withColumn("event", F.col("e.Event"))
    if only:
        ev = ev.where(F.col("event").isin(*only))
    return ev.select("app_id", "log_path", "line_no", "event", "e")


def task_ends(evs: DataFrame) -> DataFrame:
    """Task-end events as typed columns, one row per event."""
    e = F.col("e")
    info, metrics = e["Task Info"], e["Task Metrics"]
    return evs.where(F.col("event") == TASK_END).select(
        "app_id",
        e["Stage ID"].alias("stage_id"),
        e["Stage Attempt ID"].alias("stage_attempt_id"),
        info["Task ID"].alias("task_id"),
        info["Executor ID"].alias("executor_id"),
        info["Host"].alias("host"),
        info["Launch Time"].alias("launch_ms"),
        info["Finish Time"].alias("finish_ms"),
        info["Failed"].alias("failed"),
        e["Task End Reason"]["Reason"].alias("end_reason"),
        e["Task End Reason"]["Class Name"].alias("failure_class"),
        metrics["Executor Run Time"].alias("run_time_ms"),
        metrics["Memory Bytes Spilled"].alias("memory_spilled"),
        metrics["Disk Bytes Spilled"].alias("disk_spilled"),
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"].alias("shuffle_written"),
    )
