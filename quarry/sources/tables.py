"""Named tables in three formats, kept in the session catalog.

- ``parquet``: a managed Parquet table with the declared schema.
- ``delimited``: separator-delimited text with no quoting, escaping or header; null is
  stored as ``\\N``. Physically a managed ``(value string) USING text`` table; the logical
  schema and separator are table properties, and every read splits the lines again. A
  value holding the separator, a line break, or equal to ``\\N`` cannot be stored
  faithfully, so such rows are rejected before writing and returned to the caller.
- ``versioned``: a ``quarry.sources.versioned.VersionedTable``; the catalog entry records its
  root folder and scanning it directly yields no rows, so readers must go through
  ``read_table``, which never mixes two versions.

Databases are created with an explicit location below the shared folder, so managed tables
get their own folder there and dropping a table removes its files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.context import reads_from, shared_root
from quarry.sources.files import UnsafeOverwriteError
from quarry.sources.versioned import VersionedTable, latest_version_sql

FORMAT_KEY = "quarry.format"
SCHEMA_KEY = "quarry.schema"
SEP_KEY = "quarry.sep"
ROOT_KEY = "quarry.root"
NULL_MARKER = "\\N"
FORMATS = ("parquet", "delimited", "versioned")


class UnstorableRowsError(ValueError):
    """Rows that the delimited format cannot hold were passed where rejection is not allowed."""


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if absent, located below the shared folder; returns its location."""
    if not spark.catalog.databaseExists(database):
        location = f"{warehouse_root(spark)}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder for databases this application creates, below the shared folder.

    Keyed by the application id, so a session whose catalog starts empty never meets the
    folders of an earlier application's tables.
    """
    return f"{shared_root(spark)}/quarry/warehouse/{spark.sparkContext.applicationId}"


def own_name(name: str) -> str:
    """A table name that no other run uses, so that a job never replaces anyone's table."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def _split_name(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    fmt: str = "parquet",
    comment: str | None = None,
    sep: str = ",",
    initial: DataFrame | None = None,
) -> None:
    """Create table ``name`` (``db.table``) in format ``fmt`` unless it exists.

    A versioned table starts as version 0: empty, or holding ``initial``.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    db, _ = _split_name(name)
    if db:
        ensure_database(spark, db)
    if spark.catalog.tableExists(name):
        return
    props = {FORMAT_KEY: fmt, SCHEMA_KEY: schema.json()}
    comment_sql = f" COMMENT '{_quote(comment)}'" if comment else ""
    if fmt == "parquet":
        body, using = _ddl(schema), "parquet"
    elif fmt == "delimited":
        body, using = "`value` string", "text"
        props[SEP_KEY] = sep
    else:
        location = ensure_database(spark, db) if db else warehouse_root(spark)
        root = f"{location}/_versioned/{_split_name(name)[1]}-{uuid.uuid4().hex[:12]}"
        VersionedTable.create(spark, root, schema, initial)
        props[ROOT_KEY] = root
        body, using = _ddl(schema), "parquet"
    prop_sql = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in props.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({body}) USING {using}{comment_sql} TBLPROPERTIES ({prop_sql})")


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The table's properties (metadata only)."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment stored with the table."""
    return spark.catalog.getTable(name).description


def table_format(spark: SparkSession, name: str) -> str:
    return table_properties(spark, name).get(FORMAT_KEY, "parquet")


def versioned(spark: SparkSession, name: str) -> VersionedTable:
    """The versioned table behind catalog entry ``name``."""
    props = table_properties(spark, name)
    if props.get(FORMAT_KEY) != "versioned":
        raise ValueError(f"{name} is not a versioned table")
    return VersionedTable(spark, props[ROOT_KEY])


def read_table(spark: SparkSession, name: str, version: int | None = None) -> DataFrame:
    """Scan a table of any format with its logical schema (``version`` for versioned tables)."""
    props = table_properties(spark, name)
    fmt = props.get(FORMAT_KEY, "parquet")
    if fmt == "versioned":
        return VersionedTable(spark, props[ROOT_KEY]).read(version)
    if version is not None:
        raise ValueError(f"{name} is a {fmt} table and has no versions")
    if fmt == "delimited":
        schema = T.StructType.fromJson(json.loads(props[SCHEMA_KEY]))
        return decode_delimited(spark.table(name), schema, props.get(SEP_KEY, ","))
    return spark.table(name)


def name_view(spark: SparkSession, view: str, table: str) -> None:
    """Let SQL texts name ``table``, of any format, as ``view`` (``db.name``).

    The view reads the table as it is at the time of each query, with typed columns: a delimited
    table's lines are split, of a versioned one the latest version is shown. An earlier view of that
    name is replaced; a table of that name is an error.
    """
    props = table_properties(spark, table)
    fmt, schema = props.get(FORMAT_KEY, "parquet"), T.StructType.fromJson(json.loads(props[SCHEMA_KEY]))
    columns = ", ".join(f"`{f.name}`" for f in schema.fields)
    text = f"SELECT {columns} FROM {table}"
    if fmt == "delimited":
        parts = f"split(value, '{_quote(_literal_regex(props.get(SEP_KEY, ',')))}', -1)"
        fields = [f"try_cast(nullif(get({parts}, {i}), '{_quote(NULL_MARKER)}') AS {f.dataType.simpleString()}) AS `{f.name}`" for i, f in enumerate(schema.fields)]
        text = f"SELECT {', '.join(fields)} FROM {table}"
    elif fmt == "versioned":
        text = f"SELECT {columns} FROM ({latest_version_sql(props[ROOT_KEY])})"
    _create_view(spark, view, text)


def name_files(spark: SparkSession, view: str, path: str) -> None:
    """Let SQL texts name the Parquet files at ``path`` as ``view``, where they lie."""
    _create_view(spark, view, f"SELECT * FROM parquet.`{path}`")


def _create_view(spark: SparkSession, view: str, text: str) -> None:
    ensure_database(spark, _split_name(view)[0] or "default")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {text}")


def union_tables(spark: SparkSession, *names: str) -> DataFrame:
    """The rows of several tables of any format as one relation, by column position."""
    from quarry.operators.relational import union_all

    return union_all(*[read_table(spark, n) for n in names])


def history(spark: SparkSession, name: str) -> DataFrame:
    """The versions of a versioned table, newest first: version, committed_at, operation,
    num_rows, tag."""
    return versioned(spark, name).history()


def append(df: DataFrame, name: str) -> DataFrame | None:
    """Append ``df`` to table ``name`` by column position, duplicates kept.

    For a delimited table, returns the rows that the format cannot hold (they are not
    written); for other formats returns None.
    """
    spark = df.sparkSession
    props = table_properties(spark, name)
    fmt = props.get(FORMAT_KEY, "parquet")
    if fmt == "versioned":
        VersionedTable(spark, props[ROOT_KEY]).append(df)
        return None
    if fmt == "delimited":
        sep = props.get(SEP_KEY, ",")
        bad = unstorable(df, sep)
        encode_delimited(df.where(~bad), sep).write.insertInto(name)
        return df.where(bad)
    df.write.insertInto(name)
    return None


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if present. A managed table's folder goes with it.

    The folders of a versioned table stay where they are (earlier readers may still hold
    them); a recreated table gets a new folder.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def reload_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    comment: str | None = None,
    sep: str = ",",
) -> DataFrame | None:
    """Ensure the database, drop the table if present, recreate it and load ``df``.

    Returns the rejected rows for a delimited table. Reloading twice never doubles rows.
    Refuses when ``df`` reads from the table itself, which would be gone before it is read.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        held = [described.data_type if described else None, table_properties(spark, name).get(ROOT_KEY)]
        if any(path and reads_from(df, spark, path) for path in held):
            raise UnsafeOverwriteError(f"{name} holds input of the data to load")
    drop_table(spark, name)
    schema = df.schema
    if fmt == "versioned":
        create_table(spark, name, schema, fmt, comment, sep)
        versioned(spark, name).append(df)
        return None
    create_table(spark, name, schema, fmt, comment, sep)
    return append(df, name)


# ---------------------------------------------------------------------------------------
# Delimited text codec
# ---------------------------------------------------------------------------------------


def unstorable(df: DataFrame, sep: str = ",") -> Column:
    """True for rows where a value holds the separator, a line break, or equals ``\\N``."""
    conds = []
    for c in df.columns:
        v = F.col(f"`{c}`").cast("string")
        conds.append(
            F.coalesce(
                F.contains(v, F.lit(sep))
                | F.contains(v, F.lit("\n"))
                | F.contains(v, F.lit("\r"))
                | (v == F.lit(NULL_MARKER)),
                F.lit(False),
            )
        )
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def lossy_reason(cols: Mapping[str, Column] | list[Column], sep: str = ",") -> Column:
    """Why a row cannot be stored: 'separator', else 'line_break', else 'null_marker', else null.

    The first reason in that order wins over all columns.
    """
    values = list(cols.values()) if isinstance(cols, Mapping) else list(cols)

    def any_of(pred) -> Column:
        out = F.lit(False)
        for v in values:
            out = out | F.coalesce(pred(v), F.lit(False))
        return out

    return (
        F.when(any_of(lambda v: F.contains(v, F.lit(sep))), "separator")
        .when(any_of(lambda v: F.contains(v, F.lit("\n")) | F.contains(v, F.lit("\r"))), "line_break")
        .when(any_of(lambda v: v == F.lit(NULL_MARKER)), "null_marker")
    )


def encode_delimited(df: DataFrame, sep: str = ",") -> DataFrame:
    """One text line per row: values joined by ``sep``, null written as ``\\N``."""
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARKER)) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def decode_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Typed columns from delimited lines: surplus fields dropped, missing ones null.

    ``\\N`` reads as null, an empty field as ``''``; values that do not fit their declared
    type read as null.
    """
    parts = F.split(F.col("value"), _literal_regex(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        v = F.when(raw == F.lit(NULL_MARKER), F.lit(None)).otherwise(raw)
        if not isinstance(f.dataType, T.StringType):
            v = v.try_cast(f.dataType)
        cols.append(v.alias(f.name))
    return lines.select(*cols)


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
