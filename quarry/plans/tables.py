"""Table jobs: loading rows into Parquet, delimited-text and versioned tables, changing and
reading them back, and running SQL over them.

The region feed is routed by its ``table_type`` to three tables of database ``raw``:
``spark`` rows to a Parquet table, ``hive`` rows to a comma-delimited text table and
``delta`` rows to a versioned table. Rows the delimited format cannot hold are set aside.
Region '1' is then deleted from the versioned table, which leaves a three-version history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.context import bounded_broadcast, load, scratch_dir
from quarry.operators.sequence import running_sum, with_neighbors
from quarry.plans.staff import batch_winners
from quarry.sources.files import write_parquet
from quarry.sources.tables import (
    append,
    create_table,
    ensure_database,
    history,
    lossy_reason,
    name_files,
    name_view,
    own_name,
    read_table,
    reload_table,
    union_tables,
    versioned,
)
from quarry.sources.versioned import VersionedTable

REGION_COLUMNS = ["region_id", "region_name", "table_type"]
REGION_TABLES = {"spark": "raw.regions_spark", "hive": "raw.regions_hive", "delta": "raw.regions_delta"}
REGION_FORMATS = {"spark": "parquet", "hive": "delimited", "delta": "versioned"}
DELIMITED_COMMENT = "Region rows as comma-delimited text"

# Names of the three table formats, keyed by the feed's table_type values.
FORMAT_NAMES = [("spark", "parquet"), ("hive", "delimited"), ("delta", "versioned")]


# ---------------------------------------------------------------------------------------
# Region tables
# ---------------------------------------------------------------------------------------


def load_region_tables(spark: SparkSession, feed: DataFrame, rejects_path: str) -> dict[str, str]:
    """Create three region tables, route the feed into them and delete region '1' from the
    versioned one. Rows the delimited table cannot hold go to ``rejects_path``.

    Returns the tables' names by ``table_type``. Every call makes tables of its own."""
    ensure_database(spark, "raw")
    names = {kind: own_name(name) for kind, name in REGION_TABLES.items()}
    rows = feed.select(*REGION_COLUMNS)
    for kind, name in names.items():
        part = rows.where(F.col("table_type") == kind)
        fmt = REGION_FORMATS[kind]
        comment = DELIMITED_COMMENT if fmt == "delimited" else None
        rejected = reload_table(part, name, fmt, comment=comment)
        if rejected is not None:
            write_parquet(rejected, rejects_path)
    versioned(spark, names["delta"]).delete(F.col("region_id") == "1")
    return names


def _loaded_regions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return load_region_tables(spark, load(spark, data_dir, "region_feed"), scratch_dir(spark, "region_rejects"))


def multi_format_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the region feed into three formats, delete region '1' from the versioned table,
    and read the three tables as one relation."""
    return union_tables(spark, *_loaded_regions(spark, data_dir).values())


def region_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (region_id, region_name) across the three tables and how many formats hold each."""
    return (
        multi_format_union(spark, data_dir)
        .groupBy("region_id", "region_name")
        .agg(F.count_distinct("table_type").cast("int").alias("formats"))
    )


def region_format_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region ids of the Parquet table that no row of the versioned table has (nulls equal)."""
    names = _loaded_regions(spark, data_dir)
    parquet_ids = read_table(spark, names["spark"]).select("region_id")
    versioned_ids = read_table(spark, names["delta"]).select("region_id")
    return parquet_ids.subtract(versioned_ids)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the versioned region table, newest first."""
    return history(spark, _loaded_regions(spark, data_dir)["delta"]).select("version", "committed_at", "operation", "num_rows")


def version_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned region table as of version 1, after the delete made version 2."""
    return read_table(spark, _loaded_regions(spark, data_dir)["delta"], version=1)


def region_load_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row_id of the region feed (repeated deliveries removed)."""
    return load(spark, data_dir, "region_feed").dropDuplicates(["row_id"])


def delimited_lossy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows a comma-delimited table could not store faithfully, with the reason."""
    feed = load(spark, data_dir, "region_feed").dropDuplicates(["row_id"])
    reason = lossy_reason([F.col("region_id"), F.col("region_name")], ",")
    return feed.select("row_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def delimited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 'hive' region rows in a commented delimited table and read them back."""
    rows = load(spark, data_dir, "region_feed").where(F.col("table_type") == "hive").select(*REGION_COLUMNS)
    name = own_name("raw.regions_text")
    rejected = reload_table(rows, name, "delimited", comment=DELIMITED_COMMENT)
    write_parquet(rejected, scratch_dir(spark, "regions_text_rejects"))
    return read_table(spark, name)


def literal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table_type of the region feed, with the format name from a literal lookup."""
    lookup = spark.createDataFrame(FORMAT_NAMES, "table_type string, format_name string")
    counts = load(spark, data_dir, "region_feed").groupBy("table_type").agg(F.count(F.lit(1)).alias("rows"))
    # The lookup is the three literal rows above.
    return counts.join(F.broadcast(lookup), "table_type", "left").select("table_type", "format_name", "rows")


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the region feed to a Parquet table one load at a time, in load order."""
    feed = load(spark, data_dir, "region_feed")
    name, staged = own_name("raw.region_loads"), scratch_dir(spark, "region_loads")
    create_table(spark, name, feed.schema, "parquet")
    # a folder for each load, so that an append reads its own rows only
    feed.withColumn("_load", F.col("load_id")).repartition("_load").write.partitionBy("_load").parquet(staged)
    loads = [r.load_id for r in feed.select("load_id").distinct().orderBy("load_id").collect()]
    for load_id in loads:
        append(spark.read.schema(feed.schema).parquet(f"{staged}/_load={load_id}"), name)
    return read_table(spark, name)


# ---------------------------------------------------------------------------------------
# Staff tables
# ---------------------------------------------------------------------------------------


def parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare a staff table with the register's schema, load the register and scan it."""
    staff, name = load(spark, data_dir, "staff"), own_name("raw.staff")
    create_table(spark, name, staff.schema, "parquet")
    append(staff, name)
    return read_table(spark, name)


def versioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty versioned staff table (version 0), append the register (version 1), scan."""
    name = own_name("raw.staff_versions")
    reload_table(load(spark, data_dir, "staff"), name, "versioned")
    return read_table(spark, name)


def table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the register into one table twice; the table holds it once."""
    staff, name = load(spark, data_dir, "staff"), own_name("raw.staff_reload")
    reload_table(staff, name, "parquet")
    reload_table(staff, name, "parquet")
    return read_table(spark, name)


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register to a new folder, then replace it with the 'Operations' rows."""
    staff = load(spark, data_dir, "staff")
    path = scratch_dir(spark, "staff_export")
    write_parquet(staff, path)
    write_parquet(staff.where(F.col("department") == "Operations"), path)
    return spark.read.parquet(path)


def intervals_from_batches(state: DataFrame, winners: DataFrame, batches: list[int]) -> tuple[DataFrame, DataFrame]:
    """What merging each of ``batches`` in turn into the staff table does, all in one pass.

    ``state`` is the table before the first batch, with the places of its rows; ``winners`` holds at
    most one change per (batch_id, staff_id). Returns the rows that come, each with the number of the
    batch from which it is there (``_since``, 1 for the first) and of the one that replaces it
    (``_until``), and the rows of ``state`` that go, with ``_until``.

    Merging a batch touches only the staff it names, and a winning change replaces name,
    department, age and updated_at whole. So a change holds from its own batch to the staff member's
    next one, and a leaving change leaves a gap. E-mail and hiring time stay as in ``state`` while the
    person has been present without a break, and are null after a re-insert. The neighbouring
    change and the count of earlier leaving changes come from operators that keep a staff
    member with very many changes spread over several tasks.
    """
    # One row per pending batch, from the list already on the driver: its size is known.
    index = F.broadcast(state.sparkSession.createDataFrame([(b, i + 1) for i, b in enumerate(batches)], "batch_id long, idx int"))
    w = winners.join(index, "batch_id").select(
        "staff_id", "idx", "name", "department", "age", F.col("changed_at").alias("updated_at"),
        F.col("gone").cast("int").alias("gone"),
    )
    w = with_neighbors(w, ["staff_id"], ["idx"], ["idx"])
    w = running_sum(w, ["staff_id"], ["idx"], "gone", "gone_upto")
    firsts = w.where(F.col("prev_idx").isNull()).select("staff_id", F.col("idx").alias("_until"))
    ended = state.join(firsts, "staff_id")
    cols = [c for c in state.columns if c not in ("_commit", "_row")]
    set_cols = {"name", "department", "age", "updated_at", "staff_id"}
    carried = state.select("staff_id", *[F.col(c).alias(f"_old_{c}") for c in cols if c not in set_cols])
    present = (F.col("gone_upto") - F.col("gone")) == 0
    values = [F.col(c) if c in set_cols else F.when(present, F.col(f"_old_{c}")).alias(c) for c in cols]
    changed = w.where(F.col("gone") == 0).join(carried, "staff_id", "left")
    return changed.select(*values, F.col("idx").alias("_since"), F.col("next_idx").alias("_until")), ended


def apply_change_feed(table: VersionedTable, changes: DataFrame, work_dir: str) -> int:
    """Apply a change feed to a versioned staff table: one version and history row per batch.

    Changes without staff id are written to ``<work_dir>/quarantine``. The winning change of
    every (batch, staff_id) is computed for all batches in one aggregation and stored below
    ``<work_dir>/winners``. Version i + 1 holds exactly the result of merging batch i into
    version i; all pending versions are computed and written at once, each row a single time.

    Resumable: every version records the batch it applied as its tag; batches at or below
    the last recorded one are skipped, so a restart continues with the first uncommitted
    batch and applies none twice. Returns the number of batches applied.
    """
    spark = table.spark
    write_parquet(changes.where(F.col("staff_id").isNull()), f"{work_dir}/quarantine")
    winners_path = f"{work_dir}/winners"
    write_parquet(batch_winners(changes), winners_path)
    return apply_winners(table, spark.read.parquet(winners_path))


def apply_winners(table: VersionedTable, winners: DataFrame) -> int:
    """Commit one version per batch of ``winners`` not yet applied to ``table``."""
    done = [int(t) for t in table.tags()]
    last = max(done) if done else None
    pending = winners if last is None else winners.where(F.col("batch_id") > last)
    # The ids of the pending batches: one small row each.
    batches = [r.batch_id for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
    if not batches:
        return 0
    added, ended = intervals_from_batches(table.places(), pending, batches)
    table.commit_intervals("MERGE", [str(b) for b in batches], added, ended)
    return len(batches)


def staff_table_after_changes(spark: SparkSession, data_dir: str) -> VersionedTable:
    """A versioned staff table: version 0 the register, then one version per change batch."""
    staff = load(spark, data_dir, "staff")
    changes = load(spark, data_dir, "staff_changes")
    root = scratch_dir(spark, "staff_table")
    table = VersionedTable.create(spark, root, staff.schema, staff)
    apply_change_feed(table, changes, f"{root}_work")
    return table


def staff_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register after applying the whole change feed batch by batch."""
    table = staff_table_after_changes(spark, data_dir)
    return table.read().select("staff_id", "name", "department", "age", "updated_at")


def department_headcount_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff per department value in every version of the versioned staff table: version 0
    is the register, version i the register after change batch i (batch_id from the
    version's tag). Departments are grouped exactly as stored; null is one group."""
    table = staff_table_after_changes(spark, data_dir)
    batch_of = F.broadcast(table.history().select("version", F.col("tag").cast("long").alias("batch_id")))  # one row per version
    alike = table.intervals().groupBy("department", "_since", "_until").count()
    last = F.coalesce(F.col("_until") - 1, F.lit(table.latest_version()))
    each = alike.select("department", "count", F.explode(F.sequence("_since", last)).alias("version"))
    counts = each.groupBy("version", "department").agg(F.sum("count").alias("staff"))
    return counts.join(batch_of, "version").select("version", "batch_id", "department", "staff")


def department_figures(table: VersionedTable) -> DataFrame:
    """Headcount, known ages and their sum for each department that a version of the staff table
    changed: (version, department, headcount, ages, age_sum), as they are from that version on.

    Version 0 gives the figures to start from. Every later one adds what the staff it changed add
    and takes off what they took away; nobody else is counted again.
    """
    signed = table.read(0).withColumns({"version": F.lit(0), "sign": F.lit(1)}).unionByName(table.changes())
    known = F.when(F.col("age").isNotNull(), F.col("sign")).otherwise(0)
    sums = {"headcount": F.sum("sign"), "ages": F.sum(known), "age_sum": F.coalesce(F.sum(F.col("sign") * F.col("age")), F.lit(0))}
    steps = signed.groupBy("version", "department").agg(*[value.alias(name) for name, value in sums.items()])
    upto = Window.partitionBy("department").orderBy("version")
    return steps.where("headcount != 0 OR ages != 0 OR age_sum != 0").select("version", "department", *[F.sum(name).over(upto).alias(name) for name in sums])


def department_average_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departments whose headcount or ages each change batch altered, with their new means.

    After each batch the means of all departments are published to one folder, replacing the last ones.
    """
    table = staff_table_after_changes(spark, data_dir)
    work = scratch_dir(spark, "department_means")
    write_parquet(department_figures(table), f"{work}/figures")
    mean = (F.col("age_sum") / F.when(F.col("ages") > 0, F.col("ages"))).alias("avg_age")
    figures = spark.read.parquet(f"{work}/figures").select("version", "department", "headcount", mean)
    for version in range(1, table.latest_version() + 1):
        latest = figures.where(F.col("version") <= version).groupBy("department").agg(F.max_by(F.struct("headcount", "avg_age"), "version").alias("f"))
        write_parquet(latest.where("f.headcount > 0").select("department", "f.*").coalesce(1), f"{work}/published")
    batch_of = F.broadcast(table.history().select("version", F.col("tag").cast("long").alias("batch_id")).where("tag IS NOT NULL"))  # one row per version
    return figures.join(batch_of, "version").select("batch_id", "department", "headcount", "avg_age")


def withdraw_batch(table: VersionedTable, winners: DataFrame, batch: int) -> DataFrame:
    """Take one batch of changes back out of the staff table, later batches staying in force.

    ``winners`` are the changes of all batches that the table has taken. Only people whom the batch
    changed are worked out anew, from version 0 and their other changes, batches withdrawn earlier left out
    as well. Those who come out different make a new version; if nobody does, there is none.

    Returns their rows as they are afterwards: the columns of the table, null for people who are
    gone, and ``effect``: 'changed', 'returned' or 'removed'.
    """
    spark, work = table.spark, scratch_dir(table.spark, "withdrawal")
    withdrawn = [batch, *(-int(tag) for tag in table.tags() if tag.startswith("-"))]
    write_parquet(winners.where(F.col("batch_id") == batch).select("staff_id").distinct(), f"{work}/people")
    people = bounded_broadcast(spark.read.parquet(f"{work}/people"))
    others = winners.join(people, "staff_id", "left_semi").where(~F.col("batch_id").isin(withdrawn))
    batches = [r.batch_id for r in others.select("batch_id").distinct().orderBy("batch_id").collect()]  # a few rows
    first = table.read(0).join(people, "staff_id", "left_semi").withColumns({"_commit": F.lit(0), "_row": F.lit(0)})
    added, ended = intervals_from_batches(first, others, batches)
    columns = table.schema().names
    after = added.where("_until IS NULL").select(columns).union(first.join(ended, "staff_id", "left_anti").select(columns))
    before = table.places().join(people, "staff_id", "left_semi")

    whole = F.struct(*columns)
    old = before.select("staff_id", whole.alias("old"), "_commit", "_row")
    both = old.join(after.select("staff_id", whole.alias("new")), "staff_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    effect = F.when(F.col("old").isNull(), "returned").when(F.col("new").isNull(), "removed").otherwise("changed")
    write_parquet(both.withColumn("effect", effect), f"{work}/differences")
    found = spark.read.parquet(f"{work}/differences")
    if found.limit(1).count():
        added = found.where("new IS NOT NULL").select("new.*").withColumns({"_since": F.lit(1), "_until": F.lit(None)})
        ended = found.where("old IS NOT NULL").select("old.*", "_commit", "_row").withColumn("_until", F.lit(1))
        table.commit_intervals("WITHDRAW", [str(-batch)], added, ended)
    return found.select("staff_id", "effect", *[F.col("new")[c].alias(c) for c in columns if c != "staff_id"])


#: The batch that ``faulty_batch_withdrawal`` takes back.
FAULTY_BATCH = 10


def faulty_batch_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose records change when one batch is withdrawn after all batches were applied, and how."""
    table = staff_table_after_changes(spark, data_dir)
    found = withdraw_batch(table, batch_winners(load(spark, data_dir, "staff_changes")), FAULTY_BATCH)
    return found.select("staff_id", "effect", "name", "department", "age", "updated_at")


def diff_versions(old: DataFrame, new: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Rows inserted, deleted and updated between two states, compared by ``key``.

    Values of ``cols`` compare with nulls equal to nulls; the new values are returned
    (null for deletes).
    """
    o = old.select(key, *cols).withColumn("_o", F.lit(True)).alias("o")
    n = new.select(key, *cols).withColumn("_n", F.lit(True)).alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (
        F.when(F.col("o._o").isNull(), "insert")
        .when(F.col("n._n").isNull(), "delete")
        .when(changed, "update")
    )
    return j.select(
        F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key),
        change.alias("change"),
        *[F.col(f"n.{c}").alias(c) for c in cols],
    ).where(F.col("change").isNotNull())


def staff_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff inserted, deleted and updated between the first and the last table version."""
    table = staff_table_after_changes(spark, data_dir)
    cols = ["name", "department", "age"]
    return diff_versions(table.read(0), table.read(), "staff_id", cols)


# ---------------------------------------------------------------------------------------
# SQL over tables of any format
# ---------------------------------------------------------------------------------------


def run_sql(spark: SparkSession, text: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Run an ANSI-mode SQL query that names tables and views of the catalog, as in ``FROM raw.orders``.

    Tables that aren't stored as Spark's own need a view to be named so, see
    ``quarry.sources.tables.name_view``. For a single query, ``tables`` may instead map names in braces, as in
    ``FROM {orders}``, to such tables. The session's settings and temporary views stay as they were.
    """
    held = {name: read_table(spark, table) for name, table in (tables or {}).items()}
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        return spark.sql(text, **held)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


# Revenue and order counts per nation and order status, over one table of each format.
NATION_ORDERS_SQL = """
SELECT n.n_name AS nation, o.o_orderstatus AS status,
       count(*) AS orders, count(DISTINCT c.c_custkey) AS customers,
       sum(CAST(o.o_totalprice AS DECIMAL(18, 2))) AS revenue
FROM raw.orders o
JOIN raw.customer c ON o.o_custkey = c.c_custkey
JOIN raw.nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name, o.o_orderstatus
"""


def ansi_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders as Parquet files where they lie, customers in a versioned table, nations in a delimited
    table, joined and aggregated by one ANSI SQL query."""
    names = {table: own_name(f"raw.{table}") for table in ("customer", "nation")}
    reload_table(load(spark, data_dir, "customer"), names["customer"], "versioned")
    rejected = reload_table(load(spark, data_dir, "nation"), names["nation"], "delimited")
    write_parquet(rejected, scratch_dir(spark, "nation_rejects"))
    for table, name in names.items():
        name_view(spark, f"raw.{table}", name)
    name_files(spark, "raw.orders", f"{data_dir.rstrip('/')}/orders.parquet")
    return run_sql(spark, NATION_ORDERS_SQL)


# One row per region of the three region tables, with its most frequent name.
REGION_MASTER_SQL = """
WITH held AS (
    SELECT trim(region_id) AS region_id, trim(region_name) AS name, 'spark' AS kind FROM raw.regions_spark
    UNION ALL SELECT trim(region_id), trim(region_name), 'hive' FROM raw.regions_hive
    UNION ALL SELECT trim(region_id), trim(region_name), 'delta' FROM raw.regions_delta),
named AS (
    SELECT region_id, nullif(name, '') AS name, count(*) AS n, count_if(kind = 'spark') AS parquet_rows,
           count_if(kind = 'hive') AS text_rows, count_if(kind = 'delta') AS versioned_rows
    FROM held WHERE region_id IS NOT NULL GROUP BY region_id, nullif(name, ''))
SELECT region_id, min_by(name, struct(-n, name)) FILTER (WHERE name IS NOT NULL) AS region_name, count(name) AS names,
       sum(parquet_rows) AS parquet_rows, sum(text_rows) AS text_rows, sum(versioned_rows) AS versioned_rows
FROM named GROUP BY region_id
"""


def region_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region once, with its usual name and its rows in each of the three region tables, built by
    one SQL text and kept as ``com.regions``, which every run replaces."""
    for kind, name in _loaded_regions(spark, data_dir).items():
        name_view(spark, REGION_TABLES[kind], name)
    reload_table(run_sql(spark, REGION_MASTER_SQL), "com.regions")
    return read_table(spark, "com.regions")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

MULTI_FORMAT_UNION_SQL = """
SELECT region_id, region_name, table_type FROM region_feed WHERE table_type = 'spark'
UNION ALL
SELECT region_id, region_name, table_type FROM region_feed WHERE table_type = 'hive'
  AND NOT (regexp_matches(coalesce(region_id, ''), '[,\\n\\r]') OR regexp_matches(coalesce(region_name, ''), '[,\\n\\r]')
           OR region_id IS NOT DISTINCT FROM '\\N' OR region_name IS NOT DISTINCT FROM '\\N')
UNION ALL
SELECT region_id, region_name, table_type FROM region_feed WHERE table_type = 'delta'
  AND region_id IS DISTINCT FROM '1'
"""

REGION_UNION_DISTINCT_SQL = f"""
WITH u AS ({MULTI_FORMAT_UNION_SQL})
SELECT region_id, region_name, count(DISTINCT table_type)::INTEGER AS formats FROM u GROUP BY region_id, region_name
"""

REGION_FORMAT_EXCEPT_SQL = """
SELECT region_id FROM region_feed WHERE table_type = 'spark'
EXCEPT
SELECT region_id FROM region_feed WHERE table_type = 'delta' AND region_id IS DISTINCT FROM '1'
"""

VERSION_READ_SQL = "SELECT region_id, region_name, table_type FROM region_feed WHERE table_type = 'delta'"

REGION_LOAD_DEDUP_SQL = "SELECT DISTINCT * FROM region_feed"

DELIMITED_LOSSY_ROWS_SQL = """
WITH d AS (SELECT DISTINCT row_id, region_id, region_name FROM region_feed)
SELECT row_id, CASE
    WHEN contains(coalesce(region_id, ''), ',') OR contains(coalesce(region_name, ''), ',') THEN 'separator'
    WHEN regexp_matches(coalesce(region_id, ''), '[\\n\\r]') OR regexp_matches(coalesce(region_name, ''), '[\\n\\r]')
        THEN 'line_break'
    WHEN region_id IS NOT DISTINCT FROM '\\N' OR region_name IS NOT DISTINCT FROM '\\N' THEN 'null_marker'
END AS reason FROM d WHERE reason IS NOT NULL
"""

DELIMITED_TABLE_SQL = """
SELECT region_id, region_name, table_type FROM region_feed WHERE table_type = 'hive'
  AND NOT (regexp_matches(coalesce(region_id, ''), '[,\\n\\r]') OR regexp_matches(coalesce(region_name, ''), '[,\\n\\r]')
           OR region_id IS NOT DISTINCT FROM '\\N' OR region_name IS NOT DISTINCT FROM '\\N')
"""

LITERAL_ROWS_SQL = """
SELECT f.table_type, l.format_name, count(*)::BIGINT AS rows
FROM region_feed f LEFT JOIN (VALUES ('spark', 'parquet'), ('hive', 'delimited'), ('delta', 'versioned'))
    AS l(table_type, format_name) ON f.table_type = l.table_type
GROUP BY f.table_type, l.format_name
"""

INSERT_APPEND_SQL = "SELECT * FROM region_feed"

STAFF_TABLE_SQL = "SELECT * FROM staff"

PARQUET_OVERWRITE_SQL = "SELECT * FROM staff WHERE department = 'Operations'"

STAFF_CHANGE_APPLY_SQL = """
WITH v AS (SELECT DISTINCT * FROM staff_changes WHERE staff_id IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY batch_id, staff_id
                                                ORDER BY changed_at DESC, change_id DESC) = 1),
last AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY batch_id DESC) = 1)
SELECT s.staff_id, s.name, s.department, s.age, s.updated_at FROM staff s
WHERE s.staff_id NOT IN (SELECT staff_id FROM last)
UNION ALL
SELECT staff_id, name, department, age, changed_at AS updated_at FROM last WHERE NOT gone
"""

STAFF_VERSION_DIFF_SQL = f"""
WITH fin AS ({STAFF_CHANGE_APPLY_SQL})
SELECT coalesce(f.staff_id, s.staff_id) AS staff_id,
       CASE WHEN s.staff_id IS NULL THEN 'insert' WHEN f.staff_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       f.name, f.department, f.age
FROM staff s FULL JOIN fin f ON s.staff_id = f.staff_id
WHERE s.staff_id IS NULL OR f.staff_id IS NULL
   OR s.name IS DISTINCT FROM f.name OR s.department IS DISTINCT FROM f.department OR s.age IS DISTINCT FROM f.age
"""

DEPARTMENT_HEADCOUNT_BY_BATCH_SQL = """
WITH v AS (SELECT DISTINCT * FROM staff_changes WHERE staff_id IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY batch_id, staff_id
                                                ORDER BY changed_at DESC, change_id DESC) = 1),
b AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS version FROM (SELECT DISTINCT batch_id FROM w)),
last AS (SELECT b.batch_id AS upto, b.version, w.staff_id, w.department, w.gone FROM b JOIN w ON w.batch_id <= b.batch_id
         QUALIFY row_number() OVER (PARTITION BY b.batch_id, w.staff_id ORDER BY w.batch_id DESC) = 1),
state AS (
    SELECT 0 AS version, NULL::BIGINT AS upto, department FROM staff
    UNION ALL
    SELECT b.version, b.batch_id AS upto, s.department FROM b CROSS JOIN staff s
    WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.upto = b.batch_id AND l.staff_id = s.staff_id)
    UNION ALL
    SELECT version, upto, department FROM last WHERE NOT gone)
SELECT version::BIGINT AS version, upto AS batch_id, department, count(*)::BIGINT AS staff
FROM state GROUP BY version, upto, department
"""

DEPARTMENT_AVERAGE_UPKEEP_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM staff_changes WHERE staff_id IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY batch_id, staff_id
                                                ORDER BY changed_at DESC, change_id DESC) = 1),
b AS (SELECT 0 AS batch_id, 0 AS version UNION ALL
      SELECT batch_id, row_number() OVER (ORDER BY batch_id) FROM (SELECT DISTINCT batch_id FROM w)),
known AS (SELECT 0 AS batch_id, staff_id, department, age, false AS gone FROM staff
          UNION ALL SELECT batch_id, staff_id, department, age, gone FROM w),
state AS (SELECT b.version, b.batch_id, k.* EXCLUDE (batch_id) FROM b JOIN known k ON k.batch_id <= b.batch_id
          QUALIFY row_number() OVER (PARTITION BY b.version, k.staff_id ORDER BY k.batch_id DESC) = 1),
d AS (SELECT DISTINCT department FROM known),
counted AS (SELECT b.version, b.batch_id, d.department, count(s.staff_id) AS headcount, count(s.age) AS ages, coalesce(sum(s.age), 0) AS total
            FROM b CROSS JOIN d LEFT JOIN state s ON s.version = b.version AND s.department IS NOT DISTINCT FROM d.department AND NOT s.gone
            GROUP BY ALL)
SELECT batch_id, department, headcount, total / nullif(ages, 0) AS avg_age FROM counted
QUALIFY version > 0 AND (headcount, ages, total) IS DISTINCT FROM
    lag((headcount, ages, total)) OVER (PARTITION BY department ORDER BY version)
"""

FAULTY_BATCH_WITHDRAWAL_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM staff_changes WHERE staff_id IS NOT NULL),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY batch_id, staff_id
                                                ORDER BY changed_at DESC, change_id DESC) = 1),
sides AS (SELECT 'before' AS side, * FROM w UNION ALL SELECT 'after', * FROM w WHERE batch_id <> {FAULTY_BATCH}),
last AS (SELECT *, bool_or(gone) OVER (PARTITION BY side, staff_id) AS ever_gone FROM sides
         QUALIFY row_number() OVER (PARTITION BY side, staff_id ORDER BY batch_id DESC) = 1),
state AS (
    SELECT l.side, l.staff_id, l.name, l.department, l.age, CASE WHEN NOT ever_gone THEN s.email END AS email,
           CASE WHEN NOT ever_gone THEN s.hired_at END AS hired_at, l.changed_at AS updated_at
    FROM last l LEFT JOIN staff s USING (staff_id) WHERE NOT l.gone
    UNION ALL
    SELECT side, s.* FROM staff s CROSS JOIN (VALUES ('before'), ('after')) AS x(side)
    WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.side = x.side AND l.staff_id = s.staff_id)),
b AS (SELECT * EXCLUDE (side) FROM state WHERE side = 'before'),
a AS (SELECT * EXCLUDE (side) FROM state WHERE side = 'after')
SELECT coalesce(a.staff_id, b.staff_id) AS staff_id,
       CASE WHEN b.staff_id IS NULL THEN 'returned' WHEN a.staff_id IS NULL THEN 'removed' ELSE 'changed' END AS effect,
       a.name, a.department, a.age, a.updated_at
FROM a FULL JOIN b ON a.staff_id = b.staff_id WHERE a IS DISTINCT FROM b
"""

REGION_MASTER_BUILD_SQL = f"""
WITH u AS (SELECT trim(region_id, ' ') AS region_id, nullif(trim(region_name, ' '), '') AS name, table_type
           FROM ({MULTI_FORMAT_UNION_SQL}) WHERE region_id IS NOT NULL),
n AS (SELECT region_id, name, row_number() OVER (PARTITION BY region_id ORDER BY count(*) DESC, name) AS place
      FROM u WHERE name IS NOT NULL GROUP BY region_id, name)
SELECT u.region_id, any_value(n.name) AS region_name, count(DISTINCT u.name) AS names, count_if(table_type = 'spark')::BIGINT AS parquet_rows,
       count_if(table_type = 'hive')::BIGINT AS text_rows, count_if(table_type = 'delta')::BIGINT AS versioned_rows
FROM u LEFT JOIN n ON n.region_id = u.region_id AND n.place = 1 GROUP BY u.region_id
"""

ANSI_SQL_SQL = """
SELECT n.n_name AS nation, o.o_orderstatus AS status,
       count(*)::BIGINT AS orders, count(DISTINCT c.c_custkey)::BIGINT AS customers,
       sum(CAST(o.o_totalprice AS DECIMAL(18, 2))) AS revenue
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name, o.o_orderstatus
"""
