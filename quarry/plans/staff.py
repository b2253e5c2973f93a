"""Jobs over the staff register, its department lookup and its change feed.

The change feed delivers full new records in daily batches; some changes arrive twice,
some are late, and some lack a staff id. The jobs here validate and compact it, build
validity histories and as-of lookups, and report on departments. Department values are
free text and are always compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import bounded_broadcast, load, scratch_dir
from quarry.operators.changes import delete_where, merge, update_where
from quarry.operators.graph import resolve_roots
from quarry.operators.relational import average_by, latest_per_key, surplus_copies, union_all
from quarry.operators.sequence import with_neighbors
from quarry.sources.files import write_parquet

STAFF_CORE = ["staff_id", "name", "department", "age"]
CHANGE_ORDER = ["changed_at", "change_id"]

# ---------------------------------------------------------------------------------------
# Change-feed transforms
# ---------------------------------------------------------------------------------------


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes that can be applied: a staff id present, each change_id once."""
    return changes.where(F.col("staff_id").isNotNull()).dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change per staff_id: greatest changed_at, ties to the greater change_id.

    Copies of a change are identical, so they need no removal before ``max_by``.
    """
    return latest_per_key(changes.where(F.col("staff_id").isNotNull()), "staff_id", CHANGE_ORDER)


def quarantined_changes(changes: DataFrame) -> DataFrame:
    """Rows set aside: every row without staff id, and every surplus copy of a change_id."""
    no_key = changes.where(F.col("staff_id").isNull()).select(
        "change_id", "batch_id", F.lit("null_staff_id").alias("reason")
    )
    copies = surplus_copies(changes.where(F.col("staff_id").isNotNull()), "change_id").select(
        "change_id", "batch_id", F.lit("duplicate_delivery").alias("reason")
    )
    return no_key.unionByName(copies)


def change_history(changes: DataFrame) -> DataFrame:
    """One validity period per change of every staff member (type-2 history).

    The next change of the same staff member comes from ``with_neighbors``, which keeps a
    staff member with very many changes spread over several tasks.
    """
    v = with_neighbors(valid_changes(changes), ["staff_id"], CHANGE_ORDER, ["changed_at", "change_id"])
    return v.select(
        "staff_id",
        "change_id",
        "department",
        "age",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("gone").alias("is_deleted"),
        F.col("next_change_id").isNull().alias("is_current"),
    )


def prior_departments(changes: DataFrame, staff: DataFrame) -> DataFrame:
    """For each change, the department its staff member had just before it.

    The previous change in (changed_at, change_id) order supplies it; for a first change
    the register does.
    """
    v = with_neighbors(valid_changes(changes), ["staff_id"], CHANGE_ORDER, ["change_id", "department"]).select(
        "change_id",
        "staff_id",
        F.col("prev_change_id").alias("_prev"),
        F.col("prev_department").alias("_prev_dept"),
    )
    reg = staff.select("staff_id", F.col("department").alias("_reg_dept")).dropDuplicates(["staff_id"])
    return v.join(reg, "staff_id", "left").select(
        "change_id",
        "staff_id",
        F.when(F.col("_prev").isNotNull(), F.col("_prev_dept")).otherwise(F.col("_reg_dept")).alias(
            "prior_department"
        ),
    )


def batch_winners(changes: DataFrame) -> DataFrame:
    """The winning change per (batch_id, staff_id): latest changed_at, ties to the higher
    change_id. Late rows compete only inside their own batch."""
    keyed = changes.where(F.col("staff_id").isNotNull())
    return latest_per_key(keyed, ["batch_id", "staff_id"], CHANGE_ORDER)


def apply_batch(target: DataFrame, winners: DataFrame, winner_rows: int | None = None) -> DataFrame:
    """One merge of a batch's winning changes (one per staff_id) into the register.

    A winning ``gone`` change deletes, any other updates name, department and age
    (updated_at = changed_at) or inserts a new row.
    """
    upd = {
        "name": F.col("s.name"),
        "department": F.col("s.department"),
        "age": F.col("s.age"),
        "updated_at": F.col("s.changed_at"),
    }
    ins = dict(upd, staff_id=F.col("s.staff_id"))
    return merge(
        target,
        winners,
        "staff_id",
        update=upd,
        delete_when=F.col("s.gone"),
        insert_when=~F.col("s.gone"),
        insert=ins,
        check_unique=False,
        source_rows=winner_rows,
    )


# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff of department 'Operations' (exact) whose age is not 40; null makes the row drop."""
    staff = load(spark, data_dir, "staff")
    return staff.where((F.col("department") == "Operations") & (F.col("age") != 40))


def union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff records followed by change records, by position, repeats kept."""
    staff = load(spark, data_dir, "staff").select(*STAFF_CORE, F.lit("staff").alias("source"))
    changes = load(spark, data_dir, "staff_changes").select(*STAFF_CORE, F.lit("staff_changes").alias("source"))
    return union_all(staff, changes)


def delete_old(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff without the rows whose age is over 65 (unknown ages stay)."""
    return delete_where(load(spark, data_dir, "staff"), F.col("age") > 65)


def update_old(spark: SparkSession, data_dir: str) -> DataFrame:
    """For staff over 65: swap name and department and clear the age."""
    staff = load(spark, data_dir, "staff")
    changed = update_where(
        staff,
        F.col("age") > 65,
        {"age": F.lit(None), "department": F.col("name"), "name": F.col("department")},
    )
    return changed.select(*STAFF_CORE)


def merge_first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest change per staff member of batch 1 into the register."""
    staff = load(spark, data_dir, "staff").select(*STAFF_CORE)
    batch = load(spark, data_dir, "staff_changes").where(F.col("batch_id") == 1)
    winners = latest_changes(batch)
    return merge(
        staff,
        winners,
        "staff_id",
        update={"name": F.col("s.name"), "department": F.col("s.department"), "age": F.col("s.age")},
        delete_when=F.col("s.gone"),
        insert_when=~F.col("s.gone"),
    )


def staff_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change of every staff member, all columns."""
    cols = ["staff_id", "change_id", "batch_id", "name", "department", "age", "gone", "changed_at"]
    return latest_changes(load(spark, data_dir, "staff_changes")).select(*cols)


def staff_change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed: accepted rows and quarantined rows go to separate tables.

    Returns the quarantine table as stored.
    """
    changes = load(spark, data_dir, "staff_changes")
    out = scratch_dir(spark, "staff_change_quarantine")
    write_parquet(valid_changes(changes), f"{out}/accepted")
    write_parquet(quarantined_changes(changes), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def staff_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods per staff member, one per change."""
    return change_history(load(spark, data_dir, "staff_changes"))


def staff_asof_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department each person had just before each change."""
    return prior_departments(load(spark, data_dir, "staff_changes"), load(spark, data_dir, "staff"))


def department_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and age statistics per department value."""
    staff = load(spark, data_dir, "staff")
    return staff.groupBy("department").agg(
        F.count(F.lit(1)).alias("staff"),
        F.count("age").alias("with_age"),
        F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.stddev_samp("age").alias("stddev_age"),
    )


def department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean age by department and hiring year, with subtotals and a total."""
    staff = load(spark, data_dir, "staff").withColumn("hire_year", F.year("hired_at"))
    rolled = staff.rollup("department", "hire_year").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("staff"), F.avg("age").alias("avg_age")
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "department").otherwise("total")
    return rolled.select(
        level.alias("level"), "department", F.col("hire_year").cast("int").alias("hire_year"), "staff", "avg_age"
    )


def staff_department_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff row with the name, cost centre and parent of its department code."""
    staff = load(spark, data_dir, "staff").select("staff_id", "department")
    depts = bounded_broadcast(
        load(spark, data_dir, "departments").select("dept_code", "dept_name", "cost_center", "parent_code")
    )
    return staff.join(depts, F.col("department") == F.col("dept_code"), "left").select(
        "staff_id", "department", "dept_name", "cost_center", "parent_code"
    )


def unknown_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department values of the register that are not department codes, with their headcount."""
    counts = load(spark, data_dir, "staff").groupBy("department").agg(F.count(F.lit(1)).alias("staff"))
    codes = bounded_broadcast(load(spark, data_dir, "departments").select("dept_code"))
    return counts.join(codes, F.col("department") == F.col("dept_code"), "left_anti")


def oldest_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest staff of every department, ties kept.

    The greatest age per department comes from a partial aggregate; rows are then matched
    on (department, age), which spreads a large department over its ages.
    """
    staff = load(spark, data_dir, "staff").where(F.col("age").isNotNull())
    top = staff.groupBy("department").agg(F.max("age").alias("_max"))
    s = staff.alias("s")
    return s.join(
        top.alias("m"),
        F.col("s.department").eqNullSafe(F.col("m.department")) & (F.col("s.age") == F.col("m._max")),
    ).select("s.department", "s.staff_id", "s.name", "s.age")


def department_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level unit and depth of every department, following parent links."""
    depts = load(spark, data_dir, "departments")
    roots = resolve_roots(depts, "dept_code", "parent_code")
    return roots.select("dept_code", F.col("root").alias("root_code"), "depth")


def export_average(df: DataFrame, keys: list[str], value: str, alias: str, path: str) -> DataFrame:
    """Publish the mean of ``value`` per ``keys`` as a Parquet dataset at ``path``, creating
    the folder or replacing an earlier export, and return what the folder then holds."""
    write_parquet(average_by(df, keys, value, alias), path)
    return df.sparkSession.read.parquet(path)


def average_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age per department, published as Parquet; returns what the export folder holds.

    Every run exports to a folder of its own, so earlier results stay readable.
    """
    path = scratch_dir(spark, "department_avg_age")
    return export_average(load(spark, data_dir, "staff"), ["department"], "age", "avg_age", path)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

FILTER_ROWS_SQL = "SELECT * FROM staff WHERE department = 'Operations' AND age != 40"

UNION_RECORDS_SQL = """
SELECT staff_id, name, department, age, 'staff' AS source FROM staff
UNION ALL SELECT staff_id, name, department, age, 'staff_changes' AS source FROM staff_changes
"""

DELETE_OLD_SQL = "SELECT * FROM staff WHERE (age > 65) IS NOT TRUE"

UPDATE_OLD_SQL = """
SELECT staff_id,
       CASE WHEN age > 65 THEN department ELSE name END AS name,
       CASE WHEN age > 65 THEN name ELSE department END AS department,
       CASE WHEN age > 65 THEN NULL ELSE age END AS age
FROM staff
"""

_LATEST_CTE = """latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM staff_changes WHERE staff_id IS NOT NULL {where})
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGE_FIRST_BATCH_SQL = f"""
WITH {_LATEST_CTE.format(where="AND batch_id = 1")}
SELECT s.staff_id,
       CASE WHEN l.staff_id IS NULL THEN s.name ELSE l.name END AS name,
       CASE WHEN l.staff_id IS NULL THEN s.department ELSE l.department END AS department,
       CASE WHEN l.staff_id IS NULL THEN s.age ELSE l.age END AS age
FROM staff s LEFT JOIN latest l ON s.staff_id = l.staff_id
WHERE l.staff_id IS NULL OR NOT l.gone
UNION ALL
SELECT l.staff_id, l.name, l.department, l.age FROM latest l
WHERE NOT l.gone AND l.staff_id NOT IN (SELECT staff_id FROM staff)
"""

STAFF_LATEST_SNAPSHOT_SQL = f"""
WITH {_LATEST_CTE.format(where="")}
SELECT staff_id, change_id, batch_id, name, department, age, gone, changed_at FROM latest
"""

STAFF_CHANGE_QUARANTINE_SQL = """
SELECT change_id, batch_id, 'null_staff_id' AS reason FROM staff_changes WHERE staff_id IS NULL
UNION ALL
SELECT change_id, batch_id, 'duplicate_delivery' AS reason FROM (
    SELECT change_id, batch_id, row_number() OVER (PARTITION BY change_id) AS r
    FROM staff_changes WHERE staff_id IS NOT NULL) WHERE r > 1
"""

STAFF_SCD2_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM staff_changes WHERE staff_id IS NOT NULL)
SELECT staff_id, change_id, department, age, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, gone AS is_deleted,
       (lead(change_id) OVER w IS NULL) AS is_current
FROM v WINDOW w AS (PARTITION BY staff_id ORDER BY changed_at, change_id)
"""

STAFF_ASOF_STATE_SQL = """
WITH v AS (SELECT DISTINCT * FROM staff_changes WHERE staff_id IS NOT NULL),
p AS (SELECT change_id, staff_id, lag(change_id) OVER w AS prev, lag(department) OVER w AS prev_dept
      FROM v WINDOW w AS (PARTITION BY staff_id ORDER BY changed_at, change_id))
SELECT p.change_id, p.staff_id,
       CASE WHEN p.prev IS NOT NULL THEN p.prev_dept ELSE s.department END AS prior_department
FROM p LEFT JOIN staff s ON p.staff_id = s.staff_id
"""

DEPARTMENT_AGE_STATS_SQL = """
SELECT department, count(*)::BIGINT AS staff, count(age)::BIGINT AS with_age, avg(age)::DOUBLE AS avg_age,
       min(age)::INTEGER AS min_age, max(age)::INTEGER AS max_age, stddev_samp(age)::DOUBLE AS stddev_age
FROM staff GROUP BY department
"""

DEPARTMENT_ROLLUP_SQL = """
SELECT CASE grouping(department, year(hired_at)) WHEN 0 THEN 'detail' WHEN 1 THEN 'department' ELSE 'total' END
           AS level,
       department, year(hired_at)::INTEGER AS hire_year, count(*)::BIGINT AS staff, avg(age)::DOUBLE AS avg_age
FROM staff GROUP BY ROLLUP (department, year(hired_at))
"""

STAFF_DEPARTMENT_ENRICH_SQL = """
SELECT s.staff_id, s.department, d.dept_name, d.cost_center, d.parent_code
FROM staff s LEFT JOIN departments d ON s.department = d.dept_code
"""

UNKNOWN_DEPARTMENTS_SQL = """
SELECT department, count(*)::BIGINT AS staff FROM staff
WHERE department IS NULL OR department NOT IN (SELECT dept_code FROM departments)
GROUP BY department
"""

OLDEST_PER_DEPARTMENT_SQL = """
SELECT department, staff_id, name, age FROM staff WHERE age IS NOT NULL
QUALIFY age = max(age) OVER (PARTITION BY department)
"""

AVERAGE_EXPORT_SQL = "SELECT department, avg(age)::DOUBLE AS avg_age FROM staff GROUP BY department"
