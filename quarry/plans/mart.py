"""The staff register carried through three databases: as it came, conformed, and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load
from quarry.sources.tables import ensure_database, reload_table

RAW, CONFORMED, PUBLISHED = "raw.staff_mart_register", "com.staff_mart_register", "cur.staff_mart_departments"


def staff_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and mean age per department, built layer by layer.

    ``raw`` holds the register as given, ``com`` adds the department code that a person's
    department means when case and outer blanks are ignored, and ``cur`` one row for each code,
    staffed or not, and one for staff without a code. Every layer is read from the stored one
    before it. A second run replaces these three tables and no others.
    """
    for database in ("raw", "com", "cur"):
        ensure_database(spark, database)
    departments = load(spark, data_dir, "departments")
    plain = lambda column: F.lower(F.trim(column))
    codes = departments.groupBy(plain("dept_code").alias("spelling")).agg(F.min("dept_code").alias("dept_code"))

    reload_table(load(spark, data_dir, "staff"), RAW)
    raw = spark.table(RAW)
    reload_table(raw.join(codes, plain("department") == F.col("spelling"), "left").select(*raw.columns, "dept_code"), CONFORMED)
    counts = spark.table(CONFORMED).groupBy("dept_code").agg(F.count("*").alias("headcount"), F.avg("age").alias("avg_age"))
    # staff without a code match no department, so the outer join keeps them as a row of their own
    published = departments.join(counts, "dept_code", "full").select("dept_code", "dept_name", F.coalesce("headcount", F.lit(0)).alias("headcount"), "avg_age")
    reload_table(published, PUBLISHED)
    return spark.table(PUBLISHED)


STAFF_MART_BUILD_SQL = """
WITH s AS (SELECT (SELECT min(dept_code) FROM departments WHERE lower(trim(dept_code, ' ')) = lower(trim(department, ' '))) AS dept_code, age
           FROM staff),
c AS (SELECT dept_code, count(*)::BIGINT AS headcount, avg(age)::DOUBLE AS avg_age FROM s GROUP BY dept_code)
SELECT d.dept_code, dept_name, coalesce(headcount, 0)::BIGINT AS headcount, avg_age FROM departments d LEFT JOIN c USING (dept_code)
UNION ALL SELECT NULL, NULL, headcount, avg_age FROM c WHERE dept_code IS NULL
"""
