"""A table of staff changes kept by day, which takes delivery after delivery.

The table is partitioned by the day of the change and, below it, by the delivery that brought
it. A delivery writes only its own part of the days it has rows for. Late changes so reach their
day without a rewrite of what is there, and loading a delivery again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import load, scratch_dir

DAY, BATCH = "change_day", "batch_id"


def load_deliveries(changes: DataFrame, path: str) -> None:
    """Load one delivery, or several at once, into the table at ``path``.

    Repeated rows of one change are kept once; changes without staff id or time are kept.
    """
    rows = changes.dropDuplicates(["change_id"]).withColumn(DAY, F.to_date("changed_at"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).parquet(path)


def read_changes(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """The table at ``path``, with the column types of ``changes``."""
    return spark.read.schema(changes.withColumn(DAY, F.to_date("changed_at")).schema).parquet(path)


def daily_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in order and report per day: changes, leavers, staff and deliveries."""
    changes = load(spark, data_dir, "staff_changes")
    # stored by delivery first, so that each load reads its own rows and not the whole feed
    feed, path = scratch_dir(spark, "deliveries"), scratch_dir(spark, "daily_changes")
    changes.write.partitionBy(BATCH).parquet(feed)
    staged = spark.read.schema(changes.schema).parquet(feed)
    for row in changes.select(BATCH).distinct().orderBy(BATCH).collect():  # one small row per delivery
        load_deliveries(staged.where(F.col(BATCH).eqNullSafe(F.lit(row[BATCH]))), path)
    return (
        read_changes(spark, path, changes)
        .groupBy(DAY)
        .agg(
            F.count("change_id").alias("changes"),
            F.count_if("gone").alias("leavers"),
            F.count_distinct("staff_id").alias("staff"),
            F.count_distinct(BATCH).alias("batches"),
        )
    )


DAILY_CHANGE_TABLE_SQL = """
SELECT CAST(changed_at AS DATE) AS change_day, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (gone) AS leavers,
       count(DISTINCT staff_id) AS staff, count(DISTINCT batch_id) AS batches
FROM staff_changes GROUP BY 1
"""
