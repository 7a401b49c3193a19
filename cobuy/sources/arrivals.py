"""How many versions arrive after a later one of the same key is already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.plans.database import Database
from cobuy.sources.schemas import ENTITY_TABLES

TABLES = [name for name, spec in ENTITY_TABLES.items() if "ingest_ts" in spec.columns]


def with_lateness(versions: DataFrame, key: str) -> DataFrame:
    """Distinct versions with ``late``: a later version of the key arrived strictly earlier.

    Read from the newest version back, that is an arrival after the earliest one so far.
    """
    newer = Window.partitionBy(key).orderBy(F.col("updated_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    distinct = versions.select(key, "updated_ts", "ingest_ts").dropDuplicates([key, "updated_ts"])
    return distinct.withColumn("late", F.coalesce(F.min("ingest_ts").over(newer) < F.col("ingest_ts"), F.lit(False)))


def late_arrival_report(db: Database) -> DataFrame:
    """Per table and day of arrival: the distinct rows that arrived and how many of them were late."""
    report = None
    for name in TABLES:
        rows = with_lateness(db.history[name], ENTITY_TABLES[name].key)
        days = rows.groupBy(F.lit(name).alias("table_name"), F.to_date("ingest_ts").alias("day")).agg(
            F.count(F.lit(1)).alias("arrived_rows"), F.count(F.when(F.col("late"), 1)).alias("late_rows")
        )
        report = days if report is None else report.unionByName(days)
    return report


LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, CAST(ingest_ts AS DATE) AS day, count(*) AS arrived_rows, count(*) FILTER (WHERE late) AS late_rows
FROM (SELECT a.*, EXISTS (SELECT 1 FROM {n} b WHERE b.order_id = a.order_id AND b.updated_ts > a.updated_ts AND b.ingest_ts < a.ingest_ts) AS late
      FROM (SELECT DISTINCT * FROM {n}) a) GROUP BY day"""
    for n in TABLES
)
