"""History tables: every version of a row with the period in which it was the current one.

A version is valid from its own time up to the next version of the same key, or
without end. A past moment is then a plain filter, :func:`valid_at`, instead of
a search for the latest version per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.expressions import moment
from cobuy.plans.database import Database
from cobuy.sources.schemas import ENTITY_TABLES
from cobuy.workspace import run_all


def with_periods(versions: DataFrame, key: str) -> DataFrame:
    """Distinct versions with ``version`` (from 1), ``valid_from`` and ``valid_to``, which is null for current rows."""
    by_time = Window.partitionBy(key).orderBy("updated_ts")
    return versions.dropDuplicates([key, "updated_ts"]).select(
        "*",
        F.row_number().over(by_time).cast("long").alias("version"),
        F.col("updated_ts").alias("valid_from"),
        F.lead("updated_ts").over(by_time).alias("valid_to"),
    )


def valid_at(history: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The rows of a history table that were current at a moment, without their periods."""
    then = moment(at)
    valid = (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    return history.where(valid).drop("version", "valid_from", "valid_to")


def build_history_tables(db: Database, root: str) -> DataFrame:
    """Write one history table per entity under ``root``; return key, version, status and period of every row.

    A rerun replaces the tables.
    """
    spark = db.history["members"].sparkSession
    run_all([lambda n=n, s=s: with_periods(db.history[n], s.key).write.mode("overwrite").parquet(f"{root}/{n}") for n, s in ENTITY_TABLES.items()])
    out = None
    for name, spec in ENTITY_TABLES.items():
        rows = spark.read.parquet(f"{root}/{name}").select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("key_value"), "version", "status", "valid_from", "valid_to"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


BUILD_HISTORY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {s.key} AS key_value, row_number() OVER w AS version, status, updated_ts AS valid_from, "
    f"lead(updated_ts) OVER w AS valid_to FROM (SELECT DISTINCT * FROM {n}) WINDOW w AS (PARTITION BY {s.key} ORDER BY updated_ts)"
    for n, s in ENTITY_TABLES.items()
)
