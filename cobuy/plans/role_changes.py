"""Publish to each role only what changed in its views between two moments.

The rows current at either moment are written once, marked by moment, and all views
read from them. Views of orders are compared only for orders that may differ.
A reader who holds a view as it was brings it up to date with
:func:`apply_changes`, without loading it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cobuy.functions.expressions import moment
from cobuy.plans.database import Database
from cobuy.plans.roles import REPORT_MOMENT, VIEW_SQL, build_views, role_of
from cobuy.sources.schemas import ENTITY_TABLES
from cobuy.workspace import run_all

ADDED, REMOVED, CHANGED = "added", "removed", "changed"
BEFORE, AFTER = "_before", "_after"


def state_at(db: Database, at: dt.datetime) -> Database:
    """The platform as it stood at a moment, whenever its rows arrived."""
    return Database.from_frames({n: db.history[n].where(F.col("updated_ts") <= moment(at)) for n in ENTITY_TABLES})


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that differ between two states of a view whose first column is its key, with ``change``.

    Added and changed rows are as they are now, removed ones as they were. Two nulls are equal.
    """
    key, columns = before.columns[0], before.columns
    old = before.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    new = after.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), ADDED)
        .when(F.col("_new").isNull(), REMOVED)
        .when(~F.col("_old").eqNullSafe(F.col("_new")), CHANGED)
    )
    differing = old.join(new, "_key", "full_outer").select(F.coalesce("_new", "_old").alias("_row"), change.alias("change"))
    return differing.where("change IS NOT NULL").select("_row.*", "change")


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The view's rows now, from its rows before and the published changes."""
    kept = before.join(changes, before.columns[0], "left_anti")
    return kept.unionByName(changes.where(F.col("change") != REMOVED).drop("change"))


def write_states(db: Database, since: dt.datetime, until: dt.datetime, root: str) -> None:
    """Write every table's rows that are current at either moment, each once, marked with the moments."""

    def current_at(at: dt.datetime, key: str) -> Column:
        known = F.col("updated_ts") <= moment(at)
        newest_first = Window.partitionBy(key).orderBy(F.col("updated_ts").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return known & (F.count_if(known).over(newest_first) == 1)

    def write(name: str) -> None:
        key = ENTITY_TABLES[name].key
        rows = db.history[name].where(F.col("updated_ts") <= moment(max(since, until)))
        rows = rows.select("*", current_at(since, key).alias(BEFORE), current_at(until, key).alias(AFTER))
        rows.where(F.col(BEFORE) | F.col(AFTER)).write.mode("overwrite").parquet(f"{root}/{name}")

    run_all([lambda n=n: write(n) for n in ENTITY_TABLES])


def read_state(spark: SparkSession, path: str, table: str) -> DataFrame:
    marks = [StructField(BEFORE, BooleanType()), StructField(AFTER, BooleanType())]
    return spark.read.schema(StructType([*ENTITY_TABLES[table].schema, *marks])).parquet(path)


def touched_orders(states: dict[str, DataFrame]) -> DataFrame:
    """Ids of the orders that changed, or whose payment, delivery or anything they refer to did, over any number of steps."""
    touched = {}
    for name, spec in ENTITY_TABLES.items():  # parents come first
        keys = states[name].where(F.col(BEFORE) != F.col(AFTER)).select(spec.key)
        for column, parent in spec.references:
            if column != spec.key:
                parents = touched[parent].toDF(column)
                keys = keys.unionByName(states[name].select(*{spec.key, column}).join(parents, column, "left_semi").select(spec.key))
        touched[name] = keys
    return touched["member_orders"].unionByName(touched["payments"]).unionByName(touched["fulfillments"]).distinct()


def publish_role_changes(db: Database, since: dt.datetime, until: dt.datetime, root: str) -> DataFrame:
    """Write each view's changes to ``root/published/<role>/<view>``; return their numbers per view.

    A rerun replaces what an earlier one published.
    """
    spark = db.history["members"].sparkSession
    write_states(db, since, until, f"{root}/states")
    states = {name: read_state(spark, f"{root}/states/{name}", name) for name in ENTITY_TABLES}
    # A view with a row per order looks up what the order refers to, so all other orders' rows are equal.
    states["member_orders"].join(touched_orders(states), "order_id", "left_semi").write.mode("overwrite").parquet(f"{root}/touched_orders")
    of_orders = states | {"member_orders": read_state(spark, f"{root}/touched_orders", "member_orders")}
    views = []
    for mark, at in ((BEFORE, since), (AFTER, until)):
        whole, part = (
            build_views(Database.from_current({n: df.where(mark).drop(BEFORE, AFTER) for n, df in tables.items()}), at) for tables in (states, of_orders)
        )
        views.append({n: part[n] if df.columns[0] == "order_id" else df for n, df in whole.items()})
    paths = {name: f"{root}/published/{role_of(name)}/{name}" for name in views[0]}
    run_all([lambda n=n: row_changes(views[0][n], views[1][n]).write.mode("overwrite").parquet(paths[n]) for n in paths])
    report = None
    for name, path in paths.items():
        count = lambda change: F.count(F.when(F.col("change") == change, 1)).alias(f"{change}_rows")
        row = spark.read.parquet(path).agg(*map(count, (ADDED, REMOVED, CHANGED))).select(F.lit(name).alias("view_name"), F.lit(role_of(name)).alias("role"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def _state_sql(view: str, at: str) -> str:
    tables = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE updated_ts <= TIMESTAMP '{at}')" for t in ENTITY_TABLES)
    return f"(WITH {tables} SELECT * FROM ({VIEW_SQL[view].replace(REPORT_MOMENT, at)}))"


PUBLISH_ROLE_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{v}' AS view_name, '{role_of(v)}' AS role, count(*) FILTER (WHERE a.k IS NULL) AS added_rows, count(*) FILTER (WHERE b.k IS NULL) AS removed_rows,
       count(*) FILTER (WHERE a.k = b.k AND a IS DISTINCT FROM b) AS changed_rows
FROM {_state_sql(v, "2026-12-01 00:00:00")} a(k) FULL JOIN {_state_sql(v, REPORT_MOMENT)} b(k) ON a.k = b.k"""
    for v in VIEW_SQL
)
