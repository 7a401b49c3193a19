"""Close group-buys past their end: complete those that reached their target, cancel the rest with their orders.

Everything is judged by the versions known at one moment, and every change is a
new version at that moment. The next tables are the change logs with those
versions added, so versions saved later stay in force, and a second run finds
nothing left to close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import is_live, zero_long
from cobuy.operators.versions import rows_as_of
from cobuy.plans.database import Database
from cobuy.sources.schemas import ENTITY_TABLES, MONEY

COMPLETED, CANCELLED = "completed", "cancelled"


def known_rows(db: Database, name: str, at: Column, *columns: str) -> DataFrame:
    """The state of a table's keys at a moment, reading the named columns only."""
    return rows_as_of(db.history[name].select(*columns, "updated_ts"), ENTITY_TABLES[name].key, at)


def due_groupbuys(db: Database, at: Column) -> DataFrame:
    """Active group-buys whose end has passed."""
    known = known_rows(db, "groupbuys", at, "groupbuy_id", "target_qty", "end_ts", "status")
    return known.where((F.col("status") == "active") & (F.col("end_ts") <= at)).select("groupbuy_id", "target_qty")


def live_orders_of(db: Database, due: DataFrame, at: Column) -> DataFrame:
    """Orders of the due group-buys that are not cancelled."""
    known = known_rows(db, "member_orders", at, "order_id", "groupbuy_id", "quantity", "status")
    return known.where(is_live()).join(due, "groupbuy_id", "left_semi").select("order_id", "groupbuy_id", "quantity", "status")


def closed_groupbuys(due: DataFrame, orders: DataFrame) -> DataFrame:
    """The status that each due group-buy closes with; one without orders counts as 0."""
    ordered = orders.groupBy("groupbuy_id").agg(F.sum("quantity").alias("ordered"))
    reached = F.coalesce("ordered", zero_long()) >= F.col("target_qty")
    return due.join(ordered, "groupbuy_id", "left").select("groupbuy_id", F.when(reached, COMPLETED).otherwise(CANCELLED).alias("groupbuy_status"))


def closed_orders(db: Database, closed: DataFrame, orders: DataFrame, at: Column) -> DataFrame:
    """Every live order of a closed group-buy with its status afterwards and the refund due."""
    cancelled = F.col("groupbuy_status") == CANCELLED
    paid = known_rows(db, "payments", at, "order_id", "amount", "status").where("status = 'paid'").select("order_id", "amount")
    refund = F.when(cancelled, F.col("amount"))
    return orders.join(closed, "groupbuy_id").join(paid, "order_id", "left").select(
        "order_id", "groupbuy_id", "groupbuy_status", F.when(cancelled, CANCELLED).otherwise(F.col("status")).alias("order_status"),
        F.coalesce(refund, F.lit(0)).cast(MONEY).alias("refund_due"),
    )


def with_new_versions(db: Database, name: str, changed: DataFrame, at: Column) -> DataFrame:
    """The change log of a table with a version at ``at`` for each key in ``changed`` (key, ``_status``).

    Rows already saved at that very moment give way to the new version. Only
    they and the changed keys are looked up; all other rows pass unshuffled.
    """
    key, log = ENTITY_TABLES[name].key, db.history[name]
    kept = log.where(F.col("updated_ts") != at).unionByName(log.where(F.col("updated_ts") == at).join(changed, key, "left_anti"))
    before = rows_as_of(log.join(changed, key, "left_semi"), key, at)
    new = {"status": F.col("_status"), "updated_ts": at}
    return kept.unionByName(before.join(changed, key).select(*[new.get(c, F.col(c)).alias(c) for c in log.columns]))


CLOSE_GROUPBUYS_SQL = """
WITH moment AS (SELECT TIMESTAMP '2026-12-15 00:00:00' AS t),
g AS (SELECT * FROM groupbuys WHERE updated_ts <= (SELECT t FROM moment) QUALIFY row_number() OVER (PARTITION BY groupbuy_id ORDER BY updated_ts DESC) = 1),
o AS (SELECT * FROM member_orders WHERE updated_ts <= (SELECT t FROM moment) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1),
p AS (SELECT * FROM payments WHERE updated_ts <= (SELECT t FROM moment) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1),
l AS (SELECT o.*, sum(o.quantity) OVER (PARTITION BY groupbuy_id) >= g.target_qty AS reached
      FROM o JOIN g USING (groupbuy_id) WHERE o.status <> 'cancelled' AND g.status = 'active' AND g.end_ts <= (SELECT t FROM moment))
SELECT l.order_id, l.groupbuy_id, CASE WHEN reached THEN 'completed' ELSE 'cancelled' END AS groupbuy_status,
       CASE WHEN reached THEN l.status ELSE 'cancelled' END AS order_status,
       CASE WHEN NOT reached AND p.status = 'paid' THEN p.amount ELSE 0 END AS refund_due
FROM l LEFT JOIN p ON p.order_id = l.order_id
"""
