"""Member-facing reads: the catalogue, joinable group-buys and their progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import is_live, moment, progress_pct, remaining_qty
from cobuy.plans.database import Database
from cobuy.plans.oracle import CUR_GROUPBUYS, CUR_MEMBERS, CUR_ORDERS, CUR_PRODUCTS, CUR_SUPPLIERS


def active_products(db: Database) -> DataFrame:
    """Active products whose supplier exists (any supplier status), with the supplier's name."""
    suppliers = db.suppliers.select("supplier_id", "supplier_name")
    return (
        db.products.filter(F.col("status") == "active")
        .join(suppliers, "supplier_id", "inner")
        .select("product_id", "product_name", "unit_price", "supplier_name")
    )


ACTIVE_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.unit_price, s.supplier_name
FROM {CUR_PRODUCTS} p JOIN {CUR_SUPPLIERS} s USING (supplier_id)
WHERE p.status = 'active'
"""


def available_products(db: Database) -> DataFrame:
    """Products a new group-buy may offer: active products of active suppliers."""
    active_suppliers = db.suppliers.filter(F.col("status") == "active").select("supplier_id")
    return (
        db.products.filter(F.col("status") == "active")
        .join(active_suppliers, "supplier_id", "left_semi")
        .select("product_id", "product_name", "unit_price", "supplier_id")
    )


AVAILABLE_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.unit_price, p.supplier_id
FROM {CUR_PRODUCTS} p
WHERE p.status = 'active'
  AND p.supplier_id IN (SELECT supplier_id FROM {CUR_SUPPLIERS} WHERE status = 'active')
"""


def is_open(as_of: dt.datetime):
    """Active and inside its window: start_ts <= as_of < end_ts."""
    at = moment(as_of)
    return (F.col("status") == "active") & (F.col("start_ts") <= at) & (at < F.col("end_ts"))


def open_groupbuys(db: Database, as_of: dt.datetime) -> DataFrame:
    """Group-buys a member can join at ``as_of``, with product and organizer names."""
    products = db.products.select("product_id", "product_name", "unit_price")
    organizers = db.members.select(F.col("member_id").alias("organizer_id"), F.col("member_name").alias("organizer_name"))
    return (
        db.groupbuys.filter(is_open(as_of))
        .join(products, "product_id", "inner")
        .join(organizers, "organizer_id", "inner")
        .select("groupbuy_id", "product_name", "unit_price", "organizer_name", "target_qty", "start_ts", "end_ts")
    )


OPEN_GROUPBUYS_SQL = f"""
SELECT g.groupbuy_id, p.product_name, p.unit_price, m.member_name AS organizer_name,
       g.target_qty, g.start_ts, g.end_ts
FROM {CUR_GROUPBUYS} g
JOIN {CUR_PRODUCTS} p ON p.product_id = g.product_id
JOIN {CUR_MEMBERS} m ON m.member_id = g.organizer_id
WHERE g.status = 'active' AND g.start_ts <= TIMESTAMP '2026-12-15 00:00:00'
  AND TIMESTAMP '2026-12-15 00:00:00' < g.end_ts
"""


def live_order_totals(orders: DataFrame) -> DataFrame:
    """Per group-buy: distinct live buyers and live quantity.

    Partial aggregation happens before each shuffle, so a group-buy holding a
    large share of all orders costs one pre-aggregated row per task and buyer.
    """
    return (
        orders.filter(is_live())
        .groupBy("groupbuy_id")
        .agg(
            F.countDistinct("member_id").alias("participant_count"),
            F.sum(F.col("quantity").cast("long")).alias("ordered_qty"),
        )
    )


def progress_of(groupbuys: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach progress columns to group-buys from per-group-buy live totals."""
    joined = groupbuys.select("groupbuy_id", "status", "target_qty").join(totals, "groupbuy_id", "left")
    return joined.select(
        "groupbuy_id",
        "status",
        "target_qty",
        F.coalesce("participant_count", F.lit(0).cast("long")).alias("participant_count"),
        F.coalesce("ordered_qty", F.lit(0).cast("long")).alias("ordered_qty"),
    ).select(
        "groupbuy_id",
        "status",
        "target_qty",
        "participant_count",
        "ordered_qty",
        remaining_qty("ordered_qty", "target_qty").alias("remaining_qty"),
        progress_pct("ordered_qty", "target_qty").alias("progress_pct"),
        (F.col("ordered_qty") >= F.col("target_qty")).alias("target_reached"),
    )


def groupbuy_progress(db: Database) -> DataFrame:
    """Every current group-buy's progress towards its target from live orders."""
    return progress_of(db.groupbuys, live_order_totals(db.orders))


GROUPBUY_PROGRESS_SQL = f"""
WITH t AS (
  SELECT groupbuy_id, count(DISTINCT member_id) AS participant_count,
         sum(quantity) AS ordered_qty
  FROM {CUR_ORDERS} WHERE status <> 'cancelled' GROUP BY groupbuy_id
), j AS (
  SELECT g.groupbuy_id, g.status, g.target_qty,
         CAST(coalesce(t.participant_count, 0) AS BIGINT) AS participant_count,
         CAST(coalesce(t.ordered_qty, 0) AS BIGINT) AS ordered_qty
  FROM {CUR_GROUPBUYS} g LEFT JOIN t USING (groupbuy_id)
)
SELECT groupbuy_id, status, target_qty, participant_count, ordered_qty,
       CAST(greatest(target_qty - ordered_qty, 0) AS BIGINT) AS remaining_qty,
       CASE WHEN target_qty > 0 THEN CAST((ordered_qty * 10000) // target_qty AS DOUBLE) / 100 END AS progress_pct,
       ordered_qty >= target_qty AS target_reached
FROM j
"""


def active_groupbuys(db: Database) -> DataFrame:
    """Current group-buys with status active, whatever their window."""
    return db.groupbuys.filter(F.col("status") == "active")


ACTIVE_GROUPBUYS_SQL = f"SELECT * FROM {CUR_GROUPBUYS} WHERE status = 'active'"


def pending_orders(db: Database) -> DataFrame:
    """Current orders with status pending."""
    return db.orders.filter(F.col("status") == "pending")


PENDING_ORDERS_SQL = f"SELECT * FROM {CUR_ORDERS} WHERE status = 'pending'"


def order_delete_candidates(db: Database) -> DataFrame:
    """Orders a member may withdraw: the pending ones (delete_orders checks references)."""
    return pending_orders(db)


ORDER_DELETE_CANDIDATES_SQL = PENDING_ORDERS_SQL
