"""Operational and sales reports built on the current-row database.

Wherever a report needs order facts next to group-buy, product or supplier
attributes, the orders are aggregated to one row per group-buy (and bucket)
first and only then joined, so the wide order table is never joined on its
skewed group-buy key row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.expressions import day_of, is_live, moment, money_sum, month_start, zero_long, zero_money
from cobuy.plans.database import Database
from cobuy.plans.member import live_order_totals, open_groupbuys, progress_of
from cobuy.plans.oracle import (
    CUR_FULFILLMENTS,
    CUR_GROUPBUYS,
    CUR_MEMBERS,
    CUR_ORDERS,
    CUR_PAYMENTS,
    CUR_PRODUCTS,
    CUR_SUPPLIERS,
)
from cobuy.plans.organizer import GROUPBUY_SUMMARY_SQL, live_money_totals
from cobuy.sources.schemas import MONEY_SUM



def open_groupbuy_progress(db: Database, as_of: dt.datetime) -> DataFrame:
    """Open group-buys at ``as_of`` with names and progress from all live orders."""
    listing = open_groupbuys(db, as_of)
    keys = listing.select("groupbuy_id")
    orders = db.orders.join(keys, "groupbuy_id", "left_semi")
    progress = progress_of(db.groupbuys.join(keys, "groupbuy_id", "left_semi"), live_order_totals(orders))
    return listing.join(progress.drop("status", "target_qty"), "groupbuy_id", "inner").select(
        "groupbuy_id",
        "product_name",
        "organizer_name",
        "target_qty",
        "end_ts",
        "participant_count",
        "ordered_qty",
        "remaining_qty",
        "progress_pct",
        "target_reached",
    )


def _open_sql(as_of: str) -> str:
    return f"""
WITH t AS (
  SELECT groupbuy_id, count(DISTINCT member_id) AS pc, sum(quantity) AS q
  FROM {CUR_ORDERS} WHERE status <> 'cancelled' GROUP BY groupbuy_id
)
SELECT g.groupbuy_id, p.product_name, m.member_name AS organizer_name, g.target_qty, g.end_ts,
       CAST(coalesce(t.pc, 0) AS BIGINT) AS participant_count,
       CAST(coalesce(t.q, 0) AS BIGINT) AS ordered_qty,
       CAST(greatest(g.target_qty - coalesce(t.q, 0), 0) AS BIGINT) AS remaining_qty,
       CASE WHEN g.target_qty > 0 THEN CAST((coalesce(t.q, 0) * 10000) // g.target_qty AS DOUBLE) / 100 END AS progress_pct,
       coalesce(t.q, 0) >= g.target_qty AS target_reached
FROM {CUR_GROUPBUYS} g
JOIN {CUR_PRODUCTS} p ON p.product_id = g.product_id
JOIN {CUR_MEMBERS} m ON m.member_id = g.organizer_id
LEFT JOIN t ON t.groupbuy_id = g.groupbuy_id
WHERE g.status = 'active' AND g.start_ts <= TIMESTAMP '{as_of}' AND TIMESTAMP '{as_of}' < g.end_ts
"""


OPEN_GROUPBUY_PROGRESS_SQL = _open_sql("2026-12-15 00:00:00")


def groupbuy_results(db: Database) -> DataFrame:
    """Per current group-buy: organizer, target, live totals and whether the target is reached."""
    totals = live_money_totals(db.orders, db.payments)
    return (
        db.groupbuys.select("groupbuy_id", "organizer_id", "product_id", "status", "target_qty", "end_ts")
        .join(totals, "groupbuy_id", "left")
        .select(
            "groupbuy_id",
            "organizer_id",
            "product_id",
            "status",
            "target_qty",
            "end_ts",
            F.coalesce("order_count", zero_long()).alias("order_count"),
            F.coalesce("ordered_qty", zero_long()).alias("ordered_qty"),
            F.coalesce("total_amount", zero_money()).alias("total_amount"),
            F.coalesce("paid_amount", zero_money()).alias("paid_amount"),
        )
        .withColumn("target_reached", F.col("ordered_qty") >= F.col("target_qty"))
    )


def organizer_totals(db: Database) -> DataFrame:
    """Per organizer id among current group-buys: counts, reached targets and money totals."""
    per_gb = groupbuy_results(db)
    names = db.members.select(F.col("member_id").alias("organizer_id"), F.col("member_name").alias("organizer_name"))
    agg = per_gb.groupBy("organizer_id").agg(
        F.count(F.lit(1)).alias("groupbuy_count"),
        F.count(F.when(F.col("target_reached"), 1)).alias("reached_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("paid_amount"),
    )
    return agg.join(names, "organizer_id", "left").select(
        "organizer_id", "organizer_name", "groupbuy_count", "reached_count", "order_count", "total_amount", "paid_amount"
    )


ORGANIZER_TOTALS_SQL = f"""
WITH s AS ({GROUPBUY_SUMMARY_SQL}),
r AS (SELECT s.*, s.ordered_qty >= g.target_qty AS reached FROM s JOIN {CUR_GROUPBUYS} g USING (groupbuy_id))
SELECT r.organizer_id, m.member_name AS organizer_name,
       CAST(count(*) AS BIGINT) AS groupbuy_count,
       CAST(count(*) FILTER (WHERE reached) AS BIGINT) AS reached_count,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sum(paid_amount) AS DECIMAL(22,2)) AS paid_amount
FROM r LEFT JOIN {CUR_MEMBERS} m ON m.member_id = r.organizer_id
GROUP BY r.organizer_id, m.member_name
"""


def top_organizers(db: Database, n: int = 10) -> DataFrame:
    """The ``n`` organizers with the highest live order value (ties by smaller id).

    ``orderBy().limit()`` plans as a per-partition top-n merged on one task, so
    only ``n`` rows per partition move; ranks are numbered on those ``n`` rows.
    """
    top = organizer_totals(db).select("organizer_id", "organizer_name", "total_amount").orderBy(
        F.col("total_amount").desc(), F.col("organizer_id").asc()
    ).limit(n)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("organizer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "organizer_id", "organizer_name", "total_amount")


TOP_ORGANIZERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, organizer_id ASC) AS INTEGER) AS rank,
       organizer_id, organizer_name, total_amount
FROM ({ORGANIZER_TOTALS_SQL}) ORDER BY total_amount DESC, organizer_id ASC LIMIT 10
"""


def groupbuy_settlement(db: Database, as_of: dt.datetime) -> DataFrame:
    """Ended, non-cancelled group-buys: reached or missed, paid amount and refund due."""
    at = moment(as_of)
    ended = db.groupbuys.filter((F.col("end_ts") <= at) & (F.col("status") != "cancelled"))
    keys = ended.select("groupbuy_id")
    orders = db.orders.join(keys, "groupbuy_id", "left_semi")
    totals = live_money_totals(orders, db.payments)
    return (
        ended.select("groupbuy_id", "organizer_id", "status", "target_qty")
        .join(totals.select("groupbuy_id", "ordered_qty", "paid_amount"), "groupbuy_id", "left")
        .select(
            "groupbuy_id",
            "organizer_id",
            "status",
            "target_qty",
            F.coalesce("ordered_qty", zero_long()).alias("ordered_qty"),
            F.coalesce("paid_amount", zero_money()).alias("paid_amount"),
        )
        .withColumn("outcome", F.when(F.col("ordered_qty") >= F.col("target_qty"), "reached").otherwise("missed"))
        .withColumn("refund_due", F.when(F.col("outcome") == "missed", F.col("paid_amount")).otherwise(zero_money()))
        .select("groupbuy_id", "organizer_id", "status", "target_qty", "ordered_qty", "outcome", "paid_amount", "refund_due")
    )


GROUPBUY_SETTLEMENT_SQL = f"""
WITH s AS ({GROUPBUY_SUMMARY_SQL})
SELECT g.groupbuy_id, g.organizer_id, g.status, g.target_qty, s.ordered_qty,
       CASE WHEN s.ordered_qty >= g.target_qty THEN 'reached' ELSE 'missed' END AS outcome,
       s.paid_amount,
       CASE WHEN s.ordered_qty >= g.target_qty THEN CAST(0 AS DECIMAL(22,2)) ELSE s.paid_amount END AS refund_due
FROM {CUR_GROUPBUYS} g JOIN s USING (groupbuy_id)
WHERE g.end_ts <= TIMESTAMP '2026-12-15 00:00:00' AND g.status <> 'cancelled'
"""


def payment_reconciliation(db: Database) -> DataFrame:
    """Orders whose current payment disagrees with the order, one row per (order, issue)."""
    o = db.orders.select("order_id", F.col("status").alias("order_status"), F.col("amount").alias("order_amount"), F.lit(True).alias("has_order"))
    p = db.payments.select("order_id", F.col("status").alias("payment_status"), F.col("amount").alias("payment_amount"), F.lit(True).alias("has_payment"))
    j = o.join(p, "order_id", "full_outer")
    paid = F.coalesce(F.col("payment_status") == "paid", F.lit(False))
    has_order = F.coalesce(F.col("has_order"), F.lit(False))
    has_payment = F.coalesce(F.col("has_payment"), F.lit(False))
    issues = F.array(
        F.when(has_order & (F.col("order_status") == "cancelled") & paid, F.lit("paid_but_cancelled")),
        F.when(has_order & (F.col("order_status") == "confirmed") & ~paid, F.lit("confirmed_unpaid")),
        F.when(has_order & paid & (F.col("payment_amount") != F.col("order_amount")), F.lit("amount_mismatch")),
        F.when(has_payment & ~has_order, F.lit("payment_without_order")),
    )
    return (
        j.withColumn("issue", F.explode(F.array_compact(issues)))
        .select("order_id", "issue", "order_status", "order_amount", "payment_status", "payment_amount")
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH j AS (
  SELECT coalesce(o.order_id, p.order_id) AS order_id, o.order_id IS NOT NULL AS has_o, p.order_id IS NOT NULL AS has_p,
         o.status AS order_status, o.amount AS order_amount, p.status AS payment_status, p.amount AS payment_amount
  FROM {CUR_ORDERS} o FULL OUTER JOIN {CUR_PAYMENTS} p ON p.order_id = o.order_id
)
SELECT order_id, 'paid_but_cancelled' AS issue, order_status, order_amount, payment_status, payment_amount
FROM j WHERE has_o AND order_status = 'cancelled' AND payment_status = 'paid'
UNION ALL
SELECT order_id, 'confirmed_unpaid', order_status, order_amount, payment_status, payment_amount
FROM j WHERE has_o AND order_status = 'confirmed' AND coalesce(payment_status, '') <> 'paid'
UNION ALL
SELECT order_id, 'amount_mismatch', order_status, order_amount, payment_status, payment_amount
FROM j WHERE has_o AND payment_status = 'paid' AND payment_amount <> order_amount
UNION ALL
SELECT order_id, 'payment_without_order', order_status, order_amount, payment_status, payment_amount
FROM j WHERE has_p AND NOT has_o
"""


def _offer_suppliers(db: Database) -> DataFrame:
    """groupbuy_id -> product's supplier_id, dropping group-buys whose product is missing."""
    return db.groupbuys.select("groupbuy_id", "product_id").join(
        db.products.select("product_id", "supplier_id", "category"), "product_id", "inner"
    )


def fulfillment_backlog(db: Database) -> DataFrame:
    """Per supplier: confirmed and paid orders not yet delivered, and the oldest of them."""
    paid = db.payments.filter(F.col("status") == "paid").select("order_id")
    delivered = db.fulfillments.filter(F.col("status") == "delivered").select("order_id")
    waiting = (
        db.orders.filter(F.col("status") == "confirmed")
        .join(paid, "order_id", "left_semi")
        .join(delivered, "order_id", "left_anti")
    )
    per_gb = waiting.groupBy("groupbuy_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("quantity").cast("long")).alias("q"),
        F.min("order_ts").alias("oldest"),
    )
    suppliers = db.suppliers.select("supplier_id", "supplier_name")
    return (
        per_gb.join(_offer_suppliers(db), "groupbuy_id", "inner")
        .join(suppliers, "supplier_id", "inner")
        .groupBy("supplier_id", "supplier_name")
        .agg(
            F.sum("n").alias("backlog_orders"),
            F.sum("q").alias("backlog_qty"),
            F.min("oldest").alias("oldest_order_ts"),
        )
    )


FULFILLMENT_BACKLOG_SQL = f"""
SELECT s.supplier_id, s.supplier_name, CAST(count(*) AS BIGINT) AS backlog_orders,
       CAST(sum(o.quantity) AS BIGINT) AS backlog_qty, min(o.order_ts) AS oldest_order_ts
FROM {CUR_ORDERS} o
JOIN {CUR_PAYMENTS} p ON p.order_id = o.order_id AND p.status = 'paid'
LEFT JOIN {CUR_FULFILLMENTS} f ON f.order_id = o.order_id
JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
JOIN {CUR_PRODUCTS} pr ON pr.product_id = g.product_id
JOIN {CUR_SUPPLIERS} s ON s.supplier_id = pr.supplier_id
WHERE o.status = 'confirmed' AND (f.order_id IS NULL OR f.status <> 'delivered')
GROUP BY s.supplier_id, s.supplier_name
"""


def supplier_sales(db: Database) -> DataFrame:
    """Monthly live order count, quantity and value per supplier of the offered product."""
    per_gb = (
        db.orders.filter(is_live())
        .groupBy("groupbuy_id", month_start("order_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("quantity").cast("long")).alias("q"),
            F.sum("amount").alias("a"),
        )
    )
    return (
        per_gb.join(_offer_suppliers(db).select("groupbuy_id", "supplier_id"), "groupbuy_id", "inner")
        .groupBy("supplier_id", "month")
        .agg(
            F.sum("n").alias("order_count"),
            F.sum("q").alias("ordered_qty"),
            F.sum("a").cast(MONEY_SUM).alias("total_amount"),
        )
    )


SUPPLIER_SALES_SQL = f"""
SELECT pr.supplier_id, CAST(date_trunc('month', o.order_ts) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(o.quantity) AS BIGINT) AS ordered_qty,
       CAST(sum(o.amount) AS DECIMAL(22,2)) AS total_amount
FROM {CUR_ORDERS} o
JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
JOIN {CUR_PRODUCTS} pr ON pr.product_id = g.product_id
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
"""


def category_sales(db: Database) -> DataFrame:
    """Monthly live order count, quantity, value and distinct buyers per product category."""
    per_buyer = (
        db.orders.filter(is_live())
        .groupBy("groupbuy_id", month_start("order_ts").alias("month"), "member_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("quantity").cast("long")).alias("q"),
            F.sum("amount").alias("a"),
        )
    )
    return (
        per_buyer.join(_offer_suppliers(db).select("groupbuy_id", "category"), "groupbuy_id", "inner")
        .groupBy("category", "month")
        .agg(
            F.sum("n").alias("order_count"),
            F.sum("q").alias("ordered_qty"),
            F.sum("a").cast(MONEY_SUM).alias("total_amount"),
            F.countDistinct("member_id").alias("buyer_count"),
        )
    )


CATEGORY_SALES_SQL = f"""
SELECT pr.category, CAST(date_trunc('month', o.order_ts) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(o.quantity) AS BIGINT) AS ordered_qty,
       CAST(sum(o.amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(count(DISTINCT o.member_id) AS BIGINT) AS buyer_count
FROM {CUR_ORDERS} o
JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
JOIN {CUR_PRODUCTS} pr ON pr.product_id = g.product_id
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
"""


def product_demand(db: Database) -> DataFrame:
    """Per product id offered by a current group-buy: offers, live orders, quantity and buyers."""
    per_buyer = (
        db.orders.filter(is_live())
        .groupBy("groupbuy_id", "member_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity").cast("long")).alias("q"))
    )
    offers = db.groupbuys.select("groupbuy_id", "product_id")
    demand = (
        per_buyer.join(offers, "groupbuy_id", "inner")
        .groupBy("product_id")
        .agg(F.sum("n").alias("order_count"), F.sum("q").alias("ordered_qty"), F.countDistinct("member_id").alias("buyer_count"))
    )
    counts = offers.groupBy("product_id").agg(F.count(F.lit(1)).alias("groupbuy_count"))
    names = db.products.select("product_id", "product_name")
    return (
        counts.join(names, "product_id", "left")
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "groupbuy_count",
            F.coalesce("order_count", zero_long()).alias("order_count"),
            F.coalesce("ordered_qty", zero_long()).alias("ordered_qty"),
            F.coalesce("buyer_count", zero_long()).alias("buyer_count"),
        )
    )


PRODUCT_DEMAND_SQL = f"""
WITH g AS {CUR_GROUPBUYS},
c AS (SELECT product_id, count(*) AS groupbuy_count FROM g GROUP BY product_id),
d AS (
  SELECT g.product_id, count(*) AS order_count, sum(o.quantity) AS ordered_qty, count(DISTINCT o.member_id) AS buyer_count
  FROM {CUR_ORDERS} o JOIN g ON g.groupbuy_id = o.groupbuy_id
  WHERE o.status <> 'cancelled' GROUP BY g.product_id
)
SELECT c.product_id, p.product_name, CAST(c.groupbuy_count AS BIGINT) AS groupbuy_count,
       CAST(coalesce(d.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(d.ordered_qty, 0) AS BIGINT) AS ordered_qty,
       CAST(coalesce(d.buyer_count, 0) AS BIGINT) AS buyer_count
FROM c LEFT JOIN {CUR_PRODUCTS} p ON p.product_id = c.product_id
LEFT JOIN d ON d.product_id = c.product_id
"""


def member_activity(db: Database) -> DataFrame:
    """Per current member: live orders, spend, group-buys joined and organized, first and last order."""
    per_gb = (
        db.orders.filter(is_live())
        .groupBy("member_id", "groupbuy_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("a"),
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
        )
    )
    buying = per_gb.groupBy("member_id").agg(
        F.sum("n").alias("order_count"),
        F.sum("a").cast(MONEY_SUM).alias("total_amount"),
        F.count(F.lit(1)).alias("groupbuys_joined"),
        F.min("first_ts").alias("first_order_ts"),
        F.max("last_ts").alias("last_order_ts"),
    )
    organizing = db.groupbuys.groupBy(F.col("organizer_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("groupbuys_organized")
    )
    return (
        db.members.select("member_id")
        .join(buying, "member_id", "left")
        .join(organizing, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("order_count", zero_long()).alias("order_count"),
            F.coalesce("total_amount", zero_money()).alias("total_amount"),
            F.coalesce("groupbuys_joined", zero_long()).alias("groupbuys_joined"),
            F.coalesce("groupbuys_organized", zero_long()).alias("groupbuys_organized"),
            "first_order_ts",
            "last_order_ts",
        )
    )


MEMBER_ACTIVITY_SQL = f"""
WITH b AS (
  SELECT member_id, count(*) AS n, sum(amount) AS a, count(DISTINCT groupbuy_id) AS j,
         min(order_ts) AS f, max(order_ts) AS l
  FROM {CUR_ORDERS} WHERE status <> 'cancelled' GROUP BY member_id
), g AS (
  SELECT organizer_id AS member_id, count(*) AS k FROM {CUR_GROUPBUYS} GROUP BY organizer_id
)
SELECT m.member_id, CAST(coalesce(b.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(b.a, 0) AS DECIMAL(22,2)) AS total_amount,
       CAST(coalesce(b.j, 0) AS BIGINT) AS groupbuys_joined,
       CAST(coalesce(g.k, 0) AS BIGINT) AS groupbuys_organized,
       b.f AS first_order_ts, b.l AS last_order_ts
FROM {CUR_MEMBERS} m LEFT JOIN b ON b.member_id = m.member_id LEFT JOIN g ON g.member_id = m.member_id
"""


def orders_outside_window(db: Database) -> DataFrame:
    """Current orders placed before their group-buy opened or at / after it closed."""
    windows = db.groupbuys.select("groupbuy_id", "start_ts", "end_ts")
    j = db.orders.select("order_id", "groupbuy_id", "order_ts", F.col("status").alias("order_status")).join(
        windows, "groupbuy_id", "inner"
    )
    side = F.when(F.col("order_ts") < F.col("start_ts"), "before").when(F.col("order_ts") >= F.col("end_ts"), "after")
    return (
        j.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select("order_id", "groupbuy_id", "order_ts", "start_ts", "end_ts", "side", "order_status")
    )


ORDERS_OUTSIDE_WINDOW_SQL = f"""
SELECT o.order_id, o.groupbuy_id, o.order_ts, g.start_ts, g.end_ts,
       CASE WHEN o.order_ts < g.start_ts THEN 'before' ELSE 'after' END AS side, o.status AS order_status
FROM {CUR_ORDERS} o JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
WHERE o.order_ts < g.start_ts OR o.order_ts >= g.end_ts
"""


def daily_order_volume(db: Database) -> DataFrame:
    """Platform-wide orders per calendar day of order_ts, with live quantity and value."""
    live = is_live()
    return db.orders.groupBy(day_of("order_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(live, 1)).alias("live_orders"),
        F.coalesce(F.sum(F.when(live, F.col("quantity").cast("long"))), zero_long()).alias("ordered_qty"),
        money_sum(F.when(live, F.col("amount"))).alias("total_amount"),
    )


DAILY_ORDER_VOLUME_SQL = f"""
SELECT CAST(order_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE status <> 'cancelled') AS BIGINT) AS live_orders,
       CAST(coalesce(sum(quantity) FILTER (WHERE status <> 'cancelled'), 0) AS BIGINT) AS ordered_qty,
       CAST(coalesce(sum(amount) FILTER (WHERE status <> 'cancelled'), 0) AS DECIMAL(22,2)) AS total_amount
FROM {CUR_ORDERS} GROUP BY 1
"""


def order_funnel(db: Database) -> DataFrame:
    """Per current group-buy: its current orders by status, paid and delivered."""
    pay = db.payments.select("order_id", F.col("status").alias("payment_status"))
    ful = db.fulfillments.select("order_id", F.col("status").alias("fulfillment_status"))
    counts = (
        db.orders.select("order_id", "groupbuy_id", "status")
        .join(pay, "order_id", "left")
        .join(ful, "order_id", "left")
        .groupBy("groupbuy_id")
        .agg(
            F.count(F.when(F.col("status") == "pending", 1)).alias("pending_orders"),
            F.count(F.when(F.col("status") == "confirmed", 1)).alias("confirmed_orders"),
            F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled_orders"),
            F.count(F.when(F.col("payment_status") == "paid", 1)).alias("paid_orders"),
            F.count(F.when(F.col("fulfillment_status") == "delivered", 1)).alias("delivered_orders"),
        )
    )
    cols = ["pending_orders", "confirmed_orders", "cancelled_orders", "paid_orders", "delivered_orders"]
    return db.groupbuys.select("groupbuy_id").join(counts, "groupbuy_id", "left").select(
        "groupbuy_id", *[F.coalesce(c, zero_long()).alias(c) for c in cols]
    )


ORDER_FUNNEL_SQL = f"""
WITH c AS (
  SELECT o.groupbuy_id,
         count(*) FILTER (WHERE o.status = 'pending') AS pe,
         count(*) FILTER (WHERE o.status = 'confirmed') AS co,
         count(*) FILTER (WHERE o.status = 'cancelled') AS ca,
         count(*) FILTER (WHERE p.status = 'paid') AS pa,
         count(*) FILTER (WHERE f.status = 'delivered') AS de
  FROM {CUR_ORDERS} o LEFT JOIN {CUR_PAYMENTS} p ON p.order_id = o.order_id
  LEFT JOIN {CUR_FULFILLMENTS} f ON f.order_id = o.order_id
  GROUP BY o.groupbuy_id
)
SELECT g.groupbuy_id, CAST(coalesce(pe, 0) AS BIGINT) AS pending_orders, CAST(coalesce(co, 0) AS BIGINT) AS confirmed_orders,
       CAST(coalesce(ca, 0) AS BIGINT) AS cancelled_orders, CAST(coalesce(pa, 0) AS BIGINT) AS paid_orders,
       CAST(coalesce(de, 0) AS BIGINT) AS delivered_orders
FROM {CUR_GROUPBUYS} g LEFT JOIN c ON c.groupbuy_id = g.groupbuy_id
"""


def organizer_reliability(db: Database, as_of: dt.datetime) -> DataFrame:
    """Per organizer, the track record of their ended group-buys at ``as_of``.

    Built on groupbuy_settlement (ended, not cancelled): ended_groupbuys,
    reached_groupbuys, reach_rate (their ratio), paid_total and refund_due_total.
    """
    settled = groupbuy_settlement(db, as_of)
    return settled.groupBy("organizer_id").agg(
        F.count(F.lit(1)).alias("ended_groupbuys"),
        F.count(F.when(F.col("outcome") == "reached", 1)).alias("reached_groupbuys"),
        (F.count(F.when(F.col("outcome") == "reached", 1)) / F.count(F.lit(1))).alias("reach_rate"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("paid_total"),
        F.sum("refund_due").cast(MONEY_SUM).alias("refund_due_total"),
    )


ORGANIZER_RELIABILITY_SQL = f"""
SELECT organizer_id, CAST(count(*) AS BIGINT) AS ended_groupbuys,
       CAST(count(*) FILTER (WHERE outcome = 'reached') AS BIGINT) AS reached_groupbuys,
       count(*) FILTER (WHERE outcome = 'reached') / count(*) AS reach_rate,
       CAST(sum(paid_amount) AS DECIMAL(22,2)) AS paid_total,
       CAST(sum(refund_due) AS DECIMAL(22,2)) AS refund_due_total
FROM ({GROUPBUY_SETTLEMENT_SQL}) GROUP BY organizer_id
"""


def organizer_delivery_time(db: Database, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per organizer: paid orders of ended group-buys, and the share delivered within ``days`` of the end.

    Ended are group-buys past their end and not cancelled. Orders, payments and
    deliveries meet on the order's key; only paid orders go on to the group-buys.
    """
    ended = db.groupbuys.where((F.col("end_ts") <= moment(as_of)) & is_live()).select("groupbuy_id", "organizer_id", "end_ts")
    paid = db.payments.where("status = 'paid'").select("order_id")
    delivered = db.fulfillments.where("status = 'delivered'").select("order_id", "fulfilled_ts")
    orders = db.orders.where(is_live()).select("order_id", "groupbuy_id").join(paid, "order_id", "left_semi").join(delivered, "order_id", "left")
    on_time = F.col("fulfilled_ts") <= F.col("end_ts") + F.make_dt_interval(F.lit(days))
    counted = orders.join(ended, "groupbuy_id").groupBy("organizer_id").agg(
        F.count(F.lit(1)).alias("paid_orders"), F.count(F.when(on_time, 1)).alias("on_time_orders")
    )
    return counted.withColumn("on_time_share", F.col("on_time_orders") / F.col("paid_orders"))


ORGANIZER_DELIVERY_TIME_SQL = f"""
SELECT g.organizer_id, count(*) AS paid_orders, count(*) FILTER (WHERE f.status = 'delivered' AND f.fulfilled_ts <= g.end_ts + INTERVAL 168 HOUR) AS on_time_orders,
       count(*) FILTER (WHERE f.status = 'delivered' AND f.fulfilled_ts <= g.end_ts + INTERVAL 168 HOUR) / count(*) AS on_time_share
FROM {CUR_ORDERS} o JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
JOIN {CUR_PAYMENTS} p ON p.order_id = o.order_id LEFT JOIN {CUR_FULFILLMENTS} f ON f.order_id = o.order_id
WHERE o.status <> 'cancelled' AND p.status = 'paid' AND g.status <> 'cancelled' AND g.end_ts <= TIMESTAMP '2026-12-15 00:00:00'
GROUP BY g.organizer_id
"""
