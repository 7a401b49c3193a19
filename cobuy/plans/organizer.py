"""Organizer-facing reads: per group-buy money summaries and order lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import is_live, money_sum
from cobuy.plans.database import Database
from cobuy.plans.oracle import CUR_GROUPBUYS, CUR_MEMBERS, CUR_ORDERS, CUR_PAYMENTS, CUR_PRODUCTS
from cobuy.sources.schemas import MONEY_SUM

SUMMARY_COLUMNS = [
    "groupbuy_id",
    "organizer_id",
    "product_name",
    "status",
    "order_count",
    "ordered_qty",
    "total_amount",
    "paid_amount",
    "outstanding_amount",
]


def live_money_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per group-buy: live order count, quantity, amount and paid amount.

    Orders and payments are both partitioned on order_id by their current-row
    step, so the left join needs no extra shuffle; the aggregate is partial
    before the exchange on groupbuy_id.
    """
    pay = payments.select("order_id", F.col("status").alias("payment_status"), F.col("amount").alias("payment_amount"))
    live = orders.filter(is_live()).select("order_id", "groupbuy_id", "quantity", "amount")
    return (
        live.join(pay, "order_id", "left")
        .groupBy("groupbuy_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.col("quantity").cast("long")).alias("ordered_qty"),
            money_sum("amount").alias("total_amount"),
            money_sum(F.when(F.col("payment_status") == "paid", F.col("payment_amount"))).alias("paid_amount"),
        )
    )


def summary_of(groupbuys: DataFrame, products: DataFrame, totals: DataFrame) -> DataFrame:
    names = products.select("product_id", "product_name")
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        groupbuys.select("groupbuy_id", "organizer_id", "product_id", "status")
        .join(names, "product_id", "left")
        .join(totals, "groupbuy_id", "left")
        .select(
            "groupbuy_id",
            "organizer_id",
            "product_name",
            "status",
            F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
            F.coalesce("ordered_qty", F.lit(0).cast("long")).alias("ordered_qty"),
            F.coalesce("total_amount", zero).alias("total_amount"),
            F.coalesce("paid_amount", zero).alias("paid_amount"),
        )
        .withColumn("outstanding_amount", (F.col("total_amount") - F.col("paid_amount")).cast(MONEY_SUM))
        .select(*SUMMARY_COLUMNS)
    )


def groupbuy_summary(db: Database) -> DataFrame:
    """Order count, quantity and money totals of every current group-buy."""
    return summary_of(db.groupbuys, db.products, live_money_totals(db.orders, db.payments))


GROUPBUY_SUMMARY_SQL = f"""
WITH o AS (
  SELECT o.groupbuy_id, o.quantity, o.amount, p.status AS pstatus, p.amount AS pamount
  FROM {CUR_ORDERS} o LEFT JOIN {CUR_PAYMENTS} p USING (order_id)
  WHERE o.status <> 'cancelled'
), t AS (
  SELECT groupbuy_id, count(*) AS order_count, sum(quantity) AS ordered_qty,
         sum(amount) AS total_amount,
         coalesce(sum(CASE WHEN pstatus = 'paid' THEN pamount END), 0) AS paid_amount
  FROM o GROUP BY groupbuy_id
)
SELECT g.groupbuy_id, g.organizer_id, pr.product_name, g.status,
       CAST(coalesce(t.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(t.ordered_qty, 0) AS BIGINT) AS ordered_qty,
       CAST(coalesce(t.total_amount, 0) AS DECIMAL(22,2)) AS total_amount,
       CAST(coalesce(t.paid_amount, 0) AS DECIMAL(22,2)) AS paid_amount,
       CAST(coalesce(t.total_amount, 0) - coalesce(t.paid_amount, 0) AS DECIMAL(22,2)) AS outstanding_amount
FROM {CUR_GROUPBUYS} g
LEFT JOIN {CUR_PRODUCTS} pr ON pr.product_id = g.product_id
LEFT JOIN t ON t.groupbuy_id = g.groupbuy_id
"""


def my_groupbuy_summary(db: Database, organizer_id: int) -> DataFrame:
    """groupbuy_summary restricted to one organizer.

    The organizer filter is applied to the group-buys first and the orders are
    semi-joined to them, so only that organizer's orders are aggregated.
    """
    mine = db.groupbuys.filter(F.col("organizer_id") == F.lit(organizer_id).cast("long"))
    orders = db.orders.join(mine.select("groupbuy_id"), "groupbuy_id", "left_semi")
    return summary_of(mine, db.products, live_money_totals(orders, db.payments))


MY_GROUPBUY_SUMMARY_SQL = f"SELECT * FROM ({GROUPBUY_SUMMARY_SQL}) WHERE organizer_id = 1"

ORDER_COLUMNS = [
    "order_id",
    "groupbuy_id",
    "organizer_id",
    "product_name",
    "member_id",
    "member_name",
    "quantity",
    "amount",
    "order_status",
]


def orders_with_organizer(orders: DataFrame, groupbuys: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    # Group-buys and products are joined first: both hold one row per key, so
    # the wide order table is shuffled once on groupbuy_id and once on member_id.
    offers = groupbuys.select("groupbuy_id", "organizer_id", "product_id").join(
        products.select("product_id", "product_name"), "product_id", "inner"
    )
    buyers = members.select("member_id", "member_name")
    return (
        orders.select("order_id", "groupbuy_id", "member_id", "quantity", "amount", F.col("status").alias("order_status"))
        .join(offers, "groupbuy_id", "inner")
        .join(buyers, "member_id", "inner")
        .select(*ORDER_COLUMNS)
    )


def groupbuy_orders(db: Database) -> DataFrame:
    """Every current order whose group-buy, product and buyer exist, with the organizer."""
    return orders_with_organizer(db.orders, db.groupbuys, db.products, db.members)


GROUPBUY_ORDERS_SQL = f"""
SELECT o.order_id, o.groupbuy_id, g.organizer_id, p.product_name, o.member_id, m.member_name,
       o.quantity, o.amount, o.status AS order_status
FROM {CUR_ORDERS} o
JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
JOIN {CUR_PRODUCTS} p ON p.product_id = g.product_id
JOIN {CUR_MEMBERS} m ON m.member_id = o.member_id
"""


def my_groupbuy_orders(db: Database, organizer_id: int) -> DataFrame:
    """groupbuy_orders restricted to one organizer's group-buys."""
    mine = db.groupbuys.filter(F.col("organizer_id") == F.lit(organizer_id).cast("long"))
    return orders_with_organizer(db.orders, mine, db.products, db.members)


MY_GROUPBUY_ORDERS_SQL = f"SELECT * FROM ({GROUPBUY_ORDERS_SQL}) WHERE organizer_id = 1"


def groupbuy_delete_candidates(db: Database) -> DataFrame:
    """Group-buys an organizer may remove: the active ones (delete_groupbuys checks orders)."""
    return db.groupbuys.filter(F.col("status") == "active")


GROUPBUY_DELETE_CANDIDATES_SQL = f"SELECT * FROM {CUR_GROUPBUYS} WHERE status = 'active'"
