"""Admin-facing reads: full lists of every entity and the order detail report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.plans.database import Database
from cobuy.plans.oracle import (
    CUR_FULFILLMENTS,
    CUR_GROUPBUYS,
    CUR_MEMBERS,
    CUR_ORDERS,
    CUR_PAYMENTS,
    CUR_PRODUCTS,
    CUR_SUPPLIERS,
)


def member_list(db: Database) -> DataFrame:
    """Every current member of any status, exactly as stored."""
    return db.members


MEMBER_LIST_SQL = f"SELECT * FROM {CUR_MEMBERS}"


def supplier_list(db: Database) -> DataFrame:
    """Every current supplier of any status, exactly as stored."""
    return db.suppliers


SUPPLIER_LIST_SQL = f"SELECT * FROM {CUR_SUPPLIERS}"


def product_list(db: Database) -> DataFrame:
    """Every current product with its supplier's name and status (null if the supplier is missing)."""
    suppliers = db.suppliers.select(
        "supplier_id", "supplier_name", F.col("status").alias("supplier_status")
    )
    cols = db.products.columns
    return db.products.join(suppliers, "supplier_id", "left").select(*cols, "supplier_name", "supplier_status")


PRODUCT_LIST_SQL = f"""
SELECT p.*, s.supplier_name, s.status AS supplier_status
FROM {CUR_PRODUCTS} p LEFT JOIN {CUR_SUPPLIERS} s ON s.supplier_id = p.supplier_id
"""


def groupbuy_list(db: Database) -> DataFrame:
    """Every current group-buy with product, supplier and organizer names."""
    offers = db.products.select("product_id", "product_name", F.col("supplier_id").alias("offer_supplier_id")).join(
        db.suppliers.select(F.col("supplier_id").alias("offer_supplier_id"), "supplier_name"),
        "offer_supplier_id",
        "left",
    )
    organizers = db.members.select(F.col("member_id").alias("organizer_id"), F.col("member_name").alias("organizer_name"))
    cols = db.groupbuys.columns
    return (
        db.groupbuys.join(offers, "product_id", "left")
        .join(organizers, "organizer_id", "left")
        .select(*cols, "product_name", "supplier_name", "organizer_name")
    )


GROUPBUY_LIST_SQL = f"""
SELECT g.*, p.product_name, s.supplier_name, m.member_name AS organizer_name
FROM {CUR_GROUPBUYS} g
LEFT JOIN {CUR_PRODUCTS} p ON p.product_id = g.product_id
LEFT JOIN {CUR_SUPPLIERS} s ON s.supplier_id = p.supplier_id
LEFT JOIN {CUR_MEMBERS} m ON m.member_id = g.organizer_id
"""


def order_detail(db: Database) -> DataFrame:
    """Every current order with buyer, product, current payment and current delivery state.

    Payments and deliveries are joined first on order_id, the key the
    order table is already partitioned on after its current-row step.
    """
    pay = db.payments.select("order_id", F.col("status").alias("payment_status"), F.col("amount").alias("payment_amount"))
    ful = db.fulfillments.select("order_id", F.col("status").alias("fulfillment_status"), "fulfilled_ts")
    buyers = db.members.select("member_id", "member_name")
    offers = db.groupbuys.select("groupbuy_id", "product_id").join(
        db.products.select("product_id", "product_name"), "product_id", "left"
    ).select("groupbuy_id", "product_name")
    cols = db.orders.columns
    return (
        db.orders.join(pay, "order_id", "left")
        .join(ful, "order_id", "left")
        .join(buyers, "member_id", "left")
        .join(offers, "groupbuy_id", "left")
        .select(*cols, "member_name", "product_name", "payment_status", "payment_amount", "fulfillment_status", "fulfilled_ts")
    )


ORDER_DETAIL_SQL = f"""
SELECT o.*, m.member_name, pr.product_name, p.status AS payment_status, p.amount AS payment_amount,
       f.status AS fulfillment_status, f.fulfilled_ts
FROM {CUR_ORDERS} o
LEFT JOIN {CUR_PAYMENTS} p ON p.order_id = o.order_id
LEFT JOIN {CUR_FULFILLMENTS} f ON f.order_id = o.order_id
LEFT JOIN {CUR_MEMBERS} m ON m.member_id = o.member_id
LEFT JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
LEFT JOIN {CUR_PRODUCTS} pr ON pr.product_id = g.product_id
"""


def active_members(db: Database) -> DataFrame:
    return db.members.filter(F.col("status") == "active")


ACTIVE_MEMBERS_SQL = f"SELECT * FROM {CUR_MEMBERS} WHERE status = 'active'"


def active_suppliers(db: Database) -> DataFrame:
    return db.suppliers.filter(F.col("status") == "active")


ACTIVE_SUPPLIERS_SQL = f"SELECT * FROM {CUR_SUPPLIERS} WHERE status = 'active'"


def active_product_rows(db: Database) -> DataFrame:
    """Current active products whatever their supplier's state."""
    return db.products.filter(F.col("status") == "active")


ACTIVE_PRODUCT_ROWS_SQL = f"SELECT * FROM {CUR_PRODUCTS} WHERE status = 'active'"


def inactive_members(db: Database) -> DataFrame:
    return db.members.filter(F.col("status") == "inactive")


INACTIVE_MEMBERS_SQL = f"SELECT * FROM {CUR_MEMBERS} WHERE status = 'inactive'"


def inactive_suppliers(db: Database) -> DataFrame:
    return db.suppliers.filter(F.col("status") == "inactive")


INACTIVE_SUPPLIERS_SQL = f"SELECT * FROM {CUR_SUPPLIERS} WHERE status = 'inactive'"


def inactive_products(db: Database) -> DataFrame:
    return db.products.filter(F.col("status") == "inactive")


INACTIVE_PRODUCTS_SQL = f"SELECT * FROM {CUR_PRODUCTS} WHERE status = 'inactive'"
