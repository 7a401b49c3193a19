"""A small hand-made platform (made up for the tests) and a helper to build Databases from rows."""

import datetime as dt
from decimal import Decimal

from cobuy.plans.database import Database
from cobuy.sources.schemas import ALL_TABLES

T = dt.datetime
D = Decimal


def frames(spark, **rows):
    out = {}
    for name, spec in ALL_TABLES.items():
        out[name] = spark.createDataFrame(rows.get(name, []), spec.schema)
    return out


def database(spark, **rows) -> Database:
    return Database.from_frames(frames(spark, **rows))


JAN = T(2025, 1, 1)

MEMBERS = [
    (1, "Ann", "ann@example.test", "active", JAN, JAN),
    (2, "小美 ", None, "active", JAN, JAN),
    (2, "小美 ", None, "inactive", JAN, T(2025, 6, 1)),
    (3, "Cy", None, "inactive", JAN, JAN),
    (4, "Di", None, "inactive", JAN, JAN),
    (4, "Di", None, "inactive", JAN, JAN),
]
SUPPLIERS = [(1, "S1", None, "active", JAN), (2, "S2", None, "inactive", JAN), (3, "S3", None, "inactive", JAN)]
PRODUCTS = [
    (1, 1, "tea", "drink", D("10.00"), None, "active", JAN),
    (2, 2, "rice", "food", D("20.00"), None, "active", JAN),
    (3, 1, "oil", None, D("5.50"), None, "inactive", JAN),
    (4, 1, "salt", None, D("1.00"), None, "inactive", JAN),
]
GROUPBUYS = [
    (1, 1, 1, "tea run", 10, JAN, T(2025, 12, 31), "active", JAN),
    (2, 1, 2, None, 5, JAN, T(2025, 2, 1), "active", JAN),
    (2, 1, 2, None, 5, JAN, T(2025, 2, 1), "completed", T(2025, 2, 2)),
    (3, 3, 1, "oil", 4, JAN, T(2025, 12, 31), "active", JAN),
]
ORDERS = [
    (1, 1, 2, 3, D("30.00"), "pending", T(2025, 1, 2), T(2025, 1, 2), T(2025, 1, 2), None),
    (2, 1, 1, 2, D("20.00"), "pending", T(2025, 1, 3), T(2025, 1, 3), T(2025, 1, 3), None),
    (2, 1, 1, 2, D("20.00"), "confirmed", T(2025, 1, 3), T(2025, 1, 4), T(2025, 1, 4), "ok"),
    (3, 2, 1, 1, D("10.00"), "pending", T(2025, 1, 5), T(2025, 1, 5), T(2025, 1, 5), None),
]
PAYMENTS = [(2, D("20.00"), "paid", "card", T(2025, 1, 4), T(2025, 1, 4), T(2025, 1, 4))]
FULFILLMENTS = [(3, "preparing", None, None, None, T(2025, 1, 6), T(2025, 1, 6))]

BASE = dict(
    members=MEMBERS,
    suppliers=SUPPLIERS,
    products=PRODUCTS,
    groupbuys=GROUPBUYS,
    member_orders=ORDERS,
    payments=PAYMENTS,
    fulfillments=FULFILLMENTS,
)


def req(request_id, op, entity, entity_id, parent_id=None, actor_id=None, name=None, unit_price=None,
        quantity=None, amount=None, target_qty=None, start_ts=None, end_ts=None, status=None,
        requested_ts=T(2025, 3, 1)):
    return (request_id, op, entity, entity_id, parent_id, actor_id, name, unit_price, quantity, amount,
            target_qty, start_ts, end_ts, status, requested_ts)
