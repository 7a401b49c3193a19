"""Declared schemas of the raw exports and the key / reference layout of each table.

Files are always read with these schemas: nothing is inferred, so a file
whose columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEMBERS = _schema(
    ("member_id", LongType()),
    ("member_name", StringType()),
    ("email", StringType()),
    ("status", StringType()),
    ("joined_ts", TimestampNTZType()),
    ("updated_ts", TimestampNTZType()),
)

SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("contact_email", StringType()),
    ("status", StringType()),
    ("updated_ts", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("supplier_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", MONEY),
    ("description", StringType()),
    ("status", StringType()),
    ("updated_ts", TimestampNTZType()),
)

GROUPBUYS = _schema(
    ("groupbuy_id", LongType()),
    ("product_id", LongType()),
    ("organizer_id", LongType()),
    ("title", StringType()),
    ("target_qty", IntegerType()),
    ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()),
    ("status", StringType()),
    ("updated_ts", TimestampNTZType()),
)

MEMBER_ORDERS = _schema(
    ("order_id", LongType()),
    ("groupbuy_id", LongType()),
    ("member_id", LongType()),
    ("quantity", IntegerType()),
    ("amount", MONEY),
    ("status", StringType()),
    ("order_ts", TimestampNTZType()),
    ("updated_ts", TimestampNTZType()),
    ("ingest_ts", TimestampNTZType()),
    ("note", StringType()),
)

PAYMENTS = _schema(
    ("order_id", LongType()),
    ("amount", MONEY),
    ("status", StringType()),
    ("method", StringType()),
    ("paid_ts", TimestampNTZType()),
    ("updated_ts", TimestampNTZType()),
    ("ingest_ts", TimestampNTZType()),
)

FULFILLMENTS = _schema(
    ("order_id", LongType()),
    ("status", StringType()),
    ("carrier", StringType()),
    ("tracking_no", StringType()),
    ("fulfilled_ts", TimestampNTZType()),
    ("updated_ts", TimestampNTZType()),
    ("ingest_ts", TimestampNTZType()),
)

REQUESTS = _schema(
    ("request_id", LongType()),
    ("op", StringType()),
    ("entity", StringType()),
    ("entity_id", LongType()),
    ("parent_id", LongType()),
    ("actor_id", LongType()),
    ("name", StringType()),
    ("unit_price", MONEY),
    ("quantity", IntegerType()),
    ("amount", MONEY),
    ("target_qty", IntegerType()),
    ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()),
    ("status", StringType()),
    ("requested_ts", TimestampNTZType()),
)

STATUS_CHANGES = _schema(
    ("change_id", LongType()),
    ("entity", StringType()),
    ("entity_id", LongType()),
    ("new_status", StringType()),
    ("actor_id", LongType()),
    ("requested_ts", TimestampNTZType()),
)


@dataclass(frozen=True)
class TableSpec:
    """Layout of one entity table: its export file, key and foreign references."""

    name: str
    schema: StructType
    key: str
    references: tuple[tuple[str, str], ...] = ()  # (column, parent table name)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# The seven entity tables in load order (parents before children).
ENTITY_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec("members", MEMBERS, "member_id"),
        TableSpec("suppliers", SUPPLIERS, "supplier_id"),
        TableSpec("products", PRODUCTS, "product_id", (("supplier_id", "suppliers"),)),
        TableSpec(
            "groupbuys",
            GROUPBUYS,
            "groupbuy_id",
            (("product_id", "products"), ("organizer_id", "members")),
        ),
        TableSpec(
            "member_orders",
            MEMBER_ORDERS,
            "order_id",
            (("groupbuy_id", "groupbuys"), ("member_id", "members")),
        ),
        TableSpec("payments", PAYMENTS, "order_id", (("order_id", "member_orders"),)),
        TableSpec("fulfillments", FULFILLMENTS, "order_id", (("order_id", "member_orders"),)),
    )
}

REQUESTS_SPEC = TableSpec("requests", REQUESTS, "request_id")

STATUS_CHANGES_SPEC = TableSpec("status_changes", STATUS_CHANGES, "change_id")

ALL_TABLES: dict[str, TableSpec] = {**ENTITY_TABLES, "requests": REQUESTS_SPEC, "status_changes": STATUS_CHANGES_SPEC}
