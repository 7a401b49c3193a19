"""Building blocks for the DuckDB statements that state what the reports return.

The statements run over the raw exports registered as views under their
table names; ``current(table)`` is the current-row subquery of a change log.
"""

from __future__ import annotations

from cobuy.sources.schemas import ENTITY_TABLES


def current(table: str) -> str:
    key = ENTITY_TABLES[table].key
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY updated_ts DESC) = 1)"
    )


CUR_MEMBERS = current("members")
CUR_SUPPLIERS = current("suppliers")
CUR_PRODUCTS = current("products")
CUR_GROUPBUYS = current("groupbuys")
CUR_ORDERS = current("member_orders")
CUR_PAYMENTS = current("payments")
CUR_FULFILLMENTS = current("fulfillments")
