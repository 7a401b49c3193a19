"""Batch creates and deletes submitted through the request log.

Each ``create_*`` and ``delete_*`` function judges one entity's submissions
against a Database and returns ``(next_table, outcomes)`` as lazy
DataFrames: the next table is the current rows with accepted rows added (or
deleted keys removed). Parent checks look at each parent as it stood when the
request was submitted: its latest version with ``updated_ts <= requested_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators import validate as V
from cobuy.operators.versions import state_at_request
from cobuy.plans.database import Database
from cobuy.sources.schemas import ENTITY_TABLES

# Request entity word -> entity table.
ENTITY_TABLE = {
    "member": "members",
    "supplier": "suppliers",
    "product": "products",
    "groupbuy": "groupbuys",
    "member_order": "member_orders",
}


def _typed(df: DataFrame, table: str) -> DataFrame:
    schema = ENTITY_TABLES[table].schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _keys(db: Database, table: str) -> DataFrame:
    return db.current(table).select(ENTITY_TABLES[table].key)


def _active_at(eligible_parts: list, candidates: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in eligible_parts:
        ok = ok & F.coalesce(c, F.lit(False))
    return candidates.select("request_id", ok.alias("eligible"))


MEMBER_RULES = V.CreateRules("member", "member_id", ("entity_id", "status"), "active", lambda: V.blank("name"))
SUPPLIER_RULES = V.CreateRules("supplier", "supplier_id", ("entity_id", "status"), "active", lambda: V.blank("name"))
PRODUCT_RULES = V.CreateRules(
    "product",
    "product_id",
    ("entity_id", "parent_id", "unit_price", "status"),
    "active",
    lambda: V.blank("name") | (F.col("unit_price") < 0),
)
GROUPBUY_RULES = V.CreateRules(
    "groupbuy",
    "groupbuy_id",
    ("entity_id", "parent_id", "actor_id", "target_qty", "start_ts", "end_ts", "status"),
    "active",
    lambda: (F.col("target_qty") <= 0) | (F.col("end_ts") <= F.col("start_ts")),
)
ORDER_RULES = V.CreateRules(
    "member_order",
    "order_id",
    ("entity_id", "parent_id", "actor_id", "quantity", "amount", "status"),
    "pending",
    lambda: (F.col("quantity") <= 0) | (F.col("amount") < 0),
)


def create_members(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Member sign-ups; accepted ones become active members."""
    cand = V.submissions(db.requests, "create", "member")
    if outcomes is None:
        outcomes = V.judge_creates(cand, _keys(db, "members"), MEMBER_RULES)
    rows = V.accepted_submissions(cand, outcomes).select(
        F.col("entity_id").alias("member_id"),
        F.col("name").alias("member_name"),
        F.lit(None).alias("email"),
        F.lit("active").alias("status"),
        F.col("requested_ts").alias("joined_ts"),
        F.col("requested_ts").alias("updated_ts"),
    )
    return db.members.unionByName(_typed(rows, "members")), outcomes


def create_suppliers(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Supplier registrations; accepted ones become active suppliers."""
    cand = V.submissions(db.requests, "create", "supplier")
    if outcomes is None:
        outcomes = V.judge_creates(cand, _keys(db, "suppliers"), SUPPLIER_RULES)
    rows = V.accepted_submissions(cand, outcomes).select(
        F.col("entity_id").alias("supplier_id"),
        F.col("name").alias("supplier_name"),
        F.lit(None).alias("contact_email"),
        F.lit("active").alias("status"),
        F.col("requested_ts").alias("updated_ts"),
    )
    return db.suppliers.unionByName(_typed(rows, "suppliers")), outcomes


def product_eligibility(db: Database, cand: DataFrame) -> DataFrame:
    """A product may be added if its supplier was active when it was submitted."""
    s = state_at_request(cand, db.history["suppliers"], "parent_id", "supplier_id", "requested_ts", "s_", ["status"])
    return _active_at([F.col("s_status") == "active"], s)


def create_products(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Submitted products of active suppliers; accepted ones become active products."""
    cand = V.submissions(db.requests, "create", "product")
    if outcomes is None:
        outcomes = V.judge_creates(cand, _keys(db, "products"), PRODUCT_RULES, product_eligibility(db, cand))
    rows = V.accepted_submissions(cand, outcomes).select(
        F.col("entity_id").alias("product_id"),
        F.col("parent_id").alias("supplier_id"),
        F.col("name").alias("product_name"),
        F.lit(None).alias("category"),
        "unit_price",
        F.lit(None).alias("description"),
        F.lit("active").alias("status"),
        F.col("requested_ts").alias("updated_ts"),
    )
    return db.products.unionByName(_typed(rows, "products")), outcomes


def groupbuy_eligibility(db: Database, cand: DataFrame) -> DataFrame:
    """The product, the product's supplier and the organizer must all be active at submission."""
    p = state_at_request(
        cand, db.history["products"], "parent_id", "product_id", "requested_ts", "p_", ["status", "supplier_id"]
    )
    s = state_at_request(p, db.history["suppliers"], "p_supplier_id", "supplier_id", "requested_ts", "s_", ["status"])
    m = state_at_request(s, db.history["members"], "actor_id", "member_id", "requested_ts", "m_", ["status"])
    return _active_at(
        [F.col("p_status") == "active", F.col("s_status") == "active", F.col("m_status") == "active"], m
    )


def create_groupbuys(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Submitted group-buys; accepted ones become active group-buys."""
    cand = V.submissions(db.requests, "create", "groupbuy")
    if outcomes is None:
        outcomes = V.judge_creates(cand, _keys(db, "groupbuys"), GROUPBUY_RULES, groupbuy_eligibility(db, cand))
    rows = V.accepted_submissions(cand, outcomes).select(
        F.col("entity_id").alias("groupbuy_id"),
        F.col("parent_id").alias("product_id"),
        F.col("actor_id").alias("organizer_id"),
        F.col("name").alias("title"),
        "target_qty",
        "start_ts",
        "end_ts",
        F.lit("active").alias("status"),
        F.col("requested_ts").alias("updated_ts"),
    )
    return db.groupbuys.unionByName(_typed(rows, "groupbuys")), outcomes


def order_eligibility(db: Database, cand: DataFrame) -> DataFrame:
    """The group-buy must be active and open at submission, and the buyer active then."""
    g = state_at_request(
        cand, db.history["groupbuys"], "parent_id", "groupbuy_id", "requested_ts", "g_", ["status", "start_ts", "end_ts"]
    )
    m = state_at_request(g, db.history["members"], "actor_id", "member_id", "requested_ts", "m_", ["status"])
    t = F.col("requested_ts")
    return _active_at(
        [
            F.col("g_status") == "active",
            F.col("g_start_ts") <= t,
            t < F.col("g_end_ts"),
            F.col("m_status") == "active",
        ],
        m,
    )


def order_rows(accepted: DataFrame) -> DataFrame:
    """Accepted order submissions as pending order rows stamped with requested_ts."""
    rows = accepted.select(
        F.col("entity_id").alias("order_id"),
        F.col("parent_id").alias("groupbuy_id"),
        F.col("actor_id").alias("member_id"),
        "quantity",
        "amount",
        F.lit("pending").alias("status"),
        F.col("requested_ts").alias("order_ts"),
        F.col("requested_ts").alias("updated_ts"),
        F.col("requested_ts").alias("ingest_ts"),
        F.lit(None).alias("note"),
    )
    return _typed(rows, "member_orders")


def create_orders(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Submitted orders judged against group-buy and buyer as they stood; accepted ones become pending."""
    cand = V.submissions(db.requests, "create", "member_order")
    if outcomes is None:
        outcomes = V.judge_creates(cand, _keys(db, "member_orders"), ORDER_RULES, order_eligibility(db, cand))
    return db.orders.unionByName(order_rows(V.accepted_submissions(cand, outcomes))), outcomes


def _delete(
    db: Database, entity: str, status: str, references: list[DataFrame], outcomes: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    table = ENTITY_TABLE[entity]
    key = ENTITY_TABLES[table].key
    current = db.current(table)
    if outcomes is None:
        keys = V.requested_keys(db.requests, entity, key)
        outcomes = V.judge_deletes(keys, current, key, status, references)
    return V.without_deleted(current, outcomes, key), outcomes


def delete_orders(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Pending orders with no payment or delivery row of any status are removed."""
    refs = [db.history[t].select("order_id") for t in ("payments", "fulfillments")]  # any version tells
    return _delete(db, "member_order", "pending", refs, outcomes)


def delete_groupbuys(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Active group-buys with no current order of any status are removed."""
    return _delete(db, "groupbuy", "active", [db.orders.select("groupbuy_id")], outcomes)


def delete_members(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Inactive members who neither ordered nor organized are removed."""
    refs = [db.orders.select("member_id"), db.groupbuys.select("organizer_id")]
    return _delete(db, "member", "inactive", refs, outcomes)


def delete_suppliers(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Inactive suppliers with no current product are removed."""
    return _delete(db, "supplier", "inactive", [db.products.select("supplier_id")], outcomes)


def delete_products(db: Database, outcomes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Inactive products that no current group-buy offers are removed."""
    return _delete(db, "product", "inactive", [db.groupbuys.select("product_id")], outcomes)


CREATES = {
    "member": create_members,
    "supplier": create_suppliers,
    "product": create_products,
    "groupbuy": create_groupbuys,
    "member_order": create_orders,
}
DELETES = {
    "member": delete_members,
    "supplier": delete_suppliers,
    "product": delete_products,
    "groupbuy": delete_groupbuys,
    "member_order": delete_orders,
}


def all_outcomes(db: Database) -> DataFrame:
    """Every outcome row of the ten create and delete jobs, judged against the same input.

    Columns (op, entity, request_id, entity_id, outcome); request_id is null for deletes.
    """
    parts = []
    for entity, table in ENTITY_TABLE.items():
        key = ENTITY_TABLES[table].key
        _, c_out = CREATES[entity](db)
        _, d_out = DELETES[entity](db)
        parts.append(
            c_out.select(F.lit("create").alias("op"), F.lit(entity).alias("entity"), "request_id", F.col(key).alias("entity_id"), "outcome")
        )
        parts.append(
            d_out.select(
                F.lit("delete").alias("op"),
                F.lit(entity).alias("entity"),
                F.lit(None).cast("long").alias("request_id"),
                F.col(key).alias("entity_id"),
                "outcome",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def next_tables(db: Database, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Next version of each entity table from judged outcomes (as from :func:`all_outcomes`).

    Current rows minus deleted keys plus accepted creates; the two sets are
    disjoint because a create needs a new key and a delete an existing one.
    """
    tables = {}
    for entity, table in ENTITY_TABLE.items():
        key = ENTITY_TABLES[table].key
        mine = outcomes.filter(F.col("entity") == entity)
        c_out = mine.filter(F.col("op") == "create").select("request_id", F.col("entity_id").alias(key), "outcome")
        d_out = mine.filter(F.col("op") == "delete").select(F.col("entity_id").alias(key), "outcome")
        created, _ = CREATES[entity](db, c_out)
        gone = d_out.filter(F.col("outcome") == V.DELETED).select(key)
        tables[table] = created.join(gone, key, "left_anti")
    return tables


def apply_request_log(db: Database) -> tuple[dict[str, DataFrame], DataFrame]:
    """All ten create and delete jobs against the same input: (next tables, outcome rows)."""
    outcomes = all_outcomes(db)
    return next_tables(db, outcomes), outcomes


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("op", "entity", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def _candidates_sql(entity: str) -> str:
    return (
        f"(SELECT * FROM requests WHERE op = 'create' AND entity = '{entity}' "
        "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_ts) = 1)"
    )


def _create_sql(entity: str, key: str, table: str, invalid: str, status: str, eligible: str, joins: str = "") -> str:
    return f"""
WITH c AS {_candidates_sql(entity)},
n AS (SELECT entity_id, count(*) AS k FROM c WHERE entity_id IS NOT NULL GROUP BY entity_id),
cur AS (SELECT DISTINCT {key} AS entity_id FROM {table})
SELECT c.request_id, c.entity_id AS {key},
  CASE WHEN {invalid} THEN 'invalid_value'
       WHEN c.entity_id IN (SELECT entity_id FROM cur) OR coalesce(n.k, 0) >= 2 THEN 'duplicate_key'
       WHEN c.status <> '{status}' THEN 'wrong_status'
       WHEN NOT coalesce({eligible}, false) THEN 'parent_not_eligible'
       ELSE 'accepted' END AS outcome
FROM c LEFT JOIN n ON n.entity_id = c.entity_id
{joins}
"""


_BLANK_NAME = "c.name IS NULL OR length(regexp_replace(c.name, '\\s', '', 'g')) = 0"

CREATE_MEMBERS_SQL = _create_sql(
    "member", "member_id", "members", f"c.entity_id IS NULL OR c.status IS NULL OR {_BLANK_NAME}", "active", "true"
)
CREATE_SUPPLIERS_SQL = _create_sql(
    "supplier", "supplier_id", "suppliers", f"c.entity_id IS NULL OR c.status IS NULL OR {_BLANK_NAME}", "active", "true"
)
CREATE_PRODUCTS_SQL = _create_sql(
    "product",
    "product_id",
    "products",
    f"c.entity_id IS NULL OR c.parent_id IS NULL OR c.unit_price IS NULL OR c.status IS NULL OR {_BLANK_NAME} OR c.unit_price < 0",
    "active",
    "s.status = 'active'",
    "ASOF LEFT JOIN suppliers s ON s.supplier_id = c.parent_id AND s.updated_ts <= c.requested_ts",
)
CREATE_GROUPBUYS_SQL = _create_sql(
    "groupbuy",
    "groupbuy_id",
    "groupbuys",
    "c.entity_id IS NULL OR c.parent_id IS NULL OR c.actor_id IS NULL OR c.target_qty IS NULL OR c.start_ts IS NULL "
    "OR c.end_ts IS NULL OR c.status IS NULL OR c.target_qty <= 0 OR c.end_ts <= c.start_ts",
    "active",
    "p.status = 'active' AND s.status = 'active' AND m.status = 'active'",
    "ASOF LEFT JOIN products p ON p.product_id = c.parent_id AND p.updated_ts <= c.requested_ts "
    "ASOF LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id AND s.updated_ts <= c.requested_ts "
    "ASOF LEFT JOIN members m ON m.member_id = c.actor_id AND m.updated_ts <= c.requested_ts",
)
CREATE_ORDERS_SQL = _create_sql(
    "member_order",
    "order_id",
    "member_orders",
    "c.entity_id IS NULL OR c.parent_id IS NULL OR c.actor_id IS NULL OR c.quantity IS NULL OR c.amount IS NULL "
    "OR c.status IS NULL OR c.quantity <= 0 OR c.amount < 0",
    "pending",
    "g.status = 'active' AND g.start_ts <= c.requested_ts AND c.requested_ts < g.end_ts AND m.status = 'active'",
    "ASOF LEFT JOIN groupbuys g ON g.groupbuy_id = c.parent_id AND g.updated_ts <= c.requested_ts "
    "ASOF LEFT JOIN members m ON m.member_id = c.actor_id AND m.updated_ts <= c.requested_ts",
)


def _delete_sql(entity: str, table: str, key: str, status: str, refs: str) -> str:
    cur = (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_ts DESC) = 1)"
    )
    return f"""
WITH k AS (SELECT DISTINCT entity_id AS {key} FROM requests WHERE op = 'delete' AND entity = '{entity}' AND entity_id IS NOT NULL),
r AS ({refs})
SELECT k.{key},
  CASE WHEN t.{key} IS NULL THEN 'not_found'
       WHEN t.status <> '{status}' THEN 'wrong_status'
       WHEN k.{key} IN (SELECT ref FROM r WHERE ref IS NOT NULL) THEN 'referenced'
       ELSE 'deleted' END AS outcome
FROM k LEFT JOIN {cur} t ON t.{key} = k.{key}
"""


DELETE_ORDERS_SQL = _delete_sql(
    "member_order", "member_orders", "order_id", "pending",
    "SELECT order_id AS ref FROM payments UNION SELECT order_id FROM fulfillments",
)
DELETE_GROUPBUYS_SQL = _delete_sql(
    "groupbuy", "groupbuys", "groupbuy_id", "active",
    "SELECT groupbuy_id AS ref FROM (SELECT * FROM member_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1)",
)
DELETE_MEMBERS_SQL = _delete_sql(
    "member", "members", "member_id", "inactive",
    "SELECT member_id AS ref FROM (SELECT * FROM member_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1) "
    "UNION SELECT organizer_id FROM (SELECT * FROM groupbuys QUALIFY row_number() OVER (PARTITION BY groupbuy_id ORDER BY updated_ts DESC) = 1)",
)
DELETE_SUPPLIERS_SQL = _delete_sql(
    "supplier", "suppliers", "supplier_id", "inactive",
    "SELECT supplier_id AS ref FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_ts DESC) = 1)",
)
DELETE_PRODUCTS_SQL = _delete_sql(
    "product", "products", "product_id", "inactive",
    "SELECT product_id AS ref FROM (SELECT * FROM groupbuys QUALIFY row_number() OVER (PARTITION BY groupbuy_id ORDER BY updated_ts DESC) = 1)",
)

APPLY_REQUEST_LOG_SQL = " UNION ALL ".join(
    f"SELECT '{op}' AS op, '{entity}' AS entity, outcome, CAST(count(*) AS BIGINT) AS requests FROM ({sql}) GROUP BY outcome"
    for op, entity, sql in [
        ("create", "member", CREATE_MEMBERS_SQL),
        ("create", "supplier", CREATE_SUPPLIERS_SQL),
        ("create", "product", CREATE_PRODUCTS_SQL),
        ("create", "groupbuy", CREATE_GROUPBUYS_SQL),
        ("create", "member_order", CREATE_ORDERS_SQL),
        ("delete", "member", DELETE_MEMBERS_SQL),
        ("delete", "supplier", DELETE_SUPPLIERS_SQL),
        ("delete", "product", DELETE_PRODUCTS_SQL),
        ("delete", "groupbuy", DELETE_GROUPBUYS_SQL),
        ("delete", "member_order", DELETE_ORDERS_SQL),
    ]
)


def judge_orders_first_come(db: Database, cand: DataFrame) -> DataFrame:
    """create_orders judged first come, first served among submissions proposing the same key.

    Among candidates that pass the value checks, the earliest requested_ts
    (then smallest request_id) per proposed key is judged by the remaining
    rules and the others get duplicate_key. The winner per key comes from a
    partial ``min`` aggregate joined back, so a much-repeated key is never
    gathered into one task.
    """
    bad = F.lit(False)
    for c in ORDER_RULES.required:
        bad = bad | F.col(c).isNull()
    bad = bad | F.coalesce(ORDER_RULES.invalid(), F.lit(False))
    flagged = cand.withColumn("__bad", bad)
    firsts = (
        flagged.filter(~F.col("__bad"))
        .groupBy("entity_id")
        .agg(F.min(F.struct("requested_ts", "request_id")).alias("__first"))
        .select("entity_id", F.col("__first.request_id").alias("__first_request"))
    )
    taken = _keys(db, "member_orders").select(F.col("order_id").alias("entity_id"), F.lit(True).alias("__taken"))
    judged = (
        flagged.join(firsts, "entity_id", "left")
        .join(taken, "entity_id", "left")
        .join(order_eligibility(db, cand), "request_id", "left")
    )
    outcome = (
        F.when(F.col("__bad"), V.INVALID)
        .when(F.coalesce(F.col("__taken"), F.lit(False)), V.DUPLICATE)
        .when(F.col("__first_request") != F.col("request_id"), V.DUPLICATE)
        .when(F.col("status") != ORDER_RULES.allowed_status, V.WRONG_STATUS)
        .when(~F.coalesce(F.col("eligible"), F.lit(False)), V.NOT_ELIGIBLE)
        .otherwise(V.ACCEPTED)
    )
    return judged.select("request_id", F.col("entity_id").alias("order_id"), outcome.alias("outcome"))


STREAM_CREATE_ORDERS_SQL = f"""
WITH c AS {_candidates_sql('member_order')},
j AS (
  SELECT c.*, (c.entity_id IS NULL OR c.parent_id IS NULL OR c.actor_id IS NULL OR c.quantity IS NULL OR c.amount IS NULL
               OR c.status IS NULL OR c.quantity <= 0 OR c.amount < 0) AS bad,
         g.status AS g_status, g.start_ts AS g_start, g.end_ts AS g_end, m.status AS m_status
  FROM c
  ASOF LEFT JOIN groupbuys g ON g.groupbuy_id = c.parent_id AND g.updated_ts <= c.requested_ts
  ASOF LEFT JOIN members m ON m.member_id = c.actor_id AND m.updated_ts <= c.requested_ts
),
f AS (
  SELECT entity_id, request_id AS first_request FROM j WHERE NOT bad
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY requested_ts, request_id) = 1
)
SELECT j.request_id, j.entity_id AS order_id,
  CASE WHEN j.bad THEN 'invalid_value'
       WHEN j.entity_id IN (SELECT order_id FROM member_orders) THEN 'duplicate_key'
       WHEN f.first_request <> j.request_id THEN 'duplicate_key'
       WHEN j.status <> 'pending' THEN 'wrong_status'
       WHEN NOT coalesce(j.g_status = 'active' AND j.g_start <= j.requested_ts AND j.requested_ts < j.g_end
                         AND j.m_status = 'active', false) THEN 'parent_not_eligible'
       ELSE 'accepted' END AS outcome
FROM j LEFT JOIN f ON f.entity_id = j.entity_id
"""
