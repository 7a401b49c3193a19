"""The 21 role views under their original names, the SQL surface and per-role publishing.

Member views start with ``v_m_``, organizer views with ``v_o_`` and admin
views with ``v_a_``. Registering them as temporary views lets the original
``SELECT * FROM <view>`` statements run unchanged in ``spark.sql``; each
view is the lazy plan of one read, so Catalyst expands and optimizes it per
statement (an ``organizer_id`` filter is pushed into the group-buy side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.plans import admin, member, organizer
from cobuy.plans.database import Database
from cobuy.workspace import run_all

ROLE_PREFIX = {"v_m_": "member", "v_o_": "organizer", "v_a_": "admin"}

# Original view names, in registration order, with the read each one returns.
VIEWS: list[tuple[str, object]] = [
    ("v_m_active_product_list", member.active_products),
    ("v_m_available_product_for_groupbuy", member.available_products),
    ("v_m_open_groupbuy_list", member.open_groupbuys),
    ("v_m_groupbuy_progress", member.groupbuy_progress),
    ("v_m_create_active_groupbuy", member.active_groupbuys),
    ("v_m_create_pending_order", member.pending_orders),
    ("v_m_delete_pending_order", member.order_delete_candidates),
    ("v_o_my_groupbuy_summary", organizer.groupbuy_summary),
    ("v_o_my_groupbuy_orders", organizer.groupbuy_orders),
    ("v_o_delete_active_groupbuy", organizer.groupbuy_delete_candidates),
    ("v_a_member_full_list", admin.member_list),
    ("v_a_supplier_full_list", admin.supplier_list),
    ("v_a_product_full_list", admin.product_list),
    ("v_a_groupbuy_full_list", admin.groupbuy_list),
    ("v_a_order_payment_fulfillment_detail", admin.order_detail),
    ("v_a_create_active_member", admin.active_members),
    ("v_a_create_active_supplier", admin.active_suppliers),
    ("v_a_create_active_product", admin.active_product_rows),
    ("v_a_delete_inactive_member", admin.inactive_members),
    ("v_a_delete_inactive_supplier", admin.inactive_suppliers),
    ("v_a_delete_inactive_product", admin.inactive_products),
]

TIME_DEPENDENT = {"v_m_open_groupbuy_list"}


def role_of(view_name: str) -> str:
    for prefix, role in ROLE_PREFIX.items():
        if view_name.startswith(prefix):
            return role
    raise ValueError(f"view {view_name} has no role prefix")


def views_of(role: str) -> list[str]:
    return [name for name, _ in VIEWS if role_of(name) == role]


def build_views(db: Database, as_of: dt.datetime) -> dict[str, DataFrame]:
    out = {}
    for name, fn in VIEWS:
        out[name] = fn(db, as_of) if name in TIME_DEPENDENT else fn(db)
    return out


def _count_rows(spark: SparkSession, named: list[tuple[str, DataFrame]], label_cols) -> DataFrame:
    """Row count of many frames as one DataFrame (one job, one branch per frame)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(*label_cols(i, name), "row_count") for i, (name, df) in enumerate(named)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_views(db: Database, as_of: dt.datetime, role: str | None = None) -> DataFrame:
    """Register the views (all, or one role's) as temp views; return (view_name, role, row_count).

    Temp views are snapshots of a plan: register again after a write or a
    change of ``as_of``.
    """
    spark = db.history["members"].sparkSession
    views = build_views(db, as_of)
    chosen = [(n, df) for n, df in views.items() if role is None or role_of(n) == role]
    for name, df in chosen:
        df.createOrReplaceTempView(name)
    return _count_rows(
        spark,
        [(n, spark.table(n)) for n, _ in chosen],
        lambda i, n: [F.lit(n).alias("view_name"), F.lit(role_of(n)).alias("role")],
    )


def surface_statements() -> list[str]:
    """The 23 example statements in their documented order."""
    names = [n for n, _ in VIEWS]
    stmts = [f"SELECT * FROM {n}" for n in names[:7]]
    stmts += [
        "SELECT * FROM v_o_my_groupbuy_summary",
        "SELECT * FROM v_o_my_groupbuy_summary WHERE organizer_id = 1",
        "SELECT * FROM v_o_my_groupbuy_orders",
        "SELECT * FROM v_o_my_groupbuy_orders WHERE organizer_id = 1",
        "SELECT * FROM v_o_delete_active_groupbuy",
    ]
    stmts += [f"SELECT * FROM {n}" for n in names[10:]]
    return stmts


def sql_surface(db: Database, as_of: dt.datetime) -> DataFrame:
    """Run the 23 statements after registering the views; (statement_no, statement, row_count)."""
    spark = db.history["members"].sparkSession
    register_views(db, as_of)
    stmts = surface_statements()
    return _count_rows(
        spark,
        [(s, spark.sql(s)) for s in stmts],
        lambda i, s: [F.lit(i + 1).cast("int").alias("statement_no"), F.lit(s).alias("statement")],
    )


def publish_role(db: Database, role: str, as_of: dt.datetime, root: str) -> DataFrame:
    """Write each of ``role``'s views to ``root/<role>/<view_name>``; return the manifest.

    Only views with the role's prefix are written. Rerunning replaces each
    view's dataset; the manifest counts the rows read back from what was
    written and is stored at ``root/<role>/_manifest``.
    """
    spark = db.history["members"].sparkSession
    views = build_views(db, as_of)
    names = views_of(role)
    run_all([lambda n=n: views[n].write.mode("overwrite").parquet(f"{root}/{role}/{n}") for n in names])
    manifest = _count_rows(
        spark,
        [(n, spark.read.parquet(f"{root}/{role}/{n}")) for n in names],
        lambda i, n: [F.lit(role).alias("role"), F.lit(n).alias("view_name")],
    )
    manifest.write.mode("overwrite").parquet(f"{root}/{role}/_manifest")
    return spark.read.parquet(f"{root}/{role}/_manifest")


FOLDERS_PER_TASK = 200
ROWS_PER_FILE = 1_000_000


def write_organizer_folders(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to one folder per organizer, replacing what ``path`` held.

    Opening a file takes longer than filling it for most organizers, so tasks
    are dealt by the number of files and not by bytes. An organizer with more
    than ``ROWS_PER_FILE`` rows is split over several files and tasks.
    """
    columns, rows = rows.columns, rows.persist()
    try:
        sizes = rows.groupBy("organizer_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("_files"))
        files = sizes.agg(F.coalesce(F.sum("_files"), F.lit(0))).first()[0]
        tasks = files // FOLDERS_PER_TASK + rows.sparkSession.sparkContext.defaultParallelism
        part = F.pmod(F.xxhash64(columns[0]), F.coalesce("_files", F.lit(1))).alias("_part")
        dealt = rows.join(sizes.where("_files > 1"), "organizer_id", "left").select(*columns, part)
        (
            dealt.repartition(tasks, "organizer_id", "_part")
            .select(*columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("organizer_id")
            .parquet(path)
        )
    finally:
        rows.unpersist()


def publish_organizer_datasets(db: Database, root: str) -> DataFrame:
    """Write each organizer's group-buy summary and orders as its own partition.

    Both datasets are partitioned by organizer_id, so an organizer's folder
    holds only its rows. A rerun replaces the whole dataset, so organizers
    without rows disappear. Returns (organizer_id, summary_rows, order_rows)
    counted from what was written.
    """
    spark = db.history["members"].sparkSession

    def published(rows: DataFrame, name: str, count: str) -> DataFrame:
        write_organizer_folders(rows, f"{root}/{name}")
        organizer_id = F.col("organizer_id").cast("long").alias("organizer_id")
        return spark.read.parquet(f"{root}/{name}").groupBy(organizer_id).agg(F.count(F.lit(1)).alias(count))

    s, o = run_all(
        [
            lambda: published(organizer.groupbuy_summary(db), "summary", "summary_rows"),
            lambda: published(organizer.groupbuy_orders(db), "orders", "order_rows"),
        ]
    )
    manifest = s.join(o, "organizer_id", "left").select(
        "organizer_id", "summary_rows", F.coalesce("order_rows", F.lit(0).cast("long")).alias("order_rows")
    )
    manifest.write.mode("overwrite").parquet(f"{root}/_manifest")
    return spark.read.parquet(f"{root}/_manifest")


def _view_sql() -> dict[str, str]:
    from cobuy.plans import admin as a, member as m, organizer as o

    return {
        "v_m_active_product_list": m.ACTIVE_PRODUCTS_SQL,
        "v_m_available_product_for_groupbuy": m.AVAILABLE_PRODUCTS_SQL,
        "v_m_open_groupbuy_list": m.OPEN_GROUPBUYS_SQL,
        "v_m_groupbuy_progress": m.GROUPBUY_PROGRESS_SQL,
        "v_m_create_active_groupbuy": m.ACTIVE_GROUPBUYS_SQL,
        "v_m_create_pending_order": m.PENDING_ORDERS_SQL,
        "v_m_delete_pending_order": m.ORDER_DELETE_CANDIDATES_SQL,
        "v_o_my_groupbuy_summary": o.GROUPBUY_SUMMARY_SQL,
        "v_o_my_groupbuy_orders": o.GROUPBUY_ORDERS_SQL,
        "v_o_delete_active_groupbuy": o.GROUPBUY_DELETE_CANDIDATES_SQL,
        "v_a_member_full_list": a.MEMBER_LIST_SQL,
        "v_a_supplier_full_list": a.SUPPLIER_LIST_SQL,
        "v_a_product_full_list": a.PRODUCT_LIST_SQL,
        "v_a_groupbuy_full_list": a.GROUPBUY_LIST_SQL,
        "v_a_order_payment_fulfillment_detail": a.ORDER_DETAIL_SQL,
        "v_a_create_active_member": a.ACTIVE_MEMBERS_SQL,
        "v_a_create_active_supplier": a.ACTIVE_SUPPLIERS_SQL,
        "v_a_create_active_product": a.ACTIVE_PRODUCT_ROWS_SQL,
        "v_a_delete_inactive_member": a.INACTIVE_MEMBERS_SQL,
        "v_a_delete_inactive_supplier": a.INACTIVE_SUPPLIERS_SQL,
        "v_a_delete_inactive_product": a.INACTIVE_PRODUCTS_SQL,
    }


VIEW_SQL = _view_sql()
REPORT_MOMENT = "2026-12-15 00:00:00"  # the moment that the statements of time-dependent views are written for

REGISTER_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS view_name, '{role_of(n)}' AS role, CAST(count(*) AS BIGINT) AS row_count FROM ({q})"
    for n, q in VIEW_SQL.items()
)

BUILD_DATABASE_SQL = f"SELECT role, view_name, row_count FROM ({REGISTER_VIEWS_SQL})"

PUBLISH_ORGANIZER_SQL = f"SELECT role, view_name, row_count FROM ({REGISTER_VIEWS_SQL}) WHERE role = 'organizer'"


def _statement_sql(stmt: str) -> str:
    name = stmt.split(" FROM ")[1].split(" ")[0]
    rest = stmt.split(name, 1)[1]
    return f"SELECT * FROM ({VIEW_SQL[name]}){rest}"


SQL_SURFACE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS statement_no, '{s}' AS statement, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM ({_statement_sql(s)})"
    for i, s in enumerate(surface_statements())
)

PUBLISH_ORGANIZER_DATASETS_SQL = f"""
WITH s AS (SELECT organizer_id, count(*) AS n FROM ({organizer.GROUPBUY_SUMMARY_SQL}) GROUP BY organizer_id),
o AS (SELECT organizer_id, count(*) AS n FROM ({organizer.GROUPBUY_ORDERS_SQL}) GROUP BY organizer_id)
SELECT s.organizer_id, CAST(s.n AS BIGINT) AS summary_rows, CAST(coalesce(o.n, 0) AS BIGINT) AS order_rows
FROM s LEFT JOIN o ON o.organizer_id = s.organizer_id
"""
