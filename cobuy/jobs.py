"""Runnable jobs: one function per report or batch job, taking (spark, source_dir).

``source_dir`` is the folder holding the raw exports (``members.parquet``,
``member_orders.parquet`` and so on). Report jobs return lazy DataFrames; jobs
that write data place it under the session's shared work folder (see
:mod:`cobuy.workspace`) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy import workspace
from cobuy.functions.expressions import moment
from cobuy.operators import merge
from cobuy.operators.versions import current_rows
from cobuy.plans import (
    admin, changes, closing, erasure, forecast, history, member, organizer, pricing, recommend, reports, retention, role_changes, roles,
    statements, status_changes,
)
from cobuy.sources import arrivals, declared, incremental, load, periods, scripts
from cobuy.sources.exports import read_export
from cobuy.sources.schemas import ENTITY_TABLES
from cobuy.streaming import orders as stream_orders
from cobuy.streaming import progress as stream_progress
from cobuy.streaming import reminders as stream_reminders
from cobuy.streaming import requests as stream_requests
from cobuy.plans.database import Database

# Reporting moment used by the time-dependent reports unless another is given.
REPORT_AS_OF = dt.datetime(2026, 12, 15, 0, 0, 0)
# Organizer whose own views the organizer-scoped reports show by default.
DEFAULT_ORGANIZER_ID = 1


def _db(spark: SparkSession, source_dir: str, with_requests: bool = False) -> Database:
    return Database.from_exports(spark, source_dir, with_requests=with_requests)


# Member reads

def active_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return member.active_products(_db(spark, source_dir))


def available_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return member.available_products(_db(spark, source_dir))


def open_groupbuys(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return member.open_groupbuys(_db(spark, source_dir), as_of)


def groupbuy_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return member.groupbuy_progress(_db(spark, source_dir))


def active_groupbuys(spark: SparkSession, source_dir: str) -> DataFrame:
    return member.active_groupbuys(_db(spark, source_dir))


def pending_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return member.pending_orders(_db(spark, source_dir))


def order_delete_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return member.order_delete_candidates(_db(spark, source_dir))


# Organizer reads

def groupbuy_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return organizer.groupbuy_summary(_db(spark, source_dir))


def my_groupbuy_summary(spark: SparkSession, source_dir: str, organizer_id: int = DEFAULT_ORGANIZER_ID) -> DataFrame:
    return organizer.my_groupbuy_summary(_db(spark, source_dir), organizer_id)


def groupbuy_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return organizer.groupbuy_orders(_db(spark, source_dir))


def my_groupbuy_orders(spark: SparkSession, source_dir: str, organizer_id: int = DEFAULT_ORGANIZER_ID) -> DataFrame:
    return organizer.my_groupbuy_orders(_db(spark, source_dir), organizer_id)


def groupbuy_delete_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return organizer.groupbuy_delete_candidates(_db(spark, source_dir))


# Admin reads

def member_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.member_list(_db(spark, source_dir))


def supplier_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.supplier_list(_db(spark, source_dir))


def product_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.product_list(_db(spark, source_dir))


def groupbuy_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.groupbuy_list(_db(spark, source_dir))


def order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.order_detail(_db(spark, source_dir))


def active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.active_members(_db(spark, source_dir))


def active_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.active_suppliers(_db(spark, source_dir))


def active_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.active_product_rows(_db(spark, source_dir))


def inactive_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.inactive_members(_db(spark, source_dir))


def inactive_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.inactive_suppliers(_db(spark, source_dir))


def inactive_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return admin.inactive_products(_db(spark, source_dir))


# Reports

def open_groupbuy_progress(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.open_groupbuy_progress(_db(spark, source_dir), as_of)


def organizer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.organizer_totals(_db(spark, source_dir))


def top_organizers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_organizers(_db(spark, source_dir), 10)


def groupbuy_settlement(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.groupbuy_settlement(_db(spark, source_dir), as_of)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_reconciliation(_db(spark, source_dir))


def fulfillment_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fulfillment_backlog(_db(spark, source_dir))


def supplier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.supplier_sales(_db(spark, source_dir))


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_sales(_db(spark, source_dir))


def product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_demand(_db(spark, source_dir))


def member_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.member_activity(_db(spark, source_dir))


def orders_outside_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_outside_window(_db(spark, source_dir))


def daily_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_order_volume(_db(spark, source_dir))


def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_funnel(_db(spark, source_dir))


def groupbuy_price_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.groupbuy_price_tiers(_db(spark, source_dir))


def member_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.member_retention(_db(spark, source_dir))


def organizer_delivery_time(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.organizer_delivery_time(_db(spark, source_dir), as_of)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.late_arrival_report(_db(spark, source_dir))


def groupbuy_recommendations(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return recommend.groupbuy_recommendations(_db(spark, source_dir), as_of)


# History and timelines

ORDER_HISTORY_AT = dt.datetime(2026, 1, 1, 0, 0, 0)


def order_state_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = ORDER_HISTORY_AT) -> DataFrame:
    return history.order_state_as_of(_db(spark, source_dir), at)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.order_status_transitions(_db(spark, source_dir))


def daily_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.daily_progress(_db(spark, source_dir))


def target_reached_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.target_reached_time(_db(spark, source_dir))


def approx_participant_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.approx_participant_count(_db(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.approx_amount_quantiles(_db(spark, source_dir))


# Batch creates and deletes from the request log

def _write_change(spark: SparkSession, job: str, table: str, judge, db: Database, out_dir: str | None) -> DataFrame:
    """Write a create or delete job's outcomes, then the next table built from those outcomes.

    The next table reads the written outcomes back, so the judgement runs once.
    """
    out = out_dir or workspace.run_dir(spark, job)
    _, outcomes = judge(db)
    outcomes.write.parquet(f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    next_table, _ = judge(db, written)
    next_table.write.parquet(f"{out}/{table}")
    return written


def create_members(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "create_members", "members", changes.create_members, _db(spark, source_dir, True), out_dir)


def create_suppliers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "create_suppliers", "suppliers", changes.create_suppliers, _db(spark, source_dir, True), out_dir)


def create_products(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "create_products", "products", changes.create_products, _db(spark, source_dir, True), out_dir)


def create_groupbuys(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "create_groupbuys", "groupbuys", changes.create_groupbuys, _db(spark, source_dir, True), out_dir)


def create_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "create_orders", "member_orders", changes.create_orders, _db(spark, source_dir, True), out_dir)


def delete_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "delete_orders", "member_orders", changes.delete_orders, _db(spark, source_dir, True), out_dir)


def delete_groupbuys(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "delete_groupbuys", "groupbuys", changes.delete_groupbuys, _db(spark, source_dir, True), out_dir)


def delete_members(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "delete_members", "members", changes.delete_members, _db(spark, source_dir, True), out_dir)


def delete_suppliers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "delete_suppliers", "suppliers", changes.delete_suppliers, _db(spark, source_dir, True), out_dir)


def delete_products(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return _write_change(spark, "delete_products", "products", changes.delete_products, _db(spark, source_dir, True), out_dir)


def apply_request_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all ten jobs on the same input and write the next version of every entity table.

    Every run writes a new folder: the frozen input, all outcome rows, the
    next tables, then the summary. A run without a summary did not finish, and
    readers keep using the previous run's tables, which this job never touches.
    """
    out = out_dir or workspace.run_dir(spark, "apply_request_log")
    # Freeze the input once: every job judges against these same current rows.
    raw = _db(spark, source_dir, True)
    load.write_current_tables(raw, f"{out}/input")
    db = load.open_loaded(spark, f"{out}/input", history=raw)
    changes.all_outcomes(db).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    tables = changes.next_tables(db, outcomes)
    workspace.run_all([lambda t=t: tables[t].write.parquet(f"{out}/tables/{t}") for t in tables])
    changes.outcome_summary(outcomes).write.parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def apply_status_changes(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge all submitted status changes; write their outcomes and the next table of each entity.

    The tables are built from the written outcomes, so the changes are judged once.
    """
    out, db = out_dir or workspace.run_dir(spark, "apply_status_changes"), _db(spark, source_dir)
    status_changes.judge_changes(db, read_export(spark, source_dir, "status_changes")).write.parquet(f"{out}/outcomes")
    judged = spark.read.parquet(f"{out}/outcomes")
    tables = {t: status_changes.next_table(db, t, judged) for t in changes.ENTITY_TABLE.values()}
    workspace.run_all([lambda t=t: tables[t].write.parquet(f"{out}/tables/{t}") for t in tables])
    return judged.select("change_id", "entity", "entity_id", "from_status", "outcome")


def close_groupbuys(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Close the group-buys that ended by ``as_of``; write the next tables, then the orders concerned with their refunds.

    A run without that list did not finish; the tables of the run before are not touched.
    """
    out, db, at = out_dir or workspace.run_dir(spark, "close_groupbuys"), _db(spark, source_dir), moment(as_of)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    due = stored(closing.due_groupbuys(db, at), "due")
    live = stored(closing.live_orders_of(db, due, at), "live_orders")
    closed = stored(closing.closed_groupbuys(due, live), "closed")
    ended = closed.where(F.col("groupbuy_status") == closing.CANCELLED)
    changed = {
        "groupbuys": closed.withColumnRenamed("groupbuy_status", "_status"),
        "member_orders": live.join(ended, "groupbuy_id", "left_semi").select("order_id", F.lit(closing.CANCELLED).alias("_status")),
    }
    workspace.run_all([lambda t=t: closing.with_new_versions(db, t, changed[t], at).write.parquet(f"{out}/tables/{t}") for t in changed])
    return stored(closing.closed_orders(db, closed, live, at), "refunds")


def erase_members(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write members and orders without the personal data of members who can't be deleted, then what was erased.

    A run without that report did not finish; the tables of the run before are not touched.
    """
    out, db = out_dir or workspace.run_dir(spark, "erase_members"), _db(spark, source_dir, True)
    erasure.members_to_erase(db).write.parquet(f"{out}/erased")
    erased = spark.read.parquet(f"{out}/erased")
    workspace.run_all([lambda t=t: erasure.erased_table(db, t, erased).write.parquet(f"{out}/tables/{t}") for t in erasure.PERSONAL])
    erasure.erased_row_counts(db, erased).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# Loading, views and publishing

def load_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of the exports into current-row tables plus the per-table audit."""
    return load.load_tables(_db(spark, source_dir), out_dir or workspace.run_dir(spark, "load_tables"))


def quarantine_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every current row whose reference matches no current parent."""
    out = out_dir or workspace.run_dir(spark, "quarantine_rows")
    load.broken_references(_db(spark, source_dir)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def load_declared_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Declare the seven entity tables and fill them with the rows whose references all resolve."""
    return declared.load_declared_tables(_db(spark, source_dir), out_dir or workspace.run_dir(spark, "load_declared_tables"))


def export_load_script(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the declared tables and write them as SQL scripts; each run's whole export takes the place of the one before."""
    out = out_dir or workspace.run_dir(spark, "export_load_script")
    declared.load_declared_tables(_db(spark, source_dir), f"{out}/load")
    return scripts.export_load_script(spark, f"{out}/load/tables", out)


def build_history_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven history tables with validity periods and list every version."""
    return periods.build_history_tables(_db(spark, source_dir), out_dir or workspace.run_dir(spark, "build_history_tables"))


def _stored(spark: SparkSession, source_dir: str, job: str) -> Database:
    """The current rows written once as Parquet tables, of which each view reads only its columns."""
    root = workspace.run_dir(spark, job)
    load.write_current_tables(_db(spark, source_dir), root)
    return load.open_loaded(spark, root)


def register_views(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Register the 21 views over stored current tables, and count each view's rows."""
    return roles.register_views(_stored(spark, source_dir, "register_views"), as_of)


def sql_surface(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Run the 23 statements over views of stored current tables."""
    return roles.sql_surface(_stored(spark, source_dir, "sql_surface"), as_of)


def publish_role(
    spark: SparkSession, source_dir: str, role: str = "organizer", as_of: dt.datetime = REPORT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    return roles.publish_role(_db(spark, source_dir), role, as_of, out_dir or workspace.run_dir(spark, "publish_role"))


CHANGES_SINCE = dt.datetime(2026, 12, 1, 0, 0, 0)


def publish_role_changes(
    spark: SparkSession, source_dir: str, since: dt.datetime = CHANGES_SINCE, until: dt.datetime = REPORT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Publish what changed in every role's views between two moments, and count it per view."""
    return role_changes.publish_role_changes(_db(spark, source_dir), since, until, out_dir or workspace.run_dir(spark, "publish_role_changes"))


def build_database(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Declare, load with audit, register the 21 views and publish every role's views.

    The views are built over the loaded current tables, so the published data
    is read from one consistent load. Every dataset is written with overwrite,
    so a rerun (also after a stop) leaves complete, unduplicated output.
    Returns the manifest (role, view_name, row_count), 21 rows.
    """
    root = out_dir or workspace.run_dir(spark, "build_database")
    load.create_tables(spark, f"{root}/declared")
    load.load_tables(_db(spark, source_dir), f"{root}/load")
    db = load.open_loaded(spark, f"{root}/load")
    roles.register_views(db, as_of)
    parts = [roles.publish_role(db, role, as_of, f"{root}/published") for role in ("member", "organizer", "admin")]
    manifest = parts[0].unionByName(parts[1]).unionByName(parts[2])
    manifest.write.mode("overwrite").parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def publish_organizer_datasets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return roles.publish_organizer_datasets(
        _db(spark, source_dir), out_dir or workspace.run_dir(spark, "publish_organizer_datasets")
    )


# Upserts of late-arriving versions

MERGE_CUT = dt.datetime(2026, 7, 1, 0, 0, 0)


def _merge_job(spark: SparkSession, source_dir: str, table: str, cut: dt.datetime, out_dir: str | None) -> DataFrame:
    key = ENTITY_TABLES[table].key
    history_df = read_export(spark, source_dir, table)
    before, after = merge.split_by_arrival(history_df, cut)
    merged = merge.merge_latest(current_rows(before, key), after, key)
    out = out_dir or workspace.run_dir(spark, f"merge_{table}")
    merged.write.parquet(f"{out}/{table}_changes")
    report = spark.read.parquet(f"{out}/{table}_changes")
    report.drop("change").write.parquet(f"{out}/{table}")  # the base of the next merge
    return report


def merge_order_updates(spark: SparkSession, source_dir: str, cut: dt.datetime = MERGE_CUT, out_dir: str | None = None) -> DataFrame:
    return _merge_job(spark, source_dir, "member_orders", cut, out_dir)


def merge_payment_updates(spark: SparkSession, source_dir: str, cut: dt.datetime = MERGE_CUT, out_dir: str | None = None) -> DataFrame:
    return _merge_job(spark, source_dir, "payments", cut, out_dir)


def merge_fulfillment_updates(spark: SparkSession, source_dir: str, cut: dt.datetime = MERGE_CUT, out_dir: str | None = None) -> DataFrame:
    return _merge_job(spark, source_dir, "fulfillments", cut, out_dir)


def incremental_load(spark: SparkSession, source_dir: str, cut: dt.datetime = MERGE_CUT, out_dir: str | None = None) -> DataFrame:
    """Two incremental runs of the order log split at arrival time ``cut``; returns run 2's table."""
    store = out_dir or workspace.run_dir(spark, "incremental_load")
    orders = read_export(spark, source_dir, "member_orders")
    incremental.load_increment(spark, orders, "order_id", store, arrived_before=cut)
    return incremental.load_increment(spark, orders, "order_id", store)


# Streaming jobs (run to the end of the available feed, then return the result table)

def stream_order_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.run_dir(spark, "stream_order_upsert")
    feed = stream_orders.read_feed(spark, source_dir, "member_orders.parquet")
    stream_orders.order_upsert_stream(feed, out).awaitTermination()
    return stream_orders.current_orders(spark, stream_orders.order_store(out))


def stream_groupbuy_progress(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.run_dir(spark, "stream_groupbuy_progress")
    feed = stream_orders.read_feed(spark, source_dir, "member_orders.parquet")
    return stream_progress.run_progress(feed, _db(spark, source_dir).groupbuys, out)


def stream_target_alerts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.run_dir(spark, "stream_target_alerts")
    feed = stream_orders.read_feed(spark, source_dir, "member_orders.parquet")
    stream_orders.alert_stream(feed, _db(spark, source_dir).groupbuys, out).awaitTermination()
    return stream_orders.read_result(spark, out, "alerts", stream_orders.ALERT_SCHEMA)


def stream_create_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or workspace.run_dir(spark, "stream_create_orders")
    feed = stream_requests.read_requests(spark, source_dir, "requests.parquet")
    stream_requests.create_orders_stream(feed, _db(spark, source_dir), out).awaitTermination()
    return stream_requests.outcome_store(out).read_all(spark)


def stream_payment_reminders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remind buyers of orders still unpaid three days after they came in; at the end of the feeds all orders fall due."""
    out = out_dir or workspace.run_dir(spark, "stream_payment_reminders")
    orders = stream_orders.read_feed(spark, source_dir, "member_orders.parquet")
    payments = stream_orders.read_feed(spark, source_dir, "payments.parquet", schema=ENTITY_TABLES["payments"].schema)
    stream_reminders.reminder_stream(orders, payments, out).awaitTermination()
    return stream_reminders.due_reminders(spark, out)


def member_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.member_communities(_db(spark, source_dir))


def target_reach_forecast(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return forecast.target_reach_forecast(_db(spark, source_dir), as_of)


def organizer_reliability(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.organizer_reliability(_db(spark, source_dir), as_of)


def organizer_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly opening and closing balances of every organizer."""
    return statements.organizer_statements(_db(spark, source_dir))
