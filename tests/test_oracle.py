"""Every report with a DuckDB statement returns exactly that statement's rows."""

import pytest

from cobuy import jobs
from cobuy.operators import merge
from cobuy.plans import (
    admin, changes, closing, erasure, history, member, organizer, pricing, reports, retention, role_changes, roles, statements, status_changes,
)
from cobuy.sources import arrivals, declared, incremental, load, periods, scripts
from helpers import assert_same_as_sql

READS = {
    "member_list": admin.MEMBER_LIST_SQL,
    "supplier_list": admin.SUPPLIER_LIST_SQL,
    "product_list": admin.PRODUCT_LIST_SQL,
    "groupbuy_list": admin.GROUPBUY_LIST_SQL,
    "order_detail": admin.ORDER_DETAIL_SQL,
    "active_members": admin.ACTIVE_MEMBERS_SQL,
    "active_suppliers": admin.ACTIVE_SUPPLIERS_SQL,
    "active_product_rows": admin.ACTIVE_PRODUCT_ROWS_SQL,
    "inactive_members": admin.INACTIVE_MEMBERS_SQL,
    "inactive_suppliers": admin.INACTIVE_SUPPLIERS_SQL,
    "inactive_products": admin.INACTIVE_PRODUCTS_SQL,
    "active_products": member.ACTIVE_PRODUCTS_SQL,
    "available_products": member.AVAILABLE_PRODUCTS_SQL,
    "open_groupbuys": member.OPEN_GROUPBUYS_SQL,
    "groupbuy_progress": member.GROUPBUY_PROGRESS_SQL,
    "active_groupbuys": member.ACTIVE_GROUPBUYS_SQL,
    "pending_orders": member.PENDING_ORDERS_SQL,
    "order_delete_candidates": member.ORDER_DELETE_CANDIDATES_SQL,
    "groupbuy_summary": organizer.GROUPBUY_SUMMARY_SQL,
    "my_groupbuy_summary": organizer.MY_GROUPBUY_SUMMARY_SQL,
    "groupbuy_orders": organizer.GROUPBUY_ORDERS_SQL,
    "my_groupbuy_orders": organizer.MY_GROUPBUY_ORDERS_SQL,
    "groupbuy_delete_candidates": organizer.GROUPBUY_DELETE_CANDIDATES_SQL,
    "open_groupbuy_progress": reports.OPEN_GROUPBUY_PROGRESS_SQL,
    "organizer_totals": reports.ORGANIZER_TOTALS_SQL,
    "top_organizers": reports.TOP_ORGANIZERS_SQL,
    "groupbuy_settlement": reports.GROUPBUY_SETTLEMENT_SQL,
    "payment_reconciliation": reports.PAYMENT_RECONCILIATION_SQL,
    "fulfillment_backlog": reports.FULFILLMENT_BACKLOG_SQL,
    "supplier_sales": reports.SUPPLIER_SALES_SQL,
    "category_sales": reports.CATEGORY_SALES_SQL,
    "product_demand": reports.PRODUCT_DEMAND_SQL,
    "member_activity": reports.MEMBER_ACTIVITY_SQL,
    "orders_outside_window": reports.ORDERS_OUTSIDE_WINDOW_SQL,
    "daily_order_volume": reports.DAILY_ORDER_VOLUME_SQL,
    "order_funnel": reports.ORDER_FUNNEL_SQL,
    "organizer_reliability": reports.ORGANIZER_RELIABILITY_SQL,
    "organizer_delivery_time": reports.ORGANIZER_DELIVERY_TIME_SQL,
    "groupbuy_price_tiers": pricing.GROUPBUY_PRICE_TIERS_SQL,
    "member_retention": retention.MEMBER_RETENTION_SQL,
    "organizer_statements": statements.ORGANIZER_STATEMENTS_SQL,
    "late_arrival_report": arrivals.LATE_ARRIVAL_REPORT_SQL,
    "order_state_as_of": history.ORDER_STATE_AS_OF_SQL,
    "order_status_transitions": history.ORDER_STATUS_TRANSITIONS_SQL,
    "daily_progress": history.DAILY_PROGRESS_SQL,
    "target_reached_time": history.TARGET_REACHED_TIME_SQL,
    "register_views": roles.REGISTER_VIEWS_SQL,
    "sql_surface": roles.SQL_SURFACE_SQL,
}

WRITES = {
    "create_groupbuys": changes.CREATE_GROUPBUYS_SQL,
    "create_orders": changes.CREATE_ORDERS_SQL,
    "create_members": changes.CREATE_MEMBERS_SQL,
    "create_suppliers": changes.CREATE_SUPPLIERS_SQL,
    "create_products": changes.CREATE_PRODUCTS_SQL,
    "delete_orders": changes.DELETE_ORDERS_SQL,
    "delete_groupbuys": changes.DELETE_GROUPBUYS_SQL,
    "delete_members": changes.DELETE_MEMBERS_SQL,
    "delete_suppliers": changes.DELETE_SUPPLIERS_SQL,
    "delete_products": changes.DELETE_PRODUCTS_SQL,
    "apply_request_log": changes.APPLY_REQUEST_LOG_SQL,
    "apply_status_changes": status_changes.APPLY_STATUS_CHANGES_SQL,
    "close_groupbuys": closing.CLOSE_GROUPBUYS_SQL,
    "erase_members": erasure.ERASE_MEMBERS_SQL,
    "export_load_script": scripts.EXPORT_LOAD_SCRIPT_SQL,
    "load_declared_tables": declared.LOAD_DECLARED_TABLES_SQL,
    "build_history_tables": periods.BUILD_HISTORY_TABLES_SQL,
    "load_tables": load.LOAD_TABLES_SQL,
    "quarantine_rows": load.QUARANTINE_ROWS_SQL,
    "publish_role_changes": role_changes.PUBLISH_ROLE_CHANGES_SQL,
    "publish_role": roles.PUBLISH_ORGANIZER_SQL,
    "publish_organizer_datasets": roles.PUBLISH_ORGANIZER_DATASETS_SQL,
    "merge_order_updates": merge.MERGE_ORDER_UPDATES_SQL,
    "merge_payment_updates": merge.MERGE_PAYMENT_UPDATES_SQL,
    "merge_fulfillment_updates": merge.MERGE_FULFILLMENT_UPDATES_SQL,
    "incremental_load": incremental.INCREMENTAL_LOAD_SQL,
}


@pytest.mark.parametrize("name", sorted(READS))
def test_read_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_as_sql(getattr(jobs, name)(spark, odd), READS[name], odd)


@pytest.mark.parametrize("name", sorted(READS))
def test_read_matches_sql_small(spark, sf001, name):
    assert_same_as_sql(getattr(jobs, name)(spark, sf001), READS[name], sf001)


@pytest.mark.parametrize("name", sorted(WRITES))
def test_write_job_matches_sql_on_odd_rows(spark, odd, scratch_dir, name):
    df = getattr(jobs, name)(spark, odd, out_dir=f"{scratch_dir}/{name}")
    assert_same_as_sql(df, WRITES[name], odd)
