"""Plan shape: built-in operators only, scans pruned, no cartesian products."""

import re

import pytest

from cobuy import jobs
from cobuy.plans import changes
from cobuy.plans.database import Database
from cobuy.sources import load

NAMES = [
    "groupbuy_progress",
    "groupbuy_summary",
    "groupbuy_orders",
    "order_detail",
    "supplier_sales",
    "category_sales",
    "member_activity",
    "target_reached_time",
    "payment_reconciliation",
    "fulfillment_backlog",
    "daily_progress",
    "approx_participant_count",
    "groupbuy_price_tiers",
    "late_arrival_report",
    "member_retention",
    "organizer_delivery_time",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.groupbuy_progress(spark, sf001))
    assert "note" not in plan and "ingest_ts" not in plan and "title" not in plan


def _read_columns(df) -> str:
    return " ".join(re.findall(r"ReadSchema: struct<(.*?)>", _plan(df)))


def test_views_read_stored_columns(spark, odd):
    jobs.register_views(spark, odd)
    read = _read_columns(spark.table("v_m_groupbuy_progress"))
    assert "target_qty" in read and "note" not in read and "title" not in read and "amount" not in read


def test_load_audit_and_deletes_leave_texts_alone(spark, odd):
    db = Database.from_exports(spark, odd, with_requests=True)
    audit = _read_columns(load.table_audit(db))
    assert "updated_ts" in audit and not any(c in audit for c in ("note", "description", "title", "email", "member_name"))
    deletes = _read_columns(changes.delete_orders(db)[1])
    assert "order_id" in deletes and not any(c in deletes for c in ("note", "tracking_no", "method", "paid_ts"))
