"""Published changes bring an old copy of a view up to date."""

import datetime as dt

import pytest

from cobuy import jobs
from cobuy.plans.role_changes import apply_changes, publish_role_changes, row_changes, state_at
from cobuy.plans.roles import build_views, role_of
from cobuy.sources.schemas import MEMBERS
from fixtures import BASE, database

SINCE, UNTIL = dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 15)


def test_kinds_of_change(spark):
    before = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, None)], "id long, name string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, None), (5, "e")], "id long, name string")
    changes = row_changes(before, after)
    assert sorted(map(tuple, changes.collect())) == [(3, None, "changed"), (4, None, "removed"), (5, "e", "added")]
    assert sorted(apply_changes(before, changes).collect()) == sorted(after.collect())


@pytest.fixture(scope="module")
def published(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("changes"))
    return root, publish_role_changes(jobs._db(spark, odd), SINCE, UNTIL, root).collect()


def test_changes_turn_the_old_views_into_the_new(spark, odd, published):
    root, report = published
    db = jobs._db(spark, odd)
    old, new = (build_views(state_at(db, at), at) for at in (SINCE, UNTIL))
    assert len(report) == 21
    for name in ("v_m_open_groupbuy_list", "v_m_groupbuy_progress", "v_o_my_groupbuy_summary", "v_a_order_payment_fulfillment_detail", "v_m_create_pending_order"):
        changed = apply_changes(old[name], spark.read.parquet(f"{root}/published/{role_of(name)}/{name}"))
        assert changed.exceptAll(new[name]).isEmpty() and new[name].exceptAll(changed).isEmpty()


def test_orders_are_compared_only_where_something_they_show_changed(spark, scratch_dir):
    rows = {k: list(v) for k, v in BASE.items()}
    db = database(spark, **rows)
    at = dt.datetime(2026, 12, 5)
    name = MEMBERS.fieldNames().index("member_name")
    member = list(db.members.where("member_id = 1").first())
    member[name], member[-1] = "New Name", at
    db = database(spark, **{**rows, "members": [*rows["members"], tuple(member)]})
    report = {r.view_name: tuple(r)[2:] for r in publish_role_changes(db, SINCE, UNTIL, scratch_dir).collect()}
    bought = db.orders.where("member_id = 1").count()
    assert report["v_a_order_payment_fulfillment_detail"] == (0, 0, bought) and bought > 0
    compared = {r.order_id for r in spark.read.parquet(f"{scratch_dir}/touched_orders").collect()}
    organized = db.groupbuys.where("organizer_id = 1").select("groupbuy_id")
    shown = db.orders.where("member_id = 1").unionByName(db.orders.join(organized, "groupbuy_id", "left_semi").select(*db.orders.columns))
    assert compared == {r.order_id for r in shown.collect()}
    # A row that is current at both moments is stored once.
    assert spark.read.parquet(f"{scratch_dir}/states/member_orders").count() == db.orders.count()


def test_nothing_changes_within_a_moment(spark, odd, scratch_dir):
    report = publish_role_changes(jobs._db(spark, odd), UNTIL, UNTIL, scratch_dir).collect()
    assert all(tuple(r)[2:] == (0, 0, 0) for r in report)
