"""A four-group-buy platform small enough to check every expected value by hand (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from cobuy.plans import admin, changes, member, organizer
from fixtures import database

D = Decimal
V = dt.datetime(2000, 1, 1)  # every row's single version time
AS_OF = dt.datetime(2001, 1, 1)


def _d(y, m, d):
    return dt.datetime(y, m, d)


ROWS = dict(
    members=[
        (1, "Ann", None, "active", V, V),
        (2, "小美", None, "active", V, V),
        (3, "Cy", None, "inactive", V, V),
        (4, "Di", None, "inactive", V, V),
    ],
    suppliers=[(1, "S1", None, "active", V), (2, "S2", None, "inactive", V), (3, "S3", None, "inactive", V)],
    products=[
        (1, 1, "tea", None, D("10.00"), None, "active", V),
        (2, 2, "rice", None, D("20.00"), None, "active", V),
        (3, 1, "oil", None, D("5.50"), None, "inactive", V),
        (4, 1, "salt", None, D("1.00"), None, "inactive", V),
    ],
    groupbuys=[
        (1, 1, 1, None, 10, _d(2000, 12, 1), _d(2001, 2, 1), "active", V),
        (2, 1, 1, None, 5, _d(2001, 1, 1), _d(2001, 3, 1), "active", V),
        (3, 1, 2, None, 3, _d(2000, 11, 1), _d(2001, 1, 1), "active", V),
        (4, 3, 2, None, 4, _d(2000, 1, 1), _d(2000, 2, 1), "completed", V),
    ],
    member_orders=[
        (1, 1, 2, 3, D("30.00"), "confirmed", V, V, V, None),
        (2, 1, 2, 2, D("20.00"), "pending", V, V, V, None),
        (3, 1, 3, 9, D("90.00"), "cancelled", V, V, V, None),
        (4, 3, 1, 1, D("10.00"), "pending", V, V, V, None),
        (5, 4, 3, 6, D("33.00"), "confirmed", V, V, V, None),
    ],
    payments=[
        (1, D("30.00"), "paid", None, V, V, V),
        (3, D("90.00"), "refunded", None, V, V, V),
        (4, D("10.00"), "failed", None, None, V, V),
        (5, D("33.00"), "paid", None, V, V, V),
    ],
    fulfillments=[(1, "preparing", None, None, None, V, V), (5, "delivered", None, None, _d(2000, 2, 10), V, V)],
)


@pytest.fixture(scope="module")
def db(spark):
    return database(spark, **ROWS)


def test_progress(db):
    got = {r.groupbuy_id: tuple(r)[3:] for r in member.groupbuy_progress(db).collect()}
    assert got == {
        1: (1, 5, 5, 50.0, False),
        2: (0, 0, 5, 0.0, False),
        3: (1, 1, 2, 33.33, False),
        4: (1, 6, 0, 150.0, True),
    }


def test_summary(db):
    got = {r.groupbuy_id: (r.order_count, r.total_amount, r.paid_amount, r.outstanding_amount) for r in organizer.groupbuy_summary(db).collect()}
    assert got == {
        1: (2, D("50.00"), D("30.00"), D("20.00")),
        2: (0, D("0.00"), D("0.00"), D("0.00")),
        3: (1, D("10.00"), D("0.00"), D("10.00")),
        4: (1, D("33.00"), D("33.00"), D("0.00")),
    }


def _keys(df):
    return sorted(r[0] for r in df.collect())


def test_filtered_reads(db):
    assert _keys(member.available_products(db)) == [1]
    assert _keys(admin.active_suppliers(db)) == [1]
    for df in (
        member.active_products(db),
        member.open_groupbuys(db, AS_OF),
        organizer.my_groupbuy_summary(db, 1),
        admin.active_members(db),
        admin.active_product_rows(db),
    ):
        assert _keys(df) == [1, 2]
    for df in (member.active_groupbuys(db), organizer.my_groupbuy_orders(db, 1), organizer.groupbuy_delete_candidates(db)):
        assert _keys(df) == [1, 2, 3]
    assert _keys(admin.inactive_suppliers(db)) == [2, 3]
    assert _keys(member.pending_orders(db)) == [2, 4]
    assert _keys(member.order_delete_candidates(db)) == [2, 4]
    assert _keys(admin.inactive_members(db)) == [3, 4]
    assert _keys(admin.inactive_products(db)) == [3, 4]


def test_order_detail_states(db):
    got = {r.order_id: (r.payment_status, r.fulfillment_status) for r in admin.order_detail(db).collect()}
    assert got == {1: ("paid", "preparing"), 2: (None, None), 3: ("refunded", None), 4: ("failed", None), 5: ("paid", "delivered")}


def test_deletes_requesting_every_key(spark):
    from fixtures import req

    reqs = []
    n = 0
    for entity, keys in (("member_order", 5), ("groupbuy", 4), ("member", 4), ("supplier", 3), ("product", 4)):
        for k in range(1, keys + 1):
            n += 1
            reqs.append(req(n, "delete", entity, k))
    db = database(spark, **ROWS, requests=reqs)

    def by_outcome(fn, key):
        out = {}
        for r in fn(db)[1].collect():
            out.setdefault(r.outcome, []).append(r[key])
        return {k: sorted(v) for k, v in out.items()}

    assert by_outcome(changes.delete_orders, "order_id") == {"deleted": [2], "referenced": [4], "wrong_status": [1, 3, 5]}
    assert by_outcome(changes.delete_groupbuys, "groupbuy_id") == {"deleted": [2], "referenced": [1, 3], "wrong_status": [4]}
    assert by_outcome(changes.delete_members, "member_id") == {"deleted": [4], "referenced": [3], "wrong_status": [1, 2]}
    assert by_outcome(changes.delete_suppliers, "supplier_id") == {"deleted": [3], "referenced": [2], "wrong_status": [1]}
    assert by_outcome(changes.delete_products, "product_id") == {"deleted": [4], "referenced": [3], "wrong_status": [1, 2]}
