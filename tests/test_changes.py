from pyspark.sql import functions as F

from cobuy.plans import changes
from fixtures import BASE, D, T, database, req


def outcomes(df, key):
    return {r["request_id"]: (r[key], r["outcome"]) for r in df.collect()}


# Submissions below are made up for the test.
ORDER_REQUESTS = [
    req(1, "create", "member_order", 100, 1, 1, quantity=2, amount=D("20.00"), status="pending"),
    req(1, "create", "member_order", 100, 1, 1, quantity=2, amount=D("20.00"), status="pending"),  # re-sent
    req(2, "create", "member_order", 101, 1, 1, quantity=0, amount=D("0.00"), status="pending"),
    req(3, "create", "member_order", 1, 1, 1, quantity=1, amount=D("1.00"), status="pending"),
    req(4, "create", "member_order", 102, 1, 1, quantity=1, amount=D("1.00"), status="pending"),
    req(5, "create", "member_order", 102, 1, 1, quantity=1, amount=D("1.00"), status="pending"),
    req(6, "create", "member_order", 103, 1, 1, quantity=1, amount=D("1.00"), status="confirmed"),
    req(7, "create", "member_order", 104, 2, 1, quantity=1, amount=D("1.00"), status="pending"),
    req(8, "create", "member_order", 105, 1, 2, quantity=1, amount=D("1.00"), status="pending", requested_ts=T(2025, 7, 1)),
    req(9, "create", "member_order", 106, 99, 1, quantity=1, amount=D("1.00"), status="pending"),
    req(10, "create", "member_order", None, 1, 1, quantity=1, amount=D("1.00"), status="pending"),
    req(11, "create", "member_order", 107, 1, 2, quantity=1, amount=D("-1.00"), status="pending"),
    req(12, "create", "member_order", 108, 1, 2, quantity=1, amount=D("5.00"), status="pending", requested_ts=T(2025, 5, 1)),
]


def test_create_orders_rules_in_order(spark):
    db = database(spark, **BASE, requests=ORDER_REQUESTS)
    nxt, out = changes.create_orders(db)
    got = outcomes(out, "order_id")
    assert got == {
        1: (100, "accepted"),
        2: (101, "invalid_value"),
        3: (1, "duplicate_key"),
        4: (102, "duplicate_key"),
        5: (102, "duplicate_key"),
        6: (103, "wrong_status"),
        7: (104, "parent_not_eligible"),  # group-buy 2 ended before the request
        8: (105, "parent_not_eligible"),  # buyer 2 was inactive by then
        9: (106, "parent_not_eligible"),  # no such group-buy
        10: (None, "invalid_value"),
        11: (107, "invalid_value"),
        12: (108, "accepted"),  # buyer 2 was still active on May 1st
    }
    rows = {r.order_id: r for r in nxt.collect()}
    assert set(rows) == {1, 2, 3, 100, 108}
    assert rows[100].status == "pending" and rows[100].order_ts == T(2025, 3, 1)
    # Replaying the batch on the next table accepts nothing.
    again = database(spark, **{**BASE, "member_orders": [tuple(r) for r in nxt.collect()]}, requests=ORDER_REQUESTS)
    _, out2 = changes.create_orders(again)
    assert out2.filter(F.col("outcome") == "accepted").count() == 0


def test_create_orders_empty_batch(spark):
    db = database(spark, **BASE, requests=[])
    nxt, out = changes.create_orders(db)
    assert out.count() == 0
    assert nxt.count() == 3


def test_create_members_blank_names_and_repeats(spark):
    reqs = [
        req(1, "create", "member", 10, name="Eve", status="active"),
        req(2, "create", "member", 11, name="　 ", status="active"),  # only white space
        req(3, "create", "member", 12, name=None, status="active"),
        req(4, "create", "member", 1, name="Ann again", status="active"),
        req(5, "create", "member", 13, name="Fay", status="inactive"),
        req(6, "create", "member", 14, name="Gus", status=None),
    ]
    db = database(spark, **BASE, requests=reqs)
    nxt, out = changes.create_members(db)
    assert outcomes(out, "member_id") == {
        1: (10, "accepted"),
        2: (11, "invalid_value"),
        3: (12, "invalid_value"),
        4: (1, "duplicate_key"),
        5: (13, "wrong_status"),
        6: (14, "invalid_value"),
    }
    assert nxt.count() == 5


def test_create_groupbuys_checks_product_supplier_and_organizer(spark):
    reqs = [
        req(1, "create", "groupbuy", 50, 1, 1, name="ok", target_qty=5, start_ts=T(2025, 3, 1), end_ts=T(2025, 4, 1), status="active"),
        req(2, "create", "groupbuy", 51, 2, 1, target_qty=5, start_ts=T(2025, 3, 1), end_ts=T(2025, 4, 1), status="active"),
        req(3, "create", "groupbuy", 52, 3, 1, target_qty=5, start_ts=T(2025, 3, 1), end_ts=T(2025, 4, 1), status="active"),
        req(4, "create", "groupbuy", 53, 1, 3, target_qty=5, start_ts=T(2025, 3, 1), end_ts=T(2025, 4, 1), status="active"),
        req(5, "create", "groupbuy", 54, 1, 1, target_qty=5, start_ts=T(2025, 4, 1), end_ts=T(2025, 4, 1), status="active"),
        req(6, "create", "groupbuy", 55, 1, 1, target_qty=0, start_ts=T(2025, 3, 1), end_ts=T(2025, 4, 1), status="active"),
        req(7, "create", "groupbuy", 56, 1, 1, target_qty=5, start_ts=T(2025, 3, 1), end_ts=T(2025, 4, 1), status="pending"),
    ]
    db = database(spark, **BASE, requests=reqs)
    _, out = changes.create_groupbuys(db)
    assert {k: v[1] for k, v in outcomes(out, "groupbuy_id").items()} == {
        1: "accepted",
        2: "parent_not_eligible",  # supplier 2 inactive
        3: "parent_not_eligible",  # product 3 inactive
        4: "parent_not_eligible",  # organizer 3 inactive
        5: "invalid_value",
        6: "invalid_value",
        7: "wrong_status",
    }


def test_create_products_negative_price_and_inactive_supplier(spark):
    reqs = [
        req(1, "create", "product", 9, 1, name="jam", unit_price=D("3.00"), status="active"),
        req(2, "create", "product", 10, 1, name="jam", unit_price=D("-3.00"), status="active"),
        req(3, "create", "product", 11, 2, name="jam", unit_price=D("3.00"), status="active"),
        req(4, "create", "product", 12, 77, name="jam", unit_price=D("3.00"), status="active"),
    ]
    _, out = changes.create_products(database(spark, **BASE, requests=reqs))
    assert {k: v[1] for k, v in outcomes(out, "product_id").items()} == {
        1: "accepted",
        2: "invalid_value",
        3: "parent_not_eligible",
        4: "parent_not_eligible",
    }


def test_deletes_follow_rule_order_and_do_not_cascade(spark):
    reqs = [
        req(1, "delete", "member_order", 1),
        req(2, "delete", "member_order", 1),
        req(3, "delete", "member_order", 2),
        req(4, "delete", "member_order", 3),
        req(5, "delete", "member_order", 999),
        req(6, "delete", "member_order", None),
        req(7, "delete", "member", 3),
        req(8, "delete", "member", 4),
        req(9, "delete", "member", 1),
        req(10, "delete", "supplier", 2),
        req(11, "delete", "supplier", 3),
        req(12, "delete", "product", 3),
        req(13, "delete", "product", 4),
        req(14, "delete", "groupbuy", 3),
        req(15, "delete", "groupbuy", 1),
    ]
    db = database(spark, **BASE, requests=reqs)
    nxt, out = changes.delete_orders(db)
    assert {r.order_id: r.outcome for r in out.collect()} == {
        1: "deleted",
        2: "wrong_status",
        3: "referenced",
        999: "not_found",
    }
    assert sorted(r.order_id for r in nxt.collect()) == [2, 3]
    _, m = changes.delete_members(db)
    assert {r.member_id: r.outcome for r in m.collect()} == {3: "deleted", 4: "deleted", 1: "wrong_status"}
    _, s = changes.delete_suppliers(db)
    assert {r.supplier_id: r.outcome for r in s.collect()} == {2: "referenced", 3: "deleted"}
    _, p = changes.delete_products(db)
    assert {r.product_id: r.outcome for r in p.collect()} == {3: "referenced", 4: "deleted"}
    _, g = changes.delete_groupbuys(db)
    assert {r.groupbuy_id: r.outcome for r in g.collect()} == {3: "deleted", 1: "referenced"}
    # Replaying the deletes on the next table deletes nothing more.
    again = database(spark, **{**BASE, "member_orders": [tuple(r) for r in nxt.collect()]}, requests=reqs)
    _, out2 = changes.delete_orders(again)
    assert out2.filter(F.col("outcome") == "deleted").count() == 0


def test_apply_request_log_is_the_union_of_the_ten_jobs(spark):
    reqs = ORDER_REQUESTS + [
        req(100, "delete", "member_order", 1),
        req(101, "create", "member", 10, name="Eve", status="active"),
        req(102, "delete", "member", 3),
        req(103, "update", "member", 3),
    ]
    db = database(spark, **BASE, requests=reqs)
    tables, outs = changes.apply_request_log(db)
    summary = {(r.op, r.entity, r.outcome): r.requests for r in changes.outcome_summary(outs).collect()}
    assert summary[("create", "member_order", "accepted")] == 2
    assert summary[("delete", "member_order", "deleted")] == 1
    assert summary[("create", "member", "accepted")] == 1
    assert summary[("delete", "member", "deleted")] == 1
    assert not any(k[0] == "update" for k in summary)
    assert sum(v for k, v in summary.items() if k[0] == "create") == 12 + 1
    orders = sorted(r.order_id for r in tables["member_orders"].collect())
    assert orders == [2, 3, 100, 108]
    members = sorted(r.member_id for r in tables["members"].collect())
    assert members == [1, 2, 4, 10]
