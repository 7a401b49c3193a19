"""Retention, late arrivals and delivery times with values worked out by hand; the rows are made up."""

import datetime as dt

from cobuy.plans.reports import organizer_delivery_time
from cobuy.plans.retention import member_retention
from cobuy.sources.arrivals import late_arrival_report
from fixtures import BASE, D, T, database


def order(order_id, member_id, at, status="pending", groupbuy_id=1, updated=None, arrived=None):
    return (order_id, groupbuy_id, member_id, 1, D("1.00"), status, at, updated or at, arrived or at, None)


def test_cohorts_have_every_month(spark):
    orders = [
        order(1, 1, T(2025, 1, 5)), order(2, 2, T(2025, 1, 31, 23)), order(3, 2, T(2025, 3, 1)), order(4, 2, T(2025, 3, 9)),
        order(5, 3, T(2025, 3, 2)), order(6, 3, T(2025, 1, 2), "cancelled"), order(7, 404, T(2025, 4, 1), "cancelled"),
    ]
    got = sorted(map(tuple, member_retention(database(spark, **{**BASE, "member_orders": orders})).collect()))
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    assert got == [(jan, jan, 0, 2, 2, 1.0), (jan, feb, 1, 2, 0, 0.0), (jan, mar, 2, 2, 1, 0.5), (mar, mar, 0, 1, 1, 1.0)]
    assert member_retention(database(spark)).count() == 0


def test_late_rows_follow_a_later_version(spark):
    at = lambda day: T(2025, 1, day)
    orders = [
        order(1, 1, at(1), updated=at(1), arrived=at(5)),  # late: the version of day 2 came first
        order(1, 1, at(1), updated=at(2), arrived=at(3)),
        order(1, 1, at(1), updated=at(2), arrived=at(3)),
        order(1, 1, at(1), updated=at(3), arrived=at(3)),  # came together with the version before it
        order(2, 1, at(1), updated=at(1), arrived=at(5)),
    ]
    got = late_arrival_report(database(spark, member_orders=orders)).collect()
    assert sorted(map(tuple, got)) == [("member_orders", dt.date(2025, 1, 3), 2, 0), ("member_orders", dt.date(2025, 1, 5), 2, 1)]


def test_delivery_within_a_week_of_the_end(spark):
    end = T(2025, 2, 1)  # of group-buy 2, run by member 2
    orders = [order(i, 1, T(2025, 1, 5), "cancelled" if i == 6 else "confirmed", 1 if i == 7 else 2) for i in range(1, 8)]
    payments = [(i, D("1.00"), "refunded" if i == 5 else "paid", None, end, end, end) for i in range(1, 8)]
    delivered = {1: T(2025, 1, 20), 2: T(2025, 2, 8), 3: T(2025, 2, 8, 0, 0, 1), 5: end, 6: end, 7: end}
    sent = [(i, "delivered", None, None, t, end, end) for i, t in delivered.items()]
    rows = {**BASE, "member_orders": orders, "payments": payments, "fulfillments": sent}
    assert [tuple(r) for r in organizer_delivery_time(database(spark, **rows), T(2025, 3, 1)).collect()] == [(2, 4, 2, 0.5)]
