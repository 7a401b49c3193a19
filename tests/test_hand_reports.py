"""Reports over a small platform, with values worked out by hand; all rows are made up."""

import datetime as dt

import pytest

from cobuy.plans import history, reports
from fixtures import BASE, D, FULFILLMENTS, GROUPBUYS, JAN, ORDERS, T, database

FEB, EVE = T(2025, 2, 1), T(2024, 12, 31)


def order(order_id, groupbuy_id, member_id, quantity, amount, status, placed, updated=None):
    return (order_id, groupbuy_id, member_id, quantity, D(amount), status, placed, updated or placed, updated or placed, None)


def payment(order_id, amount, status):
    return (order_id, D(amount), status, "card", None, FEB, FEB)


ROWS = {
    **BASE,
    # No product 99 and no member 77.
    "groupbuys": [*GROUPBUYS, (4, 99, 77, None, 1, JAN, FEB, "cancelled", JAN)],
    "member_orders": [
        *ORDERS,
        order(1, 1, 2, 3, "30.00", "pending", T(2025, 1, 2), T(2025, 1, 9)),
        order(4, 2, 2, 4, "40.00", "pending", T(2025, 1, 6)), order(4, 2, 2, 4, "40.00", "cancelled", T(2025, 1, 6), T(2025, 1, 7)),
        order(5, 2, 2, 5, "50.00", "confirmed", FEB), order(6, 4, 1, 1, "1.00", "pending", EVE), order(7, 98, 1, 1, "2.00", "confirmed", FEB),
    ],
    "payments": [payment(2, "20.00", "paid"), payment(3, "10.00", "failed"), payment(4, "40.00", "paid"), payment(5, "49.00", "paid"), payment(9, "1.00", "paid")],
    "fulfillments": [*FULFILLMENTS, (5, "delivered", None, None, FEB, FEB, FEB)],
}
DAY = dt.date
EXPECTED = {
    "organizer_totals": {(1, "Ann", 2, 0, 2, 50, 20), (2, "小美 ", 1, 1, 2, 60, 49), (77, None, 1, 1, 1, 1, 0)},
    "groupbuy_settlement": {
        (1, 1, "active", 10, 5, "missed", 20, 20), (2, 2, "completed", 5, 6, "reached", 49, 0), (3, 1, "active", 4, 0, "missed", 0, 0)
    },
    "payment_reconciliation": {
        (4, "paid_but_cancelled", "cancelled", 40, "paid", 40), (5, "amount_mismatch", "confirmed", 50, "paid", 49),
        (7, "confirmed_unpaid", "confirmed", 2, None, None), (9, "payment_without_order", None, None, "paid", 1),
    },
    "fulfillment_backlog": {(1, "S1", 1, 2, T(2025, 1, 3))},
    "supplier_sales": {(1, DAY(2025, 1, 1), 3, 6, 60), (1, DAY(2025, 2, 1), 1, 5, 50)},
    "category_sales": {("drink", DAY(2025, 1, 1), 3, 6, 60, 2), ("drink", DAY(2025, 2, 1), 1, 5, 50, 1)},
    "product_demand": {(1, "tea", 2, 4, 11, 2), (3, "oil", 1, 0, 0, 0), (99, None, 1, 1, 1, 1)},
    "member_activity": {(1, 4, 33, 4, 2, EVE, FEB), (2, 2, 80, 2, 1, T(2025, 1, 2), FEB), (3, 0, 0, 0, 0, None, None), (4, 0, 0, 0, 0, None, None)},
    "orders_outside_window": {(5, 2, FEB, JAN, FEB, "after", "confirmed"), (6, 4, EVE, JAN, FEB, "before", "pending")},
    "daily_order_volume": {
        (DAY(2024, 12, 31), 1, 1, 1, 1), (DAY(2025, 1, 2), 1, 1, 3, 30), (DAY(2025, 1, 3), 1, 1, 2, 20), (DAY(2025, 1, 5), 1, 1, 1, 10),
        (DAY(2025, 1, 6), 1, 0, 0, 0), (DAY(2025, 2, 1), 2, 2, 6, 52),
    },
    "order_funnel": {(1, 1, 1, 0, 1, 0), (2, 1, 1, 1, 2, 1), (3, 0, 0, 0, 0, 0), (4, 1, 0, 0, 0, 0)},
    "order_status_transitions": {
        (None, "pending", 5, 5), (None, "confirmed", 2, 2), ("pending", "pending", 1, 1), ("pending", "confirmed", 1, 1), ("pending", "cancelled", 1, 1)
    },
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, name):
    report = getattr(history if name == "order_status_transitions" else reports, name)
    moment = [T(2026, 12, 15)] if name == "groupbuy_settlement" else []
    got = report(database(spark, **ROWS), *moment).collect()
    assert len(got) == len(EXPECTED[name])
    assert {tuple(row) for row in got} == EXPECTED[name]
