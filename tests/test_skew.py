"""Skewed input: one group-buy holds a large share of all orders; results match a brute force."""

import datetime as dt
import random
from decimal import Decimal

from cobuy.plans import history, member
from fixtures import database

T0 = dt.datetime(2025, 1, 1)


def _rows(seed=11, n=3000):
    rnd = random.Random(seed)
    groupbuys = [
        (g, 1, 1 + g % 7, None, rnd.choice([5, 50, 400, 2500]), T0, T0 + dt.timedelta(days=60), "active", T0)
        for g in range(1, 21)
    ]
    orders = []
    for oid in range(1, n + 1):
        g = 1 if rnd.random() < 0.4 else rnd.randint(2, 25)  # ids above 20 have no group-buy
        # Many orders share a minute (and some the exact timestamp), so ties are broken by order_id.
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 300), seconds=rnd.choice([0, 0, 7, 30]))
        q = rnd.randint(1, 9)
        first = (oid, g, rnd.randint(1, 40), q, Decimal(q), "pending", ts, ts, ts, None)
        orders.append(first)
        if rnd.random() < 0.3:
            status = rnd.choice(["confirmed", "cancelled"])
            later = ts + dt.timedelta(hours=1)
            orders.append((oid, g, first[2], q, Decimal(q), status, ts, later, later, None))
            if rnd.random() < 0.5:
                orders.append((oid, g, first[2], q, Decimal(q), status, ts, later, later, None))  # re-delivery
    return groupbuys, orders


def _brute(groupbuys, orders):
    current = {}
    for r in orders:
        if r[0] not in current or r[7] > current[r[0]][7]:
            current[r[0]] = r
    targets = {g[0]: g[4] for g in groupbuys}
    live = sorted((r for r in current.values() if r[5] != "cancelled" and r[1] in targets), key=lambda r: (r[6], r[0]))
    progress, reached = {}, {}
    for g in targets:
        progress[g] = (0, set())
    for pos_map in [dict()]:
        for r in live:
            qty, buyers = progress[r[1]]
            progress[r[1]] = (qty + r[3], buyers | {r[2]})
            pos_map[r[1]] = pos_map.get(r[1], 0) + 1
            if r[1] not in reached and progress[r[1]][0] >= targets[r[1]]:
                reached[r[1]] = (r[0], pos_map[r[1]])
    return {g: (len(b), q) for g, (q, b) in progress.items()}, reached


def test_progress_and_reaching_order_under_skew(spark):
    groupbuys, orders = _rows()
    db = database(spark, groupbuys=groupbuys, member_orders=orders)
    want_progress, want_reached = _brute(groupbuys, orders)
    got = {r.groupbuy_id: (r.participant_count, r.ordered_qty) for r in member.groupbuy_progress(db).collect()}
    assert got == want_progress
    reached = {r.groupbuy_id: (r.reached_order_id, r.orders_to_reach) for r in history.target_reached_time(db).collect()}
    assert reached == want_reached
    assert 1 in reached
