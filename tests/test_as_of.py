"""As-of join against a search through all versions; the rows are made up."""

import datetime as dt
import random

import pytest

from cobuy.operators.as_of import join_as_of
from cobuy.plans.pricing import groupbuy_price_tiers
from fixtures import BASE, D, T, database


@pytest.mark.parametrize("days", [1, 7, 4000])
def test_every_event_gets_the_latest_version(spark, days):
    rng = random.Random(days)
    moment = lambda: T(2025, 1, 1) + dt.timedelta(hours=rng.randrange(2000))
    versions = list({(k, t): (k, t, f"v{i}" if i % 7 else None) for i in range(300) for k, t in [(rng.choice([1, 1, 1, 2, 3, None]), moment())]}.values())
    events = [(i // 2, rng.choice([1, 1, 1, 1, 2, 4, None]), moment() if rng.random() < 0.95 else None) for i in range(900)]
    events += [(5000, k, t) for k, t, _ in versions[:40]]
    got = join_as_of(
        spark.createDataFrame(events, "version long, k long, at timestamp_ntz"), spark.createDataFrame(versions, "k long, time timestamp_ntz, name string"),
        "k", "at", "time", ["name"], days,
    )
    expected = []
    for n, k, t in events:
        known = [(vt, name) for vk, vt, name in versions if None not in (k, t, vk) and vk == k and vt <= t]
        expected.append((n, k, t, max(known, key=lambda v: v[0])[1] if known else None))
    as_key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=as_key) == sorted(expected, key=as_key)


def test_price_tiers_use_the_price_at_order_time(spark):
    rows = dict(BASE)
    rows["products"] = BASE["products"] + [(1, 1, "tea", "drink", D("40.00"), None, "active", T(2025, 1, 3))]
    rows["member_orders"] = BASE["member_orders"] + [
        (7, 1, 1, 4, D("0.00"), "cancelled", T(2025, 1, 9), T(2025, 1, 9), T(2025, 1, 9), None),
        (8, 3, 1, 2, D("11.00"), "pending", T(2024, 12, 31), T(2025, 1, 9), T(2025, 1, 9), None),
        (9, 404, 1, 2, D("11.00"), "pending", T(2025, 1, 9), T(2025, 1, 9), T(2025, 1, 9), None),
    ]
    got = sorted(map(tuple, groupbuy_price_tiers(database(spark, **rows)).collect()))
    assert got == [
        (1, 1, 2, 0, 5, D("50.00"), D("110.00"), 10.0, 22.0, 50 / 110),  # 3 units at 10, then 2 at 40
        (2, 1, 1, 0, 1, D("10.00"), D("40.00"), 10.0, 40.0, 0.25),
        (3, 3, 0, 1, 0, D("0.00"), D("0.00"), None, None, None),  # ordered before the first price
    ]
