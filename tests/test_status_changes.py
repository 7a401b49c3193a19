"""Status changes judged in order; the rows are made up."""

import random

from cobuy.plans import status_changes
from cobuy.plans.database import Database
from cobuy.sources.schemas import STATUS_CHANGES
from fixtures import BASE, T, database


def asked(spark, rows):
    return spark.createDataFrame(rows, STATUS_CHANGES).repartition(3)


CHANGES = [
    (1, "member_order", 1, "confirmed", 1, T(2025, 2, 1)),
    (2, "member_order", 1, "pending", 1, T(2025, 2, 2)),
    (3, "member_order", 1, "cancelled", None, T(2025, 2, 3)),
    (4, "member_order", 1, "confirmed", 1, T(2025, 2, 4)),
    (5, "member_order", 2, "cancelled", 1, T(2025, 1, 4)),  # as old as the current version
    (6, "groupbuy", 1, "Completed", 1, T(2025, 3, 1)),
    (7, "groupbuy", 1, "completed", 1, T(2025, 3, 1)),
    (8, "groupbuy", 1, "cancelled", 1, T(2025, 3, 1)),  # same moment as the change applied before it
    (9, "member", 99, "inactive", 1, T(2025, 3, 1)),
    (10, "member", None, "inactive", 1, T(2025, 3, 1)),
    (11, "payment", 1, "paid", 1, T(2025, 3, 1)),
    (12, "supplier", 1, None, 1, T(2025, 3, 1)),
    (13, "supplier", 2, "active", 1, T(2025, 3, 2)),
    (13, "supplier", 2, "active", 1, T(2025, 3, 2)),
    (14, "product", 1, "active", 1, T(2025, 3, 1)),
]
OUTCOMES = {
    1: ("pending", "applied"), 2: ("confirmed", "not_allowed"), 3: ("confirmed", "applied"), 4: ("cancelled", "not_allowed"),
    5: ("confirmed", "superseded"), 6: ("active", "not_allowed"), 7: ("active", "applied"), 8: ("completed", "superseded"),
    9: (None, "not_found"), 10: (None, "invalid_value"), 11: (None, "invalid_value"), 12: (None, "invalid_value"),
    13: ("inactive", "applied"), 14: ("active", "not_allowed"),
}


def test_each_change_meets_what_its_predecessors_left(spark):
    got = status_changes.judge_changes(database(spark, **BASE), asked(spark, CHANGES)).collect()
    assert len(got) == len(OUTCOMES)
    assert {r.change_id: (r.from_status, r.outcome) for r in got} == OUTCOMES


def test_replay_applies_nothing(spark):
    db, changes = database(spark, **BASE), asked(spark, CHANGES)
    judged = status_changes.judge_changes(db, changes).checkpoint()
    tables = {t: status_changes.next_table(db, t, judged) for t in ("members", "suppliers", "products", "groupbuys", "member_orders")}
    (order,) = tables["member_orders"].where("order_id = 1").collect()
    assert (order.status, order.updated_ts, order.quantity) == ("cancelled", T(2025, 2, 3), 3)
    assert all(tables[t].count() == db.current(t).count() for t in tables)
    after = Database(history={**db.history, **tables})
    assert status_changes.judge_changes(after, changes).where("outcome = 'applied'").count() == 0


def test_much_changed_key_crosses_batches(spark):
    rng = random.Random(2)
    rows = [(i, "member", 1, rng.choice(["active", "inactive"]), 1, T(2025, 3, 1 + i // 100, i // 5 % 20)) for i in range(1500)]
    status, updated, expected = "active", T(2025, 1, 1), {}
    for i, _, _, new, _, at in sorted(rows, key=lambda r: (r[5], r[0])):
        outcome = "superseded" if at <= updated else "not_allowed" if new == status else "applied"
        expected[i] = (status, outcome)
        if outcome == "applied":
            status, updated = new, at
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = status_changes.judge_changes(database(spark, **BASE), asked(spark, rows)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.change_id: (r.from_status, r.outcome) for r in got} == expected
