"""Closing group-buys, erasing members, statements and load scripts; names, addresses and notes are made up."""

import os

import pytest

from cobuy import jobs
from cobuy.plans import statements
from cobuy.sources.schemas import ALL_TABLES, ENTITY_TABLES
from fixtures import BASE, D, JAN, T, database, frames, req

AT = T(2025, 6, 1)
END, LATER = T(2025, 5, 1), T(2025, 7, 1)
GROUPBUYS = [
    (1, 1, 1, "reached", 5, JAN, END, "active", JAN),
    (2, 1, 1, "missed", 5, JAN, END, "active", AT),  # saved at the very moment
    (3, 1, 1, "no orders", 1, JAN, END, "active", JAN),
    (4, 1, 1, "open", 5, JAN, T(2025, 6, 2), "active", JAN),
    (5, 1, 1, "done", 5, JAN, END, "completed", JAN),
    (6, 1, 1, "asks nothing", 0, JAN, END, "active", JAN),
]


def order(order_id, groupbuy_id, quantity, status, updated=JAN, member_id=1, note=None):
    return (order_id, groupbuy_id, member_id, quantity, D("9.50"), status, JAN, updated, updated, note)


def payment(order_id, amount, status, updated=JAN):
    return (order_id, D(amount), status, "card", None, updated, updated)


ORDERS = [
    order(1, 1, 5, "pending"), order(2, 1, 9, "cancelled"),
    order(3, 2, 4, "confirmed"), order(3, 2, 4, "confirmed"), order(4, 2, 9, "cancelled"), order(5, 2, 0, "pending"),
    order(5, 2, 7, "pending", LATER), order(6, 4, 1, "pending"), order(7, 5, 1, "pending"),
]
PAID = [payment(1, "9.50", "paid"), payment(3, "9.50", "paid"), payment(3, "9.50", "refunded", LATER), payment(4, "9.50", "paid"), payment(5, "1.00", "failed")]


@pytest.fixture()
def exports(spark, scratch_dir):
    """Writes tables as an export folder, the hand-made platform's where no rows are given."""

    def write(folder="exports", **rows):
        for name, df in frames(spark, **{**BASE, **rows}).items():
            df.write.parquet(f"{scratch_dir}/{folder}/{name}.parquet")
        return f"{scratch_dir}/{folder}"

    return write


def rewritten(spark, source, tables, folder):
    """An export folder with some tables taken from a job's output."""
    for name in ALL_TABLES:
        path = f"{tables}/{name}" if os.path.exists(f"{tables}/{name}") else f"{source}/{name}.parquet"
        spark.read.parquet(path).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_groupbuys_close_once(spark, scratch_dir, exports):
    source, out = exports(groupbuys=GROUPBUYS, member_orders=ORDERS, payments=PAID), f"{scratch_dir}/out"
    got = {tuple(r) for r in jobs.close_groupbuys(spark, source, AT, out).collect()}
    assert got == {
        (1, 1, "completed", "pending", D("0.00")),
        (3, 2, "cancelled", "cancelled", D("9.50")),
        (5, 2, "cancelled", "cancelled", D("0.00")),
    }
    groupbuys = spark.read.parquet(f"{out}/tables/groupbuys").where(f"updated_ts = timestamp_ntz'{AT}'").collect()
    assert {(r.groupbuy_id, r.status, r.title) for r in groupbuys} == {
        (1, "completed", "reached"), (2, "cancelled", "missed"), (3, "cancelled", "no orders"), (6, "completed", "asks nothing")
    }
    orders = spark.read.parquet(f"{out}/tables/member_orders")
    assert orders.count() == len(ORDERS) + 2
    assert orders.where("order_id = 5").count() == 3  # the version saved later stays
    again = jobs.close_groupbuys(spark, rewritten(spark, source, f"{out}/tables", f"{scratch_dir}/next"), AT)
    assert again.count() == 0


def test_erased_members_keep_their_rows(spark, scratch_dir, exports):
    members = [
        (1, "Ann", None, "inactive", JAN, JAN), (1, "Ann", None, "inactive", JAN, JAN), (1, None, None, "inactive", JAN, T(2025, 2, 1)),
        (2, "", None, "inactive", JAN, JAN), (3, "Cy", "cy@example.test", "inactive", JAN, JAN), (4, "Di", None, "active", JAN, JAN),
    ]
    orders = [order(1, 1, 1, "pending", note="ring twice"), order(2, 1, 1, "pending", member_id=4, note="door"), order(3, 1, 1, "pending", member_id=2)]
    asked = [req(n, "delete", "member", n) for n in (1, 2, 3, 4)]
    source, out = exports(members=members, member_orders=orders, groupbuys=[(1, 1, 9, None, 5, JAN, END, "active", JAN)], requests=asked), f"{scratch_dir}/out"
    assert {tuple(r) for r in jobs.erase_members(spark, source, out).collect()} == {(1, 2, 1), (2, 1, 0)}
    after = spark.read.parquet(f"{out}/tables/members")
    assert after.columns == ALL_TABLES["members"].columns
    assert sorted((r.member_id, r.member_name, r.email) for r in after.where("member_id > 2").collect()) == [(3, "Cy", "cy@example.test"), (4, "Di", None)]
    assert after.where("member_id <= 2 AND member_name IS NULL AND email IS NULL").count() == 4
    notes = spark.read.parquet(f"{out}/tables/member_orders").collect()
    assert {(r.order_id, r.note) for r in notes} == {(1, None), (2, "door"), (3, None)}
    again = jobs.erase_members(spark, rewritten(spark, source, f"{out}/tables", f"{scratch_dir}/next"))
    assert {tuple(r) for r in again.collect()} == {(1, 0, 0), (2, 0, 0)}


def test_statements_carry_balances_over_empty_months(spark):
    groupbuys = [(1, 1, 1, None, 5, JAN, END, "active", JAN), (2, 1, 2, None, 5, JAN, END, "cancelled", JAN)]
    orders = [order(1, 1, 1, "pending"), order(2, 1, 1, "cancelled"), order(3, 2, 1, "pending"), order(4, 99, 1, "pending")]
    paid = [
        payment(1, "10.00", "paid", T(2025, 1, 5)), payment(1, "10.00", "paid", T(2025, 1, 5)), payment(1, "12.00", "refunded", T(2025, 3, 5)),
        payment(2, "5.00", "pending", T(2025, 1, 6)), payment(3, "7.00", "paid", T(2025, 3, 31, 23, 59)),
        payment(4, "1.00", "paid", T(2025, 9, 1)), payment(5, "1.00", "paid", T(2025, 9, 1)),
    ]
    db = database(spark, **{**BASE, "groupbuys": groupbuys, "member_orders": orders, "payments": paid})
    got = [(r.organizer_id, r.month.month, *map(float, r[2:])) for r in statements.organizer_statements(db).orderBy("organizer_id", "month").collect()]
    assert got == [(1, 1, 0, 10, 0, 10), (1, 2, 10, 0, 0, 10), (1, 3, 10, 0, 12, -2), (2, 3, 0, 7, 0, 7)]
    empty = database(spark, **{**BASE, "payments": []})
    assert statements.organizer_statements(empty).count() == 0


def test_scripts_insert_every_listed_row_once(spark, scratch_dir, exports, monkeypatch):
    odd_text = " it's\\ a\nb\r\0 😀 "
    members = [(1, odd_text, None, "active", JAN, T(2025, 1, 1, 2, 3, 4, 50)), *[(n, "x", "", "active", JAN, JAN) for n in range(2, 30)]]
    monkeypatch.setattr("cobuy.sources.scripts.STATEMENT_BYTES", 300)
    rows = jobs.export_load_script(spark, exports(members=members), f"{scratch_dir}/out").collect()
    texts = {(r.table_name, r.key_value): r.row_values for r in rows}
    assert len(texts) == len(rows)
    assert texts["members", 1] == "(1,' it\\'s\\\\ a\\nb\\r\\0 😀 ',NULL,'active','2025-01-01 00:00:00.000000','2025-01-01 02:03:04.000050')"
    assert texts["products", 1] == "(1,1,'tea','drink',10.00,NULL,'active','2025-01-01 00:00:00.000000')"
    folders = sorted(os.listdir(f"{scratch_dir}/out/scripts"))
    assert folders == [f"{n:02}_{name}" for n, name in enumerate(ENTITY_TABLES, 1)]
    for folder in folders:
        name = folder[3:]
        script = "\n".join(r.value for r in spark.read.text(f"{scratch_dir}/out/scripts/{folder}", wholetext=True).collect())
        statements = [s for s in script.split(";\n") if s]
        inserted = [row for s in statements for row in s.removeprefix(f"INSERT INTO {name} VALUES\n").split(",\n")]
        assert sorted(inserted) == sorted(text for (table, _), text in texts.items() if table == name)
        assert all(len(s) < 400 for s in statements)
