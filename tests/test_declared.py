"""Loading into declared tables: what is set aside, and why. The rows are made up."""

from cobuy import jobs
from cobuy.operators.versions import rows_as_of
from cobuy.sources import declared, periods
from cobuy.sources.exports import read_export
from cobuy.sources.schemas import ENTITY_TABLES
from fixtures import BASE, D, T, database

JAN = T(2025, 1, 1)


def order(order_id, groupbuy_id, member_id):
    return (order_id, groupbuy_id, member_id, 1, D("1.00"), "pending", JAN, JAN, JAN, None)


def broken_rows():
    rows = dict(BASE)
    rows["products"] = BASE["products"] + [(9, 404, "ghost", None, D("1.00"), None, "active", JAN)]
    rows["groupbuys"] = BASE["groupbuys"] + [
        (7, 9, 1, None, 5, JAN, T(2025, 2, 1), "active", JAN),  # its product is set aside
        (8, 9, 404, None, 5, JAN, T(2025, 2, 1), "active", JAN),  # so is this one's, but its organizer doesn't exist
        (9, 9, 1, None, 5, JAN, T(2025, 2, 1), "active", JAN), (9, 1, 1, None, 5, JAN, T(2025, 2, 1), "active", T(2025, 1, 2)),  # mended later
    ]
    rows["member_orders"] = BASE["member_orders"] + [order(70, 7, 1), order(71, 404, 1), order(90, 9, 1)]
    rows["payments"] = BASE["payments"] + [(i, D("1.00"), "paid", None, JAN, JAN, JAN) for i in (70, 404, 90)]
    return rows


def test_rows_set_aside_take_their_children_with_them(spark, scratch_dir):
    for _ in range(2):  # a second run replaces the first
        report = declared.load_declared_tables(database(spark, **broken_rows()), scratch_dir).collect()
    assert {r.table_name: tuple(r)[1:] for r in report} == {
        "members": (4, 4, 0, 0), "suppliers": (3, 3, 0, 0), "products": (5, 4, 1, 0), "groupbuys": (6, 4, 1, 1),
        "member_orders": (6, 4, 1, 1), "payments": (4, 2, 1, 1), "fulfillments": (1, 1, 0, 0),
    }
    aside = spark.read.parquet(f"{scratch_dir}/set_aside/groupbuys").collect()
    assert {r.groupbuy_id: r.reason for r in aside} == {7: "cascaded", 8: "orphan"}


def test_declared_tables_keep_their_types_and_resolve(spark, odd, scratch_dir):
    jobs.load_declared_tables(spark, odd, scratch_dir)
    tables = {n: spark.read.parquet(f"{scratch_dir}/tables/{n}") for n in ENTITY_TABLES}
    for name, spec in ENTITY_TABLES.items():
        assert tables[name].schema == spec.schema
        for column, parent in spec.references:
            key = ENTITY_TABLES[parent].key
            assert tables[name].join(tables[parent], tables[name][column] == tables[parent][key], "left_anti").where(f"{column} IS NOT NULL").isEmpty()


def test_history_tables_answer_for_any_moment(spark, odd, scratch_dir):
    for _ in range(2):
        periods.build_history_tables(jobs._db(spark, odd), scratch_dir)
    history = spark.read.parquet(f"{scratch_dir}/member_orders")
    for at in ("2026-01-01 00:00:00", "2025-03-07 12:00:00"):
        got, expected = periods.valid_at(history, at), rows_as_of(read_export(spark, odd, "member_orders"), "order_id", at)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty() and not got.isEmpty()
    assert history.where("valid_to IS NULL").count() == history.select("order_id").distinct().count()


def test_periods_follow_one_another(spark):
    rows = sorted(periods.with_periods(database(spark, **BASE).history["groupbuys"], "groupbuy_id").collect())
    assert [(r.groupbuy_id, r.version, r.valid_from, r.valid_to) for r in rows if r.groupbuy_id == 2] == [(2, 1, JAN, T(2025, 2, 2)), (2, 2, T(2025, 2, 2), None)]
