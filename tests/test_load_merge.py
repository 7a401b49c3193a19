import datetime as dt

from pyspark.sql import functions as F

from cobuy.operators.merge import merge_latest, split_by_arrival
from cobuy.operators.versions import current_rows
from cobuy.sources import incremental, load
from cobuy.sources.exports import read_export
from fixtures import BASE, D, T, database


def test_audit_counts_repeats_versions_and_orphans(spark, scratch_dir):
    rows = dict(BASE)
    rows["products"] = BASE["products"] + [(5, 42, "ghost", None, D("1.00"), None, "active", T(2025, 1, 1))]
    rows["member_orders"] = BASE["member_orders"] + [
        (9, 77, 88, 1, D("1.00"), "pending", T(2025, 1, 9), T(2025, 1, 9), T(2025, 1, 9), None)
    ]
    db = database(spark, **rows)
    audit = {r.table_name: r for r in load.load_tables(db, scratch_dir).collect()}
    assert (audit["members"].row_count, audit["members"].repeated_rows) == (6, 1)
    assert (audit["members"].current_rows, audit["members"].duplicate_keys) == (4, 1)
    assert audit["products"].orphan_rows == 1
    assert audit["member_orders"].orphan_rows == 1
    assert audit["suppliers"].orphan_rows == 0
    quarantine = load.broken_references(db).collect()
    assert sorted((r.table_name, r.key_value, r.column_name, r.missing_id) for r in quarantine) == [
        ("member_orders", 9, "groupbuy_id", 77),
        ("member_orders", 9, "member_id", 88),
        ("products", 5, "supplier_id", 42),
    ]
    loaded = load.open_loaded(spark, scratch_dir)
    assert loaded.history["member_orders"].count() == audit["member_orders"].current_rows


def test_audit_is_clean_after_load(spark, odd, scratch_dir):
    db = database(spark, **BASE)
    load.load_tables(db, scratch_dir)
    again = load.table_audit(load.open_loaded(spark, scratch_dir)).collect()
    assert all(r.repeated_rows == 0 and r.duplicate_keys == 0 for r in again)


def test_merge_equals_current_rows_and_replay_is_unchanged(spark, odd):
    hist = read_export(spark, odd, "member_orders")
    before, after = split_by_arrival(hist, dt.datetime(2026, 7, 1))
    merged = merge_latest(current_rows(before, "order_id"), after, "order_id")
    want = current_rows(hist, "order_id")
    assert merged.drop("change").exceptAll(want).count() == 0
    assert want.exceptAll(merged.drop("change")).count() == 0
    again = merge_latest(merged.drop("change"), after, "order_id")
    assert again.filter(F.col("change") != "unchanged").count() == 0
    changes = {r.change for r in merged.select("change").distinct().collect()}
    assert changes <= {"inserted", "updated", "unchanged"}


def test_late_older_version_never_wins(spark):
    base = spark.createDataFrame([(1, "confirmed", T(2025, 2, 1))], "order_id long, status string, updated_ts timestamp_ntz")
    late = spark.createDataFrame(
        [(1, "pending", T(2025, 1, 1)), (2, "pending", T(2025, 1, 1))], "order_id long, status string, updated_ts timestamp_ntz"
    )
    got = {r.order_id: (r.status, r.change) for r in merge_latest(base, late, "order_id").collect()}
    assert got == {1: ("confirmed", "unchanged"), 2: ("pending", "inserted")}


def test_incremental_load_two_runs_and_repeat(spark, odd, scratch_dir):
    orders = read_export(spark, odd, "member_orders")
    store = f"{scratch_dir}/store"
    incremental.load_increment(spark, orders, "order_id", store, arrived_before=dt.datetime(2026, 7, 1))
    second = incremental.load_increment(spark, orders, "order_id", store)
    want = current_rows(orders, "order_id")
    assert second.exceptAll(want).count() == 0 and want.exceptAll(second).count() == 0
    third = incremental.load_increment(spark, orders, "order_id", store)
    assert third.exceptAll(second).count() == 0 and second.exceptAll(third).count() == 0
    runs = spark.read.parquet(f"{store}/runs").count()
    assert runs == 3
