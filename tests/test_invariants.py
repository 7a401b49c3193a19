"""Row-count invariants and independence from the number of shuffle partitions."""

from pyspark.sql import functions as F

from cobuy.plans import admin, member, organizer, reports
from cobuy.plans.database import Database


def test_one_row_per_key(spark, odd):
    db = Database.from_exports(spark, odd)
    orders = db.orders.count()
    gbs = db.groupbuys.count()
    assert admin.order_detail(db).count() == orders
    assert admin.order_detail(db).select("order_id").distinct().count() == orders
    assert member.groupbuy_progress(db).count() == gbs
    assert organizer.groupbuy_summary(db).select("groupbuy_id").distinct().count() == gbs
    assert organizer.groupbuy_orders(db).select("order_id").distinct().count() == organizer.groupbuy_orders(db).count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    db = Database.from_exports(spark, odd)
    frames = [reports.organizer_totals, reports.category_sales, member.groupbuy_progress]
    before = [f(db).collect() for f in frames]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        after = [f(Database.from_exports(spark, odd)).collect() for f in frames]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for a, b in zip(before, after):
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_live_totals_exclude_cancelled(spark, odd):
    db = Database.from_exports(spark, odd)
    live = db.orders.filter(F.col("status") != "cancelled").agg(F.sum("quantity")).collect()[0][0]
    got = member.groupbuy_progress(db).agg(F.sum("ordered_qty")).collect()[0][0]
    in_known = (
        db.orders.filter(F.col("status") != "cancelled")
        .join(db.groupbuys.select("groupbuy_id"), "groupbuy_id", "left_semi")
        .agg(F.sum("quantity"))
        .collect()[0][0]
    )
    assert got == in_known <= live
