import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cobuy.operators.versions import current_rows
from cobuy.plans import changes, history, member
from cobuy.plans.database import Database
from cobuy.sources.exports import read_export
from cobuy.operators import validate as V
from cobuy.sources.schemas import MEMBER_ORDERS, REQUESTS
from cobuy.streaming import orders as so
from cobuy.streaming import progress as sp
from cobuy.streaming import requests as sr
from cobuy.streaming.store import SignedStore
from fixtures import BASE, D, T, database, req


def _split_feed(spark, df, folder, column, parts=4, reverse=False):
    """Write ``df`` as ``parts`` files ordered by ``column`` into ``folder``; returns file paths."""
    order = F.col(column).desc() if reverse else F.col(column)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:02d}")
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(spark, src_path, feed_dir, name, schema):
    spark.read.schema(schema).parquet(src_path).coalesce(1).write.mode("append").parquet(os.path.join(feed_dir, name))


def test_upsert_stream_survives_restart_and_late_rows(spark, odd, scratch_dir):
    orders = read_export(spark, odd, "member_orders")
    # Arrival order is reversed on purpose: newest versions land first.
    staged = _split_feed(spark, orders, f"{scratch_dir}/staged", "ingest_ts", parts=4, reverse=True)
    feed = f"{scratch_dir}/feed"
    for p in staged[:2]:
        _land(spark, p, feed, os.path.basename(p), MEMBER_ORDERS)
    out = f"{scratch_dir}/out"
    so.order_upsert_stream(so.read_feed(spark, feed, "*.parquet"), out).awaitTermination()
    for p in staged[2:]:
        _land(spark, p, feed, os.path.basename(p), MEMBER_ORDERS)
    so.order_upsert_stream(so.read_feed(spark, feed, "*.parquet"), out).awaitTermination()
    # A repeated file of already-seen rows changes nothing.
    _land(spark, staged[0], feed, "repeat", MEMBER_ORDERS)
    so.order_upsert_stream(so.read_feed(spark, feed, "*.parquet"), out).awaitTermination()
    got = so.current_orders(spark, so.order_store(out))
    days = so.order_store(out).latest_paths(spark)
    assert len(days) == orders.select(F.to_date("order_ts")).distinct().count()
    want = current_rows(orders, "order_id")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_incremental_progress_survives_restart_and_equals_batch(spark, odd, scratch_dir):
    orders = read_export(spark, odd, "member_orders")
    staged = _split_feed(spark, orders, f"{scratch_dir}/staged", "ingest_ts", parts=3, reverse=True)
    feed = f"{scratch_dir}/feed"
    db = Database.from_exports(spark, odd)
    out = f"{scratch_dir}/progress"
    _land(spark, staged[0], feed, "a", MEMBER_ORDERS)
    sp.run_progress(so.read_feed(spark, feed, "*.parquet"), db.groupbuys, out)
    for i, p in enumerate(staged[1:]):
        _land(spark, p, feed, f"b{i}", MEMBER_ORDERS)
    _land(spark, staged[0], feed, "repeat", MEMBER_ORDERS)  # a re-delivered file changes nothing
    got = sp.run_progress(so.read_feed(spark, feed, "*.parquet"), db.groupbuys, out)
    want = member.groupbuy_progress(db)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_progress_follows_orders_through_merged_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sp, "SignedStore", lambda root, schema: SignedStore(root, schema, merge_every=2))
    db = database(spark, **{**BASE, "member_orders": []})
    order = lambda key, groupbuy_id, member_id, qty, status, day: (key, groupbuy_id, member_id, qty, D("1.00"), status, T(2025, 1, 1), T(2025, 1, day), T(2025, 1, day), None)
    batches = [
        [order(1, 2, 1, 5, "pending", 2), order(2, 2, 1, 1, "pending", 2)],
        [order(1, 3, 1, 4, "pending", 5)],  # moves to another group-buy
        [order(1, 2, 1, 9, "pending", 3), order(2, 2, 1, 1, "pending", 2)],  # late and repeated
        [order(2, 2, 1, 1, "cancelled", 6)],
        [order(2, 2, 2, 7, "confirmed", 7), order(1, 3, 1, 2, "pending", 8)],
    ]
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MEMBER_ORDERS).coalesce(1).write.parquet(f"{scratch_dir}/feed/{i}")
        got = sp.run_progress(so.read_feed(spark, f"{scratch_dir}/feed"), db.groupbuys, f"{scratch_dir}/out")
        seen.append({r.groupbuy_id: (r.participant_count, r.ordered_qty) for r in got.where("groupbuy_id IN (2, 3)").collect()})
    assert seen == [{2: (1, 6), 3: (0, 0)}, {2: (1, 1), 3: (1, 4)}, {2: (1, 1), 3: (1, 4)}, {2: (0, 0), 3: (1, 4)}, {2: (1, 7), 3: (1, 2)}]
    assert os.listdir(f"{scratch_dir}/out/order_versions/merged")


def test_progress_needs_no_python_call_per_order(spark, scratch_dir):
    held = spark.createDataFrame([], SignedStore("", sp.ORDER_VERSIONS).schema)
    signed = sp.signed_versions(spark.createDataFrame([], sp.ORDER_VERSIONS), held)
    plan = sp.groupbuy_changes(signed, held)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_alert_stream_survives_restart_and_equals_batch(spark, odd, scratch_dir):
    orders = read_export(spark, odd, "member_orders")
    staged = _split_feed(spark, orders, f"{scratch_dir}/staged", "ingest_ts", parts=3)
    feed = f"{scratch_dir}/feed"
    db = Database.from_exports(spark, odd)
    out2 = f"{scratch_dir}/alerts"
    for p in staged[:2]:
        _land(spark, p, feed, os.path.basename(p), MEMBER_ORDERS)
    so.alert_stream(so.read_feed(spark, feed, "*.parquet"), db.groupbuys, out2).awaitTermination()
    _land(spark, staged[2], feed, os.path.basename(staged[2]), MEMBER_ORDERS)
    _land(spark, staged[0], feed, "repeat", MEMBER_ORDERS)  # a re-delivered file changes nothing
    so.alert_stream(so.read_feed(spark, feed, "*.parquet"), db.groupbuys, out2).awaitTermination()
    got2 = so.read_result(spark, out2, "alerts", so.ALERT_SCHEMA)
    want2 = history.target_reached_time(db)
    assert got2.exceptAll(want2).count() == 0 and want2.exceptAll(got2).count() == 0


def test_stream_create_orders_is_independent_of_arrival(spark, odd, scratch_dir):
    requests = read_export(spark, odd, "requests")
    staged = _split_feed(spark, requests, f"{scratch_dir}/staged", "requested_ts", parts=3, reverse=True)
    feed = f"{scratch_dir}/feed"
    db = Database.from_exports(spark, odd, with_requests=True)
    out = f"{scratch_dir}/out"
    for p in staged:
        _land(spark, p, feed, os.path.basename(p), requests.schema)
        sr.create_orders_stream(sr.read_requests(spark, feed, "*.parquet"), db, out).awaitTermination()
    got = sr.outcome_store(out).read_all(spark)
    cand = changes.V.submissions(db.requests, "create", "member_order")
    want = changes.judge_orders_first_come(db, cand)
    assert got.count() == cand.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # One table holds the current orders and exactly the accepted ones.
    table = sr.order_table(out).read_all(spark)
    expected = db.orders.unionByName(changes.order_rows(V.accepted_submissions(cand, want)))
    assert table.count() == expected.count() > db.orders.count()
    assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()


def test_late_submission_withdraws_an_acceptance(spark, scratch_dir):
    db = database(spark, **BASE)
    first = req(1, "create", "member_order", 50, 1, 1, quantity=1, amount=D("1.00"), status="pending", requested_ts=T(2025, 3, 2))
    earlier = req(2, "create", "member_order", 50, 99, 1, quantity=1, amount=D("1.00"), status="pending", requested_ts=T(2025, 3, 1))
    other = req(3, "create", "member_order", 51, 1, 1, quantity=2, amount=D("2.00"), status="pending", requested_ts=T(2025, 3, 1))
    feed, tables = f"{scratch_dir}/feed", []
    for i, rows in enumerate([[first, first, other], [earlier, first]]):
        spark.createDataFrame(rows, REQUESTS).coalesce(1).write.parquet(f"{feed}/{i}")
        sr.create_orders_stream(sr.read_requests(spark, feed), db, f"{scratch_dir}/out").awaitTermination()
        tables.append({r.order_id for r in sr.order_table(f"{scratch_dir}/out").read_all(spark).collect()})
    assert tables == [{1, 2, 3, 50, 51}, {1, 2, 3, 51}]
    got = {r.request_id: r.outcome for r in sr.outcome_store(f"{scratch_dir}/out").read_all(spark).collect()}
    assert got == {1: "duplicate_key", 2: "parent_not_eligible", 3: "accepted"}


def test_moved_order_withdraws_its_alert(spark, scratch_dir):
    db = database(spark, **{**BASE, "member_orders": []})
    order = lambda groupbuy_id, day, ordered: (1, groupbuy_id, 1, 5, D("1.00"), "pending", T(2025, 1, ordered), T(2025, 1, day), T(2025, 1, day), None)
    small = (2, 3, 1, 1, D("1.00"), "pending", T(2025, 1, 4), T(2025, 1, 4), T(2025, 1, 4), None)
    alerts = []
    # From group-buy 3 to 2, with another order day; then group-buy 3 is touched again.
    for i, rows in enumerate([[order(3, 5, 5)], [order(2, 6, 6)], [small]]):
        spark.createDataFrame(rows, MEMBER_ORDERS).coalesce(1).write.parquet(f"{scratch_dir}/feed/{i}")
        so.alert_stream(so.read_feed(spark, f"{scratch_dir}/feed"), db.groupbuys, f"{scratch_dir}/out").awaitTermination()
        alerts.append([r.groupbuy_id for r in so.read_result(spark, f"{scratch_dir}/out", "alerts", so.ALERT_SCHEMA).collect()])
    assert alerts == [[3], [2], [2]]


def test_feed_reads_a_file_and_a_folder_alike(spark, odd, scratch_dir):
    orders = read_export(spark, odd, "member_orders")
    orders.repartition(3).write.parquet(f"{scratch_dir}/export/member_orders.parquet")
    counts = []
    for number, folder in enumerate((odd, f"{scratch_dir}/export")):
        seen = []
        query = so.read_feed(spark, folder, "member_orders.parquet").writeStream.trigger(availableNow=True)
        query = query.option("checkpointLocation", f"{scratch_dir}/state{number}").foreachBatch(lambda b, _, seen=seen: seen.append(b.count()))
        query.start().awaitTermination()
        counts.append(sum(seen))
    assert counts == [orders.count()] * 2
