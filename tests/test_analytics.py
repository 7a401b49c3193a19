import datetime as dt
import random

from pyspark.sql import functions as F

from cobuy.operators.components import connected_components
from cobuy.plans import forecast, history, member
from cobuy.plans.database import Database


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find_on_random_graph(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(220)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long path
    edges += [(5000, 5000)]  # a self link forms a component of one
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.id: r.component_id for r in connected_components(df, "a", "b").collect()}
    assert got == _union_find(edges)


def test_member_communities_match_union_find(spark, odd):
    db = Database.from_exports(spark, odd)
    res = history.member_communities(db).collect()
    links = (
        db.orders.filter(F.col("status") != "cancelled")
        .join(db.groupbuys.select("groupbuy_id", "organizer_id"), "groupbuy_id")
        .select("member_id", "organizer_id")
        .collect()
    )
    comp = _union_find([(r.member_id, r.organizer_id) for r in links])
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert {r.member_id: (r.community_id, r.community_size) for r in res} == {
        k: (c, sizes[c]) for k, c in comp.items()
    }


def test_forecast_beats_majority_on_held_out_groupbuys(spark, sf01):
    db = Database.from_exports(spark, sf01)
    acc, majority = forecast.holdout_accuracy(db, dt.datetime(2026, 12, 15))
    assert acc >= majority


def test_forecast_covers_open_groupbuys(spark, sf01):
    db = Database.from_exports(spark, sf01)
    at = dt.datetime(2026, 12, 15)
    fc = forecast.target_reach_forecast(db, at)
    opened = member.open_groupbuys(db, at)
    assert fc.count() == db.groupbuys.filter(
        (F.col("status") == "active") & (F.col("start_ts") <= F.lit(at)) & (F.lit(at) < F.col("end_ts"))
    ).count()
    assert fc.filter((F.col("reach_probability") < 0) | (F.col("reach_probability") > 1)).count() == 0
    assert opened.join(fc, "groupbuy_id", "left_anti").count() == 0


def test_participant_estimate_within_five_percent(spark, sf01):
    db = Database.from_exports(spark, sf01)
    exact = member.groupbuy_progress(db).select("groupbuy_id", "participant_count")
    est = history.approx_participant_count(db)
    j = exact.join(est, "groupbuy_id")
    assert j.count() == exact.count()
    bad = j.filter(
        (F.abs(F.col("approx_participants") - F.col("participant_count")) > 0.05 * F.col("participant_count"))
        | ((F.col("participant_count") == 0) & (F.col("approx_participants") != 0))
    )
    assert bad.count() == 0


def test_amount_quantiles_rank_within_one_percent(spark, sf01):
    db = Database.from_exports(spark, sf01)
    q = history.approx_amount_quantiles(db)
    live = db.orders.filter(F.col("status") != "cancelled").withColumn(
        "month", F.trunc(F.to_date("order_ts"), "month")
    )
    ranks = live.join(q, "month").groupBy("month", "live_orders", "p50", "p90").agg(
        F.count(F.when(F.col("amount") < F.col("p50"), 1)).alias("below50"),
        F.count(F.when(F.col("amount") <= F.col("p50"), 1)).alias("upto50"),
        F.count(F.when(F.col("amount") < F.col("p90"), 1)).alias("below90"),
        F.count(F.when(F.col("amount") <= F.col("p90"), 1)).alias("upto90"),
        F.count(F.when(F.col("amount") == F.col("p50"), 1)).alias("hit50"),
        F.count(F.when(F.col("amount") == F.col("p90"), 1)).alias("hit90"),
    )
    for r in ranks.collect():
        n = r.live_orders
        for lo, hi, hit, p in ((r.below50, r.upto50, r.hit50, 0.5), (r.below90, r.upto90, r.hit90, 0.9)):
            assert hit > 0
            # Some rank among the tied values lies within 0.01 n of p n.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    assert {r.month for r in q.collect()} == {r.month for r in live.select("month").distinct().collect()}


def test_forecast_features_ignore_what_happens_later(spark, sf01):
    at = dt.datetime(2026, 12, 15)
    db = Database.from_exports(spark, sf01)
    late = F.lit("2026-12-20 00:00:00").cast("timestamp_ntz")
    live = db.orders.where((F.col("status") != "cancelled") & (F.col("order_ts") < F.lit("2026-12-15").cast("timestamp_ntz")))
    cancelled = live.withColumns({"status": F.lit("cancelled"), "updated_ts": late})
    placed = live.withColumns({"order_id": -F.col("order_id"), "order_ts": late, "updated_ts": late})
    history = db.history | {"member_orders": db.history["member_orders"].unionByName(cancelled).unionByName(placed)}
    changed = Database.from_frames(history)
    features = lambda d: sorted(map(tuple, forecast.open_set(d, at, forecast.daily_changes(d)).collect()))
    assert features(db) == features(changed)
