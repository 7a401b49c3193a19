"""Recommendations against a ranking of all pairs, and against chance."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from cobuy import jobs
from cobuy.functions.expressions import is_live, moment
from cobuy.plans import recommend
from cobuy.plans.role_changes import state_at

AS_OF = dt.datetime(2026, 12, 15)


def all_pairs(db, as_of):
    """Every active member with every group-buy that may be recommended; only small tables allow this."""
    state = state_at(db, as_of)
    bought = recommend.bought_categories(state)
    tastes = recommend.member_tastes(bought, recommend.learned_strength(bought, as_of))
    joined = state.orders.where(is_live()).select("member_id", "groupbuy_id")
    pairs = state.members.where("status = 'active'").select("member_id").crossJoin(recommend.candidates(state, as_of)).where("organizer_id != member_id")
    pairs = pairs.join(joined, ["member_id", "groupbuy_id"], "left_anti").join(tastes, "member_id", "left")
    liking = F.coalesce(F.try_element_at("liking", F.col("category")), "otherwise", F.lit(1.0))
    return pairs.select("member_id", "groupbuy_id", (F.col("appeal") * liking).alias("score"))


def test_lists_hold_the_best_of_all_pairs(spark, odd):
    db = jobs._db(spark, odd)
    best = Window.partitionBy("member_id").orderBy(F.col("score").desc(), "groupbuy_id")
    expected = all_pairs(db, AS_OF).withColumn("rank", F.row_number().over(best)).where("rank <= 10")
    expected = {(r.member_id, r.rank): (r.groupbuy_id, round(r.score, 9)) for r in expected.collect()}
    got = recommend.groupbuy_recommendations(db, AS_OF).collect()
    assert len(got) == len(expected) > 1000
    assert {(r.member_id, r.rank): (r.groupbuy_id, round(r.score, 9)) for r in got} == expected


def test_later_orders_are_hit_more_often_than_by_chance(spark, sf01):
    db = jobs._db(spark, sf01)
    pairs = all_pairs(db, AS_OF).select("member_id", "groupbuy_id")
    later = db.orders.where(F.col("order_ts") > moment(AS_OF)).select("member_id", "groupbuy_id").join(pairs, ["member_id", "groupbuy_id"], "left_semi")
    chance = later.join(pairs.groupBy("member_id").agg((10 / F.count(F.lit(1))).alias("p")), "member_id").agg(F.sum(F.least("p", F.lit(1.0)))).first()[0]
    hits = later.join(recommend.groupbuy_recommendations(db, AS_OF), ["member_id", "groupbuy_id"]).count()
    assert hits > 1.2 * chance > 10


def test_no_group_buys(spark):
    from fixtures import BASE, database

    assert recommend.groupbuy_recommendations(database(spark, **{**BASE, "groupbuys": [], "member_orders": []}), AS_OF).count() == 0
