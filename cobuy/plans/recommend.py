"""Recommend open group-buys to every active member, learned from past orders.

The likelihood that a member joins a group-buy is estimated as its appeal times
the member's liking of its category:

- appeal: live orders per day over the last weeks, times the days left to order;
- liking: how much more often than others the member bought from the category.
  Few orders say little, so the share is drawn towards everybody's. How strongly
  is learned: the strength under which earlier orders explain later ones best.

No list of all members and group-buys is made. Categories that a member never
bought from are liked equally, so among those the group-buys with most appeal
come first. A member's best are therefore among the heads of a few ranked lists,
one over everything and one per category bought from, read just as far as needed
after leaving out what the member runs or already joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.expressions import is_live, micros_between, moment
from cobuy.plans.database import Database
from cobuy.plans.member import open_groupbuys
from cobuy.plans.role_changes import state_at

RECENT_DAYS = 28
DAYS_AHEAD = 14
STRENGTHS = [1.0, 3.0, 10.0, 30.0, 100.0, 1000.0]
DAY = 86_400_000_000
EVERYTHING = "*"


def candidates(state: Database, as_of: dt.datetime) -> DataFrame:
    """Open group-buys with ``organizer_id``, ``category`` and ``appeal``, which is positive."""
    now = moment(as_of)
    start = moment(as_of - dt.timedelta(days=RECENT_DAYS))
    open_now = open_groupbuys(state, as_of).select("groupbuy_id")
    categories = state.products.select("product_id", F.coalesce("category", F.lit("")).alias("category"))
    offered = state.groupbuys.join(open_now, "groupbuy_id", "left_semi").join(categories, "product_id")
    recent = state.orders.where(is_live() & (F.col("order_ts") > start)).groupBy("groupbuy_id").agg(F.count(F.lit(1)).alias("n"))
    days_open = micros_between(F.greatest("start_ts", start), now) / DAY
    days_left = F.least(micros_between(now, F.col("end_ts")) / DAY, F.lit(float(DAYS_AHEAD)))
    # One order in a week is assumed before any is seen.
    appeal = (F.coalesce("n", F.lit(0)) + 1) / (days_open + 7) * days_left
    return offered.join(recent, "groupbuy_id", "left").select("groupbuy_id", "organizer_id", "category", appeal.alias("appeal"))


def bought_categories(state: Database) -> DataFrame:
    """``member_id``, ``category`` and ``order_ts`` of every live order."""
    products = state.products.select("product_id", F.coalesce("category", F.lit("")).alias("category"))
    offered = state.groupbuys.join(products, "product_id").select("groupbuy_id", "category")
    return state.orders.where(is_live()).select("groupbuy_id", "member_id", "order_ts").join(offered, "groupbuy_id")


def category_counts(bought: DataFrame) -> DataFrame:
    """Per member and category: ``n`` orders, ``total`` orders of the member, and ``share``, everybody's share of the category."""
    counts = bought.groupBy("member_id", "category").agg(F.count(F.lit(1)).alias("n"))
    shares = bought.groupBy("category").agg(F.count(F.lit(1)).alias("sold"))
    shares = shares.select("category", (F.col("sold") / F.sum("sold").over(Window.partitionBy(F.lit(0)))).alias("share"))  # a row per category
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy("member_id"))).join(shares, "category")


def learned_strength(bought: DataFrame, as_of: dt.datetime) -> float:
    """How many orders everybody's taste counts for, by how well it explains the last weeks' orders."""
    cut = moment(as_of - dt.timedelta(days=2 * RECENT_DAYS))
    known = category_counts(bought.where(F.col("order_ts") <= cut))
    later = bought.where(F.col("order_ts") > cut).groupBy("member_id", "category").agg(F.count(F.lit(1)).alias("later"))
    totals = known.select("member_id", "total").distinct()
    shares = known.select("category", "share").distinct()
    seen = later.join(totals, "member_id").join(shares, "category").join(known.select("member_id", "category", "n"), ["member_id", "category"], "left")
    fit = [F.sum(F.col("later") * F.log((F.coalesce("n", F.lit(0)) + s * F.col("share")) / (F.col("total") + s))) for s in STRENGTHS]
    found = seen.agg(*fit).first()
    return max(zip(found, STRENGTHS, strict=True))[1] if found[0] is not None else STRENGTHS[-1]


def member_tastes(bought: DataFrame, strength: float) -> DataFrame:
    """Per member with orders: ``liking`` by category bought from, and ``otherwise`` for all others."""
    otherwise = strength / (F.col("total") + strength)
    liking = otherwise + F.col("n") / ((F.col("total") + strength) * F.col("share"))
    entries = F.map_from_entries(F.collect_list(F.struct("category", liking)))  # as many as there are categories
    return category_counts(bought).groupBy("member_id").agg(entries.alias("liking"), F.first(otherwise).alias("otherwise"))


def groupbuy_recommendations(db: Database, as_of: dt.datetime, per_member: int = 10) -> DataFrame:
    """The ``per_member`` open group-buys each active member is most likely to join, or all if there are fewer.

    Only what was known at ``as_of`` counts. Columns: member_id, rank, groupbuy_id, score.
    """
    state = state_at(db, as_of)
    bought, offers = bought_categories(state), candidates(state, as_of)
    joined = state.orders.where(is_live()).select("member_id", "groupbuy_id").join(offers.select("groupbuy_id"), "groupbuy_id", "left_semi")
    left_out = joined.select("member_id", "groupbuy_id").unionByName(offers.select(F.col("organizer_id").alias("member_id"), "groupbuy_id")).distinct()
    n_left_out = left_out.groupBy("member_id").agg(F.count(F.lit(1)).alias("left_out"))
    longest = per_member + (n_left_out.agg(F.max("left_out")).first()[0] or 0)

    best_first = Window.partitionBy("list").orderBy(F.col("appeal").desc(), "groupbuy_id")
    lists = offers.select(F.explode(F.array(F.lit(EVERYTHING), "category")).alias("list"), "groupbuy_id", "category", "appeal")
    lists = lists.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= longest)

    members = state.members.where("status = 'active'").select("member_id").join(n_left_out, "member_id", "left").join(member_tastes(bought, learned_strength(bought, as_of)), "member_id", "left")
    read = members.select(
        "member_id", "liking", F.coalesce("otherwise", F.lit(1.0)).alias("otherwise"),
        F.explode(F.concat(F.array(F.lit(EVERYTHING)), F.coalesce(F.map_keys("liking"), F.array().cast("array<string>")))).alias("list"),
        F.sequence(F.lit(1), (per_member + F.coalesce("left_out", F.lit(0))).cast("int")).alias("places"),
    ).withColumn("place", F.explode("places"))
    score = F.col("appeal") * F.coalesce(F.try_element_at("liking", F.col("category")), "otherwise")
    pairs = read.join(lists, ["list", "place"]).select("member_id", "groupbuy_id", score.alias("score")).repartition("member_id")
    pairs = pairs.dropDuplicates(["member_id", "groupbuy_id"]).join(left_out, ["member_id", "groupbuy_id"], "left_anti")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("member_id").orderBy(F.col("score").desc(), "groupbuy_id")))
    return ranked.where(F.col("rank") <= per_member).select("member_id", "rank", "groupbuy_id", "score")
