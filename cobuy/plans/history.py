"""Reports over version history and order timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.expressions import day_of, is_live, micros_between, moment, month_start, progress_pct, zero_long
from cobuy.operators.versions import distinct_versions, rows_as_of
from cobuy.plans.database import Database
from cobuy.plans.oracle import CUR_GROUPBUYS, CUR_ORDERS
from cobuy.workspace import ensure_checkpoint_dir



def order_state_as_of(db: Database, at: dt.datetime) -> DataFrame:
    """Every order's version current at ``at`` (orders first saved later are absent)."""
    return rows_as_of(db.history["member_orders"], "order_id", moment(at))


ORDER_STATE_AS_OF_SQL = """
SELECT * FROM member_orders WHERE updated_ts <= TIMESTAMP '2026-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
"""


def order_status_transitions(db: Database) -> DataFrame:
    """Counts of status moves between consecutive distinct versions of each order.

    The window runs per order over its few versions; the result is a small
    aggregate over (from_status, to_status).
    """
    versions = distinct_versions(db.history["member_orders"].select("order_id", "updated_ts", "status"))
    w = Window.partitionBy("order_id").orderBy("updated_ts")
    moves = versions.select(
        "order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status")
    )
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders")
    )


ORDER_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT order_id, updated_ts, status FROM member_orders),
m AS (SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY updated_ts) AS from_status, status AS to_status FROM v)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM m GROUP BY 1, 2
"""


def daily_live_quantity(db: Database) -> DataFrame:
    """Per (group-buy, calendar day of order_ts): live quantity and live order count."""
    return (
        db.orders.filter(is_live())
        .groupBy("groupbuy_id", day_of("order_ts").alias("day"))
        .agg(F.sum(F.col("quantity").cast("long")).alias("day_qty"), F.count(F.lit(1)).alias("day_orders"))
    )


def daily_progress(db: Database) -> DataFrame:
    """Day-by-day running live quantity and percent of target for every current group-buy.

    The running sum is a window per group-buy over its daily totals, so even
    a group-buy holding a large share of all orders contributes one row per day.
    """
    daily = daily_live_quantity(db).join(db.groupbuys.select("groupbuy_id", "target_qty"), "groupbuy_id", "inner")
    w = Window.partitionBy("groupbuy_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.withColumn("cumulative_qty", F.sum("day_qty").over(w))
        .withColumn("cumulative_pct", progress_pct("cumulative_qty", "target_qty"))
        .select("groupbuy_id", "day", "day_qty", "cumulative_qty", "cumulative_pct")
    )


DAILY_PROGRESS_SQL = f"""
WITH d AS (
  SELECT o.groupbuy_id, CAST(o.order_ts AS DATE) AS day, sum(o.quantity) AS day_qty
  FROM {CUR_ORDERS} o WHERE o.status <> 'cancelled' GROUP BY 1, 2
), c AS (
  SELECT d.groupbuy_id, d.day, CAST(d.day_qty AS BIGINT) AS day_qty,
         CAST(sum(d.day_qty) OVER (PARTITION BY d.groupbuy_id ORDER BY d.day) AS BIGINT) AS cumulative_qty,
         g.target_qty
  FROM d JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = d.groupbuy_id
)
SELECT groupbuy_id, day, day_qty, cumulative_qty,
       CASE WHEN target_qty > 0 THEN CAST((cumulative_qty * 10000) // target_qty AS DOUBLE) / 100 END AS cumulative_pct
FROM c
"""


def _first_crossing(buckets: DataFrame, offsets: DataFrame, bucket: str) -> DataFrame:
    """Per group-buy, the first ``bucket`` whose running live quantity reaches the target.

    ``buckets`` holds (groupbuy_id, bucket, q, n): quantity and order count per
    bucket; ``offsets`` holds per group-buy the target, start_ts and the
    quantity and count that precede these buckets. The window runs per
    group-buy over its buckets only.
    """
    w = Window.partitionBy("groupbuy_id").orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = Window.partitionBy("groupbuy_id").orderBy(bucket)
    return (
        buckets.join(offsets, "groupbuy_id", "inner")
        .withColumn("qty_through", F.col("qty_before") + F.sum("q").over(w))
        .withColumn("orders_through", F.col("orders_before") + F.sum("n").over(w))
        .filter(F.col("qty_through") >= F.col("target_qty"))
        .withColumn("__r", F.row_number().over(first))
        .filter(F.col("__r") == 1)
        .select(
            "groupbuy_id",
            bucket,
            "target_qty",
            "start_ts",
            (F.col("qty_through") - F.col("q")).alias("qty_before"),
            (F.col("orders_through") - F.col("n")).alias("orders_before"),
        )
    )


def reaching_orders(orders: DataFrame, groupbuys: DataFrame) -> DataFrame:
    """The order with which each group-buy's live quantity first reaches its target.

    Live orders are taken in (order_ts, order_id) order. The search narrows in
    three steps so that no window ever holds all orders of a group-buy: live
    orders are aggregated once per (group-buy, minute); daily sums of those
    locate the crossing day, the minutes of that day locate the crossing
    minute, and only that minute's orders are ranked, offset by the quantity
    and count before it.
    """
    live = (
        orders.filter(is_live())
        .select("order_id", "groupbuy_id", F.col("quantity").cast("long").alias("quantity"), "order_ts")
        .withColumn("minute", F.date_trunc("minute", F.col("order_ts")))
    )
    targets = groupbuys.select(
        "groupbuy_id", "target_qty", "start_ts", F.lit(0).cast("long").alias("qty_before"), F.lit(0).cast("long").alias("orders_before")
    )
    # Materialized once: both the day and the minute search read it.
    ensure_checkpoint_dir(orders.sparkSession)
    minutes = (
        live.groupBy("groupbuy_id", "minute")
        .agg(F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n"))
        .withColumn("day", F.to_date("minute"))
        .checkpoint()
    )
    days = minutes.groupBy("groupbuy_id", "day").agg(F.sum("q").alias("q"), F.sum("n").alias("n"))
    day_hit = _first_crossing(days, targets, "day")
    day_minutes = minutes.join(day_hit.select("groupbuy_id", "day"), ["groupbuy_id", "day"], "left_semi").drop("day")
    minute_hit = _first_crossing(day_minutes, day_hit.drop("day"), "minute")
    rows = live.join(minute_hit, ["groupbuy_id", "minute"], "inner")
    wo = Window.partitionBy("groupbuy_id").orderBy("order_ts", "order_id")
    wrun = wo.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        rows.withColumn("running_qty", F.col("qty_before") + F.sum("quantity").over(wrun))
        .withColumn("position", F.col("orders_before") + F.row_number().over(wo))
        .filter(F.col("running_qty") >= F.col("target_qty"))
    )
    first = Window.partitionBy("groupbuy_id").orderBy("position")
    return (
        ranked.withColumn("__r", F.row_number().over(first))
        .filter(F.col("__r") == 1)
        .select(
            "groupbuy_id",
            "target_qty",
            F.col("order_id").alias("reached_order_id"),
            F.col("order_ts").alias("reached_ts"),
            F.col("position").cast("long").alias("orders_to_reach"),
            (
                micros_between(F.col("start_ts"), F.col("order_ts"))
                / F.lit(3600.0 * 1e6)
            ).alias("hours_to_reach"),
        )
    )


def target_reached_time(db: Database) -> DataFrame:
    """When, and with which order, each current group-buy reached its target quantity."""
    return reaching_orders(db.orders, db.groupbuys)


TARGET_REACHED_TIME_SQL = f"""
WITH o AS (
  SELECT o.order_id, o.groupbuy_id, o.order_ts, g.target_qty, g.start_ts,
         sum(o.quantity) OVER (PARTITION BY o.groupbuy_id ORDER BY o.order_ts, o.order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_qty,
         row_number() OVER (PARTITION BY o.groupbuy_id ORDER BY o.order_ts, o.order_id) AS pos
  FROM {CUR_ORDERS} o JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
  WHERE o.status <> 'cancelled'
)
SELECT groupbuy_id, target_qty, order_id AS reached_order_id, order_ts AS reached_ts,
       CAST(pos AS BIGINT) AS orders_to_reach,
       (epoch_us(order_ts) - epoch_us(start_ts)) / 3600000000.0 AS hours_to_reach
FROM o WHERE run_qty >= target_qty
QUALIFY row_number() OVER (PARTITION BY groupbuy_id ORDER BY pos) = 1
"""


def approx_participant_count(db: Database, lg_config_k: int = 14) -> DataFrame:
    """Sketch-based estimate of distinct live buyers per current group-buy.

    Uses the DataSketches HLL sketch: it stays exact while a group-buy has few
    buyers and has about 0.8% relative standard error with ``lg_config_k=14``
    once it has many. Sketches merge partially before the shuffle, so a hot
    group-buy sends one bounded sketch per task instead of its buyer ids.
    """
    est = (
        db.orders.filter(is_live())
        .groupBy("groupbuy_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).alias("approx_participants"))
    )
    return db.groupbuys.select("groupbuy_id").join(est, "groupbuy_id", "left").select(
        "groupbuy_id", F.coalesce("approx_participants", zero_long()).cast("long").alias("approx_participants")
    )


def approx_amount_quantiles(db: Database, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of live order amounts per month.

    ``percentile_approx`` keeps a mergeable quantile summary per task, whose
    rank error is at most n / accuracy, and returns values that occur in the data.
    """
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        db.orders.filter(is_live())
        .groupBy(month_start("order_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("live_orders"), q.alias("__q"))
        .select("month", "live_orders", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


def member_communities(db: Database) -> DataFrame:
    """Communities of members linked by buying in each other's group-buys.

    Each live order of an existing group-buy links its buyer with the
    group-buy's organizer; communities are the connected components of these
    links (ids without a member row take part too).
    """
    from cobuy.operators.components import connected_components, with_component_sizes

    buyers = db.orders.filter(is_live()).select("groupbuy_id", "member_id").distinct()
    links = (
        buyers.join(db.groupbuys.select("groupbuy_id", "organizer_id"), "groupbuy_id", "inner")
        .select("member_id", "organizer_id")
        .distinct()
    )
    parts = with_component_sizes(connected_components(links, "member_id", "organizer_id"))
    return parts.select(
        F.col("id").alias("member_id"), F.col("component_id").alias("community_id"), F.col("component_size").alias("community_size")
    )
