"""Forecast, while a group-buy is open, whether it will reach its target by its end.

Features describe a group-buy as it stood at the midnight before a moment inside
its window: the elapsed fraction of the window, the live quantity relative to
target, the pace (that progress divided by the elapsed fraction) and the number
of live orders. Nothing later counts: an order that was cancelled afterwards is
still live at that midnight. They are computed from per-day changes, so each
group-buy contributes at most one row per day however many orders it has.

A logistic regression (Spark MLlib) is trained on group-buys that had ended by
``as_of`` and were not cancelled, each seen at a quarter, half and three
quarters of its window, labelled with whether its live quantity reached the
target before its end. It then scores every open group-buy at ``as_of``. With too few ended
group-buys to learn from (fewer than two outcomes seen), the pace alone
decides: on track if the pace is at least 1. The column ``method`` says which of
the two gave the score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import day_of, is_live, micros_between, moment
from cobuy.plans.database import Database
from cobuy.plans.history import reaching_orders

FEATURES = ["elapsed_frac", "progress", "pace", "log_orders"]
TRAINING_FRACTIONS = [0.25, 0.5, 0.75]


def _seconds(ts: Column) -> Column:
    return micros_between(moment("1970-01-01 00:00:00"), ts) / F.lit(1e6)


def daily_changes(db: Database) -> DataFrame:
    """Change of live quantity and live orders per group-buy and day: orders add, cancellations take away."""
    placed = F.struct(day_of("order_ts").alias("day"), F.lit(1).alias("sign"))
    cancelled = F.when(~is_live(), F.struct(day_of("updated_ts").alias("day"), F.lit(-1).alias("sign")))
    changes = db.orders.select("groupbuy_id", "quantity", F.explode(F.array_compact(F.array(placed, cancelled))).alias("change"))
    sign = F.col("change.sign")
    return changes.groupBy("groupbuy_id", F.col("change.day").alias("day")).agg(
        F.sum(F.col("quantity").cast("long") * sign).alias("day_qty"), F.sum(sign).alias("day_orders")
    )


def snapshot_features(snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """Features of (groupbuy_id, snapshot_ts, start_ts, end_ts, target_qty) rows at the start of the snapshot's day."""
    midnight = F.to_date("snapshot_ts").cast("timestamp_ntz")
    joined = snapshots.withColumn("snapshot_ts", midnight).join(daily, "groupbuy_id", "left").withColumn(
        "counted", F.col("day").isNotNull() & (F.col("day") < F.to_date("snapshot_ts"))
    )
    keys = ["groupbuy_id", "snapshot_ts", "start_ts", "end_ts", "target_qty"]
    extra = [c for c in snapshots.columns if c not in keys]
    agg = joined.groupBy(*keys, *extra).agg(
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("day_qty"))), F.lit(0)).cast("long").alias("ordered_qty"),
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("day_orders"))), F.lit(0)).cast("long").alias("orders_so_far"),
    )
    window = F.greatest(_seconds(F.col("end_ts")) - _seconds(F.col("start_ts")), F.lit(1.0))
    elapsed = F.least(F.greatest((_seconds(F.col("snapshot_ts")) - _seconds(F.col("start_ts"))) / window, F.lit(0.0)), F.lit(1.0))
    target = F.greatest(F.col("target_qty").cast("double"), F.lit(1.0))
    return (
        agg.withColumn("elapsed_frac", elapsed)
        .withColumn("progress", F.col("ordered_qty") / target)
        .withColumn("pace", F.when(F.col("elapsed_frac") > 0, F.col("progress") / F.col("elapsed_frac")).otherwise(0.0))
        .withColumn("log_orders", F.log1p(F.col("orders_so_far").cast("double")))
    )


def training_set(db: Database, as_of: dt.datetime, daily: DataFrame) -> DataFrame:
    at = moment(as_of)
    ended = db.groupbuys.filter((F.col("end_ts") <= at) & (F.col("status") != "cancelled"))
    reached = reaching_orders(db.orders, ended).select("groupbuy_id", "reached_ts")
    labelled = ended.join(reached, "groupbuy_id", "left").withColumn(
        "label", F.coalesce(F.col("reached_ts") < F.col("end_ts"), F.lit(False)).cast("double")
    )
    span = _seconds(F.col("end_ts")) - _seconds(F.col("start_ts"))
    snaps = labelled.select(
        "groupbuy_id", "start_ts", "end_ts", "target_qty", "label",
        F.explode(F.array(*[F.lit(f) for f in TRAINING_FRACTIONS])).alias("frac"),
    ).withColumn(
        "snapshot_ts", F.timestamp_add("MICROSECOND", (F.col("frac") * span * 1e6).cast("long"), F.col("start_ts"))
    )
    return snapshot_features(snaps.drop("frac"), daily)


def open_set(db: Database, as_of: dt.datetime, daily: DataFrame) -> DataFrame:
    at = moment(as_of)
    open_now = db.groupbuys.filter((F.col("status") == "active") & (F.col("start_ts") <= at) & (at < F.col("end_ts")))
    snaps = open_now.select("groupbuy_id", "start_ts", "end_ts", "target_qty", at.alias("snapshot_ts"))
    return snapshot_features(snaps, daily)


def fit_model(train: DataFrame):
    """Fitted pipeline pieces, or None when the training set shows fewer than two outcomes."""
    classes = train.select("label").distinct().limit(2).count()
    if classes < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return assembler, lr.fit(assembler.transform(train))


def score(model, frame: DataFrame) -> DataFrame:
    if model is None:
        return frame.withColumn("reach_probability", F.when(F.col("pace") >= 1.0, 1.0).otherwise(0.0))
    assembler, lr_model = model
    scored = lr_model.transform(assembler.transform(frame))
    return scored.withColumn("reach_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def target_reach_forecast(db: Database, as_of: dt.datetime) -> DataFrame:
    """Per open group-buy at ``as_of``: progress so far, linear projection (null on the first day) and reach probability."""
    daily = daily_changes(db)
    model = fit_model(training_set(db, as_of, daily))
    scored = score(model, open_set(db, as_of, daily))
    return scored.select(
        "groupbuy_id",
        "target_qty",
        "ordered_qty",
        F.round("elapsed_frac", 4).alias("elapsed_frac"),
        F.when(F.col("elapsed_frac") > 0, F.round(F.col("ordered_qty") / F.col("elapsed_frac"))).cast("long").alias("projected_qty"),
        "reach_probability",
        (F.col("reach_probability") >= 0.5).alias("will_reach"),
        F.lit("pace" if model is None else "model").alias("method"),
    )


def holdout_accuracy(db: Database, as_of: dt.datetime, seed: int = 7, test_share: float = 0.3) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on ended group-buys held out from training.

    The split is by group-buy, so all snapshots of one group-buy fall on one side.
    """
    daily = daily_changes(db)
    data = training_set(db, as_of, daily)
    ids = data.select("groupbuy_id").distinct()
    train_ids, test_ids = ids.randomSplit([1 - test_share, test_share], seed)
    train = data.join(train_ids, "groupbuy_id", "left_semi")
    test = data.join(test_ids, "groupbuy_id", "left_semi")
    scored = score(fit_model(train), test)
    row = scored.agg(
        F.avg(((F.col("reach_probability") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("pos"),
    ).collect()[0]
    majority = max(row["pos"], 1 - row["pos"])
    return float(row["acc"]), float(majority)
