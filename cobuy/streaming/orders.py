"""Streaming jobs over the order feed: current-order upsert and target alerts.

The feed is read with ``readStream`` over Parquet files as they land. Every
micro-batch is merged into the current-order snapshot by latest
``updated_ts`` per order, which is order-independent and idempotent: a late
version older than the stored one and an exact repeat change nothing, and
replaying a batch after a restart gives the same table. Alerts are
recomputed after each batch for the group-buys the batch touches; live
progress is maintained incrementally in :mod:`cobuy.streaming.progress`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.operators.versions import latest_per_key
from cobuy.plans.history import reaching_orders
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cobuy.sources.schemas import MEMBER_ORDERS
from cobuy.streaming.store import PartitionedSnapshotStore, SnapshotStore
from cobuy.workspace import ensure_checkpoint_dir

PROGRESS_SCHEMA = StructType(
    [
        StructField("groupbuy_id", LongType()),
        StructField("status", StringType()),
        StructField("target_qty", IntegerType()),
        StructField("participant_count", LongType()),
        StructField("ordered_qty", LongType()),
        StructField("remaining_qty", LongType()),
        StructField("progress_pct", DoubleType()),
        StructField("target_reached", BooleanType()),
    ]
)
ALERT_SCHEMA = StructType(
    [
        StructField("groupbuy_id", LongType()),
        StructField("target_qty", IntegerType()),
        StructField("reached_order_id", LongType()),
        StructField("reached_ts", TimestampNTZType()),
        StructField("orders_to_reach", LongType()),
        StructField("hours_to_reach", DoubleType()),
    ]
)



def read_feed(
    spark: SparkSession, feed_dir: str, pattern: str = "*.parquet", files_per_trigger: int | None = None, schema: StructType = MEMBER_ORDERS
) -> DataFrame:
    """A feed, of orders by default, as a stream: Parquet files in ``feed_dir`` matching ``pattern``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if "*" in pattern:  # files that keep arriving, in any subfolder
        return reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").parquet(feed_dir)
    # One table, whether it is a single file or a folder of part files; braces make the name a pattern, which a stream needs.
    return reader.parquet(f"{feed_dir}/{{{pattern}}}")


ORDER_DAY = "order_day"


def order_store(out_dir: str) -> PartitionedSnapshotStore:
    """The current-order table, kept per calendar day of order_ts.

    Order versions cluster in time (confirmations and cancellations follow the
    order within days), so a micro-batch touches few days and rewrites only
    those. Readers also pick the latest version per order across days, which
    keeps the table right even if an order's order_ts changed between versions.
    """
    return PartitionedSnapshotStore(f"{out_dir}/orders", MEMBER_ORDERS, ORDER_DAY)


def merge_into_orders(store: PartitionedSnapshotStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of order versions into the touched days of the current-order table."""
    spark = batch.sparkSession
    rows = batch.select(*MEMBER_ORDERS.fieldNames()).withColumn(ORDER_DAY, F.to_date("order_ts").cast("string"))
    rows.persist()
    try:
        days = [r[0] for r in rows.select(ORDER_DAY).distinct().collect()]
        stored = store.read_parts(spark, days).withColumn(ORDER_DAY, F.to_date("order_ts").cast("string"))
        store.commit(latest_per_key(stored.unionByName(rows), "order_id"), batch_id, days)
    finally:
        rows.unpersist()


def current_orders(spark: SparkSession, store: PartitionedSnapshotStore) -> DataFrame:
    return latest_per_key(store.read_all(spark), "order_id")


def _run(feed: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = feed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_upsert_stream(feed: DataFrame, out_dir: str, available_now: bool = True):
    """Start the upsert stream; the current-order table lives in ``out_dir/orders``."""
    orders = order_store(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_orders(orders, batch, batch_id)

    return _run(feed, handle, f"{out_dir}/_checkpoint", available_now)


def alert_stream(feed: DataFrame, groupbuys: DataFrame, out_dir: str, available_now: bool = True):
    """Start the target alert stream: one alert row per group-buy whose live orders reach target.

    Each batch recomputes alerts only for the group-buys it touches: those of
    its order versions, and those that its orders belonged to before, looked up
    in the order table as it was before the batch. Every other group-buy keeps
    its alert from the snapshot committed before this batch id, so a replayed
    batch cannot drift.
    """
    orders = order_store(out_dir)
    alerts = SnapshotStore(f"{out_dir}/alerts", ALERT_SCHEMA)
    ensure_checkpoint_dir(groupbuys.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = batch.select("order_id", "groupbuy_id").persist()
        try:
            merge_into_orders(orders, batch, batch_id)
            earlier = orders.read_all(spark, before=batch_id).select("order_id", "groupbuy_id")
            moved_from = earlier.join(keys.select("order_id").distinct(), "order_id", "left_semi").select("groupbuy_id")
            touched = keys.select("groupbuy_id").unionByName(moved_from).distinct().checkpoint()
            stored = orders.read_all(spark)
            # All versions of an order are needed to tell which group-buy it belongs to now.
            ids = stored.select("order_id", "groupbuy_id").join(touched, "groupbuy_id", "left_semi").select("order_id").distinct()
            rows = latest_per_key(stored.join(ids, "order_id", "left_semi"), "order_id").join(touched, "groupbuy_id", "left_semi")
            fresh = reaching_orders(rows, groupbuys.join(touched, "groupbuy_id", "left_semi"))
            kept = alerts.read_before(spark, batch_id).join(touched, "groupbuy_id", "left_anti")
            alerts.commit(kept.unionByName(fresh.select(*ALERT_SCHEMA.fieldNames())), batch_id)
        finally:
            keys.unpersist()

    return _run(feed, handle, f"{out_dir}/_checkpoint", available_now)


def read_result(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    return SnapshotStore(f"{out_dir}/{name}", schema).read_or_empty(spark)
