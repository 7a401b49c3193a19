"""Incremental live progress of every group-buy from the order feed.

Each micro-batch turns its order versions into signed rows: a version that
becomes an order's current one is added, and the one that it replaces is taken
back. Older late versions and exact repeats give no rows. The signed rows of all
batches together are the current orders, so a batch looks up only its own
orders and buyers there:

1. Per order, the batch's newest version counts if it is newer than the current one.
2. Per (group-buy, buyer), the live orders held before and after the batch give
   the change in participants (0 -> n live orders is +1, n -> 0 is -1).
3. These changes are added to the per-group-buy totals, a table with one row
   per group-buy, and the progress table is written from them.

All steps build on what was committed before the batch's id, so a restart
resumes without losing a change and replaying a batch cannot add twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampNTZType

from cobuy.functions.expressions import is_live
from cobuy.operators.versions import latest_per_key
from cobuy.plans.member import progress_of
from cobuy.streaming.orders import PROGRESS_SCHEMA
from cobuy.streaming.store import SignedStore, SnapshotStore

ORDER_VERSIONS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("updated_ts", TimestampNTZType()),
        StructField("groupbuy_id", LongType()),
        StructField("member_id", LongType()),
        StructField("quantity", LongType()),
        StructField("live", BooleanType()),
    ]
)
TOTALS = StructType(
    [
        StructField("groupbuy_id", LongType()),
        StructField("participant_count", LongType()),
        StructField("ordered_qty", LongType()),
    ]
)


def signed_versions(versions: DataFrame, held: DataFrame) -> DataFrame:
    """The versions that become current, with sign 1, and those that they replace, with sign -1.

    ``held`` has the signed rows of all earlier batches.
    """
    columns = ORDER_VERSIONS.fieldNames()
    newest = latest_per_key(versions, "order_id")
    known = held.where("sign = 1").join(newest.select("order_id"), "order_id", "left_semi")
    current = latest_per_key(known, "order_id").select("order_id", F.struct(*columns, F.lit(-1).alias("sign")).alias("old"))
    changed = newest.select("order_id", F.struct(*columns, F.lit(1).alias("sign")).alias("new")).join(current, "order_id", "left")
    changed = changed.where("old IS NULL OR new.updated_ts > old.updated_ts")
    return changed.select(F.explode(F.array("new", "old")).alias("row")).where("row IS NOT NULL").select("row.*")


def groupbuy_changes(signed: DataFrame, held: DataFrame) -> DataFrame:
    """Per group-buy, the change in participants (dp) and live quantity (dq) that a batch's signed rows make."""
    pair = ["groupbuy_id", "member_id"]
    step = signed.where("live").groupBy(*pair).agg(F.sum("sign").alias("d"), F.sum(F.col("quantity") * F.col("sign")).alias("dq"))
    before = held.where("live").join(step.select(*pair), pair, "left_semi").groupBy(*pair).agg(F.sum("sign").alias("n"))
    orders = F.coalesce("n", F.lit(0))
    participants = (orders + F.col("d") > 0).cast("long") - (orders > 0).cast("long")
    return step.join(before, pair, "left").groupBy("groupbuy_id").agg(F.sum(participants).alias("dp"), F.sum("dq").alias("dq"))


def progress_stream(feed: DataFrame, groupbuys: DataFrame, out_dir: str, available_now: bool = True):
    """Start the progress stream; the progress table lives in ``out_dir/progress``."""
    orders = SignedStore(f"{out_dir}/order_versions", ORDER_VERSIONS)
    totals = SnapshotStore(f"{out_dir}/totals", TOTALS)
    progress = SnapshotStore(f"{out_dir}/progress", PROGRESS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = batch.select(
            "order_id", "updated_ts", "groupbuy_id", "member_id", F.col("quantity").cast("long").alias("quantity"), is_live().alias("live")
        )
        held = orders.read_before(spark, batch_id)
        signed = orders.commit(signed_versions(versions, held), batch_id)
        merged = (
            totals.read_before(spark, batch_id)
            .join(groupbuy_changes(signed, held), "groupbuy_id", "full_outer")
            .select(
                "groupbuy_id",
                (F.coalesce("participant_count", F.lit(0)) + F.coalesce("dp", F.lit(0))).cast("long").alias("participant_count"),
                (F.coalesce("ordered_qty", F.lit(0)) + F.coalesce("dq", F.lit(0))).cast("long").alias("ordered_qty"),
            )
        )
        path = totals.commit(merged, batch_id)
        current = spark.read.schema(TOTALS).parquet(path)
        progress.commit(progress_of(groupbuys, current), batch_id)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_progress(feed: DataFrame, groupbuys: DataFrame, out_dir: str) -> DataFrame:
    """Run the stream over everything available, then return the progress table."""
    progress_stream(feed, groupbuys, out_dir).awaitTermination()
    return SnapshotStore(f"{out_dir}/progress", PROGRESS_SCHEMA).read_or_empty(feed.sparkSession)
