"""Streaming judgement of order submissions from the request feed.

Submissions, outcomes and accepted orders are kept in parts, by a hash of the
order key that a submission proposes. Only submissions with the same key can
change each other's outcome, so a micro-batch reads and rewrites the parts of
its own keys and leaves the others alone. Within them, all submissions are judged
again, first come, first served: outcomes don't depend on how the submissions
were split into batches.

The order table starts with the current orders as one part, to which accepted
orders are added. If an earlier submission for the same key arrives late, the
part is written without the order accepted before. A restart resumes from the
stream checkpoint, and a replayed batch commits the same parts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cobuy.operators import validate as V
from cobuy.plans.changes import judge_orders_first_come, order_rows
from cobuy.plans.database import Database
from cobuy.sources.schemas import MEMBER_ORDERS, REQUESTS
from cobuy.streaming.store import PartitionedSnapshotStore

OUTCOME_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("order_id", LongType()), StructField("outcome", StringType())]
)


def read_requests(spark: SparkSession, feed_dir: str, pattern: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUESTS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if "*" in pattern:  # files that keep arriving, in any subfolder
        return reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").parquet(feed_dir)
    # One table, whether it is a single file or a folder of part files; braces make the name a pattern, which a stream needs.
    return reader.parquet(f"{feed_dir}/{{{pattern}}}")


PART = "part"
PARTS = 64
CURRENT = "current"


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(key, "request_id")), F.lit(PARTS)).cast("string").alias(PART)


def outcome_store(out_dir: str) -> PartitionedSnapshotStore:
    return PartitionedSnapshotStore(f"{out_dir}/outcomes", OUTCOME_SCHEMA, PART)


def order_table(out_dir: str) -> PartitionedSnapshotStore:
    """Current orders and accepted submissions, one row per order."""
    return PartitionedSnapshotStore(f"{out_dir}/orders", MEMBER_ORDERS, PART)


def create_orders_stream(feed: DataFrame, db: Database, out_dir: str, available_now: bool = True):
    """Start judging the submissions of ``feed``; see :func:`outcome_store` and :func:`order_table` for the results."""
    seen = PartitionedSnapshotStore(f"{out_dir}/submissions", REQUESTS, PART)
    outcomes, orders = outcome_store(out_dir), order_table(out_dir)
    if CURRENT not in orders.latest_paths(feed.sparkSession):
        orders.commit(db.orders.withColumn(PART, F.lit(CURRENT)), -1, [CURRENT])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = V.submissions(batch, "create", "member_order").select(*REQUESTS.fieldNames(), _part("entity_id")).persist()
        try:
            parts = [r[0] for r in new.select(PART).distinct().collect()]
            before = seen.read_parts(spark, parts, before=batch_id)
            fresh = new.join(before.select("request_id"), "request_id", "left_anti")
            seen.commit(before.select("*", _part("entity_id")).unionByName(fresh), batch_id, parts)
        finally:
            new.unpersist()
        submitted = seen.read_parts(spark, parts)
        judged = judge_orders_first_come(db, submitted)
        outcomes.commit(judged.select("*", _part("order_id")), batch_id, parts)
        accepted = V.accepted_submissions(submitted, outcomes.read_parts(spark, parts))
        orders.commit(order_rows(accepted).select("*", F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).cast("string").alias(PART)), batch_id, parts)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
