"""Remind buyers whose order is still unpaid three days after it came in.

An order falls due 72 hours after its first row arrived, and only rows that had
arrived by then count, whenever the stream gets to read them. Arrivals of orders
and payments are therefore kept in parts, by a hash of the order's key, and each
micro-batch judges the parts of its own keys anew. Rows that came after an order
fell due are not kept: reading on can only move that moment back.

A restart resumes from the stream checkpoint, and a replayed batch commits the
same parts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from cobuy.functions.expressions import is_live, moment
from cobuy.sources.schemas import MONEY
from cobuy.streaming.store import PartitionedSnapshotStore

HOURS = 72
PART = "part"
PARTS = 64

ARRIVALS = StructType([
    StructField("order_id", LongType()), StructField("is_order", BooleanType()), StructField("member_id", LongType()), StructField("amount", MONEY),
    StructField("status", StringType()), StructField("updated_ts", TimestampNTZType()), StructField("ingest_ts", TimestampNTZType()),
])
REMINDERS = StructType([
    StructField("order_id", LongType()), StructField("member_id", LongType()), StructField("amount", MONEY), StructField("due_ts", TimestampNTZType()),
])


def _part() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).cast("string").alias(PART)


def arrivals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Both feeds as one; payments name no buyer."""
    paid = payments.withColumns({"is_order": F.lit(False), "member_id": F.lit(None).cast("long")})
    names = ARRIVALS.fieldNames()
    return orders.withColumn("is_order", F.lit(True)).select(names).unionByName(paid.select(names))


def in_time(rows: DataFrame) -> DataFrame:
    """Arrivals up to the moment when their order falls due (``due_ts``, null while no order row is known)."""
    first = F.min(F.when(F.col("is_order"), F.col("ingest_ts"))).over(Window.partitionBy("order_id"))
    dated = rows.withColumn("due_ts", first + F.make_dt_interval(hours=F.lit(HOURS)))
    return dated.where(F.col("due_ts").isNull() | (F.col("ingest_ts") <= F.col("due_ts")))


def reminders(rows: DataFrame) -> DataFrame:
    """Orders that, by the rows known when they fell due, were neither cancelled nor paid."""
    last = lambda is_order, value: F.max_by(value, F.when(F.col("is_order") == is_order, F.col("updated_ts")))
    known = in_time(rows).where("due_ts IS NOT NULL").groupBy("order_id", "due_ts").agg(
        last(True, F.struct("status", "member_id", "amount")).alias("o"), last(False, F.col("status")).alias("payment_status")
    )
    unpaid = F.coalesce(F.col("payment_status") != "paid", F.lit(True))
    return known.where(is_live("o.status") & unpaid).select("order_id", "o.member_id", "o.amount", "due_ts")


def reminder_store(out_dir: str) -> PartitionedSnapshotStore:
    return PartitionedSnapshotStore(f"{out_dir}/reminders", REMINDERS, PART)


def due_reminders(spark: SparkSession, out_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Reminders of orders that fell due by ``until``, or of all orders once the feeds have ended."""
    found = reminder_store(out_dir).read_all(spark)
    return found if until is None else found.where(F.col("due_ts") <= moment(until))


def reminder_stream(orders: DataFrame, payments: DataFrame, out_dir: str, available_now: bool = True):
    """Start judging both feeds; see :func:`due_reminders` for the result."""
    seen, found = PartitionedSnapshotStore(f"{out_dir}/arrivals", ARRIVALS, PART), reminder_store(out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates().persist()
        try:
            parts = [r[0] for r in new.select(_part()).distinct().collect()]
            rows = seen.read_parts(spark, parts, before=batch_id).unionByName(new).dropDuplicates()
            seen.commit(in_time(rows).select("*", _part()), batch_id, parts)
        finally:
            new.unpersist()
        found.commit(reminders(seen.read_parts(spark, parts)).select("*", _part()), batch_id, parts)

    writer = arrivals(orders, payments).writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


STREAM_PAYMENT_REMINDERS_SQL = """
WITH d AS (SELECT order_id, min(ingest_ts) + INTERVAL 72 HOUR AS due_ts FROM member_orders GROUP BY order_id),
o AS (SELECT o.*, due_ts FROM member_orders o JOIN d USING (order_id) WHERE ingest_ts <= due_ts
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1),
p AS (SELECT p.order_id, p.status FROM payments p JOIN d USING (order_id) WHERE ingest_ts <= due_ts
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1)
SELECT o.order_id, o.member_id, o.amount, o.due_ts FROM o LEFT JOIN p ON p.order_id = o.order_id
WHERE o.status <> 'cancelled' AND coalesce(p.status, '') <> 'paid'
"""
