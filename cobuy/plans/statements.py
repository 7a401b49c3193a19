"""Monthly account statements of organizers, from the payments that their group-buys moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.expressions import money_sum, month_start
from cobuy.operators.versions import current_rows
from cobuy.plans.database import Database
from cobuy.plans.oracle import CUR_GROUPBUYS, CUR_ORDERS
from cobuy.sources.schemas import MONEY_SUM


def monthly_movements(db: Database) -> DataFrame:
    """Money received and refunded per organizer and month.

    Every payment version that says paid or refunded moved its amount, whatever
    later versions say. Amounts are summed per group-buy before its organizer is
    looked up, so one with very many orders is a few rows by then.
    """
    moved = db.history["payments"].where(F.col("status").isin("paid", "refunded"))
    moved = moved.select("order_id", "updated_ts", "status", "amount").dropDuplicates(["order_id", "updated_ts"])
    orders = current_rows(db.history["member_orders"].select("order_id", "groupbuy_id", "updated_ts"), "order_id").drop("updated_ts")
    groupbuys = current_rows(db.history["groupbuys"].select("groupbuy_id", "organizer_id", "updated_ts"), "groupbuy_id").drop("updated_ts")
    amount = lambda status: money_sum(F.when(F.col("status") == status, F.col("amount")))
    per_groupbuy = moved.join(orders, "order_id").groupBy("groupbuy_id", month_start("updated_ts").alias("month")).agg(
        amount("paid").alias("received"), amount("refunded").alias("refunded")
    )
    sums = [F.sum(c).cast(MONEY_SUM).alias(c) for c in ("received", "refunded")]
    return per_groupbuy.join(groupbuys, "groupbuy_id").groupBy("organizer_id", "month").agg(*sums)


def organizer_statements(db: Database) -> DataFrame:
    """One row per organizer and month, from the first movement to the last month in which anybody has one.

    Months without movement carry the balance on. Balances may be negative.
    """
    moved = monthly_movements(db)
    last = moved.agg(F.max("month")).scalar()
    first = moved.groupBy("organizer_id").agg(F.min("month").alias("first"))
    months = first.select("organizer_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(moved, ["organizer_id", "month"], "left").na.fill(0, ["received", "refunded"])
    closing = F.sum(F.col("received") - F.col("refunded")).over(Window.partitionBy("organizer_id").orderBy("month")).cast(MONEY_SUM)
    opening = (F.col("closing_balance") - F.col("received") + F.col("refunded")).cast(MONEY_SUM)
    return filled.withColumn("closing_balance", closing).select(
        "organizer_id", "month", opening.alias("opening_balance"), "received", "refunded", "closing_balance"
    )


ORGANIZER_STATEMENTS_SQL = f"""
WITH m AS (
  SELECT g.organizer_id, CAST(date_trunc('month', p.updated_ts) AS DATE) AS month,
         CASE WHEN p.status = 'paid' THEN p.amount ELSE 0 END AS received, CASE WHEN p.status = 'refunded' THEN p.amount ELSE 0 END AS refunded
  FROM (SELECT DISTINCT * FROM payments WHERE status IN ('paid', 'refunded')) p
  JOIN {CUR_ORDERS} o ON o.order_id = p.order_id JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id
),
f AS (SELECT organizer_id, min(month) AS first FROM m GROUP BY organizer_id),
d AS (SELECT organizer_id, CAST(unnest(generate_series(first, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month FROM f),
s AS (SELECT d.organizer_id, d.month, coalesce(sum(received), 0) AS received, coalesce(sum(refunded), 0) AS refunded
      FROM d LEFT JOIN m ON m.organizer_id = d.organizer_id AND m.month = d.month GROUP BY ALL),
b AS (SELECT *, sum(received - refunded) OVER (PARTITION BY organizer_id ORDER BY month) AS closing_balance FROM s)
SELECT organizer_id, month, closing_balance - received + refunded AS opening_balance, received, refunded, closing_balance FROM b
"""
