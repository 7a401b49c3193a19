"""Monthly cohorts of buyers: how many still order in each month after their first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import is_live, month_start
from cobuy.plans.database import Database
from cobuy.plans.oracle import CUR_ORDERS


def member_retention(db: Database) -> DataFrame:
    """One row per cohort and month up to the last with a live order, also where nobody of the cohort ordered.

    A member's cohort is the month of the earliest live order. Orders are
    reduced to one row per member and month before anything else.
    """
    months = db.orders.where(is_live()).select("member_id", month_start("order_ts").alias("order_month")).distinct()
    first = months.groupBy("member_id").agg(F.min("order_month").alias("cohort_month"))
    active = months.join(first, "member_id").groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("active_members"))
    sizes = active.where("cohort_month = order_month").select("cohort_month", F.col("active_members").alias("cohort_size"))
    last = months.agg(F.max("order_month")).scalar()
    grid = sizes.withColumn("order_month", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))))
    counted = grid.join(active, ["cohort_month", "order_month"], "left").withColumn("active_members", F.coalesce("active_members", F.lit(0).cast("long")))
    return counted.select(
        "cohort_month", "order_month", F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_members", (F.col("active_members") / F.col("cohort_size")).alias("retention"),
    )


MEMBER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT member_id, CAST(date_trunc('month', order_ts) AS DATE) AS order_month FROM {CUR_ORDERS} WHERE status <> 'cancelled'),
f AS (SELECT member_id, min(order_month) AS cohort_month FROM m GROUP BY member_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
g AS (SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT max(order_month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS order_month FROM s),
a AS (SELECT cohort_month, order_month, count(*) AS active_members FROM m JOIN f USING (member_id) GROUP BY ALL)
SELECT g.cohort_month, g.order_month, CAST(date_diff('month', g.cohort_month, g.order_month) AS INTEGER) AS months_since, cohort_size,
       coalesce(active_members, 0) AS active_members, coalesce(active_members, 0) / cohort_size AS retention
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.order_month = g.order_month
"""
