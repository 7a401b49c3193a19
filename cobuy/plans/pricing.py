"""What buyers pay for a unit against the product's list price when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import is_live, money_sum
from cobuy.operators.as_of import join_as_of
from cobuy.plans.database import Database
from cobuy.plans.oracle import CUR_GROUPBUYS, CUR_ORDERS


def groupbuy_price_tiers(db: Database) -> DataFrame:
    """Per group-buy with live orders: quantity, amount paid, amount at list price, unit prices and their ratio.

    An order's list price is that of the product's version at the time of the
    order, so later price changes don't affect it. Orders from before the first
    version are unpriced and only counted.
    """
    orders = db.orders.where(is_live()).select("groupbuy_id", "quantity", "amount", "order_ts")
    offered = db.groupbuys.select("groupbuy_id", "product_id")
    priced = join_as_of(orders.join(offered, "groupbuy_id"), db.history["products"], "product_id", "order_ts", "updated_ts", ["unit_price"])
    known = F.col("unit_price").isNotNull()
    totals = priced.groupBy("groupbuy_id", "product_id").agg(
        F.count(F.when(known, 1)).alias("priced_orders"),
        F.count(F.when(~known, 1)).alias("unpriced_orders"),
        F.coalesce(F.sum(F.when(known, F.col("quantity").cast("long"))), F.lit(0).cast("long")).alias("ordered_qty"),
        money_sum(F.when(known, F.col("amount"))).alias("order_amount"),
        money_sum(F.when(known, F.col("quantity") * F.col("unit_price"))).alias("list_amount"),
    )
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return totals.select(
        "*",
        ratio("order_amount", "ordered_qty").alias("paid_unit_price"),
        ratio("list_amount", "ordered_qty").alias("list_unit_price"),
        ratio("order_amount", "list_amount").alias("price_ratio"),
    )


GROUPBUY_PRICE_TIERS_SQL = f"""
WITH o AS (SELECT o.*, g.product_id FROM {CUR_ORDERS} o JOIN {CUR_GROUPBUYS} g ON g.groupbuy_id = o.groupbuy_id WHERE o.status <> 'cancelled'),
p AS (SELECT o.*, v.unit_price FROM o ASOF LEFT JOIN products v ON v.product_id = o.product_id AND v.updated_ts <= o.order_ts),
t AS (
  SELECT groupbuy_id, product_id, count(unit_price) AS priced_orders, count(*) - count(unit_price) AS unpriced_orders,
         CAST(coalesce(sum(quantity) FILTER (WHERE unit_price IS NOT NULL), 0) AS BIGINT) AS ordered_qty,
         CAST(coalesce(sum(amount) FILTER (WHERE unit_price IS NOT NULL), 0) AS DECIMAL(22,2)) AS order_amount,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(22,2)) AS list_amount
  FROM p GROUP BY groupbuy_id, product_id
)
SELECT *, CAST(order_amount AS DOUBLE) / nullif(ordered_qty, 0) AS paid_unit_price, CAST(list_amount AS DOUBLE) / nullif(ordered_qty, 0) AS list_unit_price,
       CAST(order_amount AS DOUBLE) / nullif(CAST(list_amount AS DOUBLE), 0) AS price_ratio
FROM t
"""
