"""Upsert of later-arriving versions into a current-row table.

The winner per key is the row with the latest ``updated_ts`` among the stored
row and the arriving rows, whatever the arrival order, so a late version
older than the stored one never replaces it and replaying the same changes is
a no-op. Base and changes are both reduced to one row per key before a single
full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import moment
from cobuy.operators.versions import latest_per_key

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def merge_latest(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge ``changes`` into ``base`` (one row per key); adds a ``change`` column.

    change is inserted for keys new to base, updated when a change row wins and
    differs from the base row, unchanged otherwise.
    """
    cols = base.columns
    b = base.select(key, F.struct(*cols).alias("__b"))
    c = latest_per_key(changes.select(*cols), key).select(key, F.struct(*cols).alias("__c"))
    j = b.join(c, key, "full_outer")
    change_wins = F.col("__c").isNotNull() & (
        F.col("__b").isNull() | (F.col("__c.updated_ts") > F.col("__b.updated_ts"))
    )
    winner = F.when(change_wins, F.col("__c")).otherwise(F.col("__b"))
    change = (
        F.when(F.col("__b").isNull(), F.lit(INSERTED))
        .when(change_wins & ~F.col("__c").eqNullSafe(F.col("__b")), F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return j.select(winner.alias("__w"), change.alias("change")).select(
        *[F.col(f"__w.{c}").alias(c) for c in cols], "change"
    )


def split_by_arrival(history: DataFrame, cut) -> tuple[DataFrame, DataFrame]:
    """Rows that arrived before ``cut`` and the rows that arrived at or after it."""
    at = moment(cut)
    return history.filter(F.col("ingest_ts") < at), history.filter(F.col("ingest_ts") >= at)


def merge_updates_sql(table: str, key: str, cut: str) -> str:
    """DuckDB statement of :func:`merge_latest` over a table split at arrival time ``cut``."""
    return f"""
WITH base AS (SELECT * FROM {table} WHERE ingest_ts < TIMESTAMP '{cut}'
              QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_ts DESC) = 1),
chg AS (SELECT * FROM {table} WHERE ingest_ts >= TIMESTAMP '{cut}'
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_ts DESC) = 1),
j AS (SELECT coalesce(b.{key}, c.{key}) AS k, b.{key} IS NOT NULL AS has_b,
             c.{key} IS NOT NULL AND (b.{key} IS NULL OR c.updated_ts > b.updated_ts) AS c_wins
      FROM base b FULL OUTER JOIN chg c ON c.{key} = b.{key})
SELECT w.* EXCLUDE (from_c), CASE WHEN NOT j.has_b THEN 'inserted' WHEN j.c_wins THEN 'updated' ELSE 'unchanged' END AS change
FROM j JOIN (SELECT *, false AS from_c FROM base UNION ALL SELECT *, true FROM chg) w ON w.{key} = j.k AND w.from_c = j.c_wins
"""


MERGE_ORDER_UPDATES_SQL = merge_updates_sql("member_orders", "order_id", "2026-07-01 00:00:00")
MERGE_PAYMENT_UPDATES_SQL = merge_updates_sql("payments", "order_id", "2026-07-01 00:00:00")
MERGE_FULFILLMENT_UPDATES_SQL = merge_updates_sql("fulfillments", "order_id", "2026-07-01 00:00:00")
