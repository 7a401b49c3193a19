"""As-of join: give every event the latest version that was known at its time.

Both sides are merged in time order and each event takes the last version before
it, so no event is ever paired with the older versions. Time is cut into
periods, and a key's periods are worked on apart: a key with a third of all
events is spread over as many tasks as it has periods. Each period starts from
the version that was current when it began, found on one row per key and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, columns: list[str], days: int = 7) -> DataFrame:
    """``events`` with ``columns`` of the version of the same ``key`` with the latest time up to theirs.

    ``days`` is the length of a period, which changes how work is spread, not the result.
    They are null where no version is as old as the event, and for events
    without key or time. Of versions of a key with equal times any may be taken.
    """
    facts = F.struct(*columns)
    period = F.floor(F.datediff(F.to_date("at"), F.lit("1970-01-01").cast("date")) / days).alias("period")
    known = versions.select(F.col(key).alias("k"), F.col(version_time).alias("at"), facts.alias("version")).where("k IS NOT NULL AND at IS NOT NULL")
    known = known.select("k", period, "at", "version")
    asked = events.select(F.col(key).alias("k"), F.col(event_time).alias("at"), F.struct("*").alias("event")).select("k", period, "at", "event")

    newest = known.groupBy("k", "period").agg(F.max_by("version", "at").alias("version"))
    used = asked.where("k IS NOT NULL AND at IS NOT NULL").groupBy("k", "period").agg(F.lit(True).alias("used"))
    earlier = Window.partitionBy("k").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.join(used, ["k", "period"], "full_outer").select("k", "period", "used", F.last("version", ignorenulls=True).over(earlier).alias("version"))
    carried = carried.where("used AND version IS NOT NULL").select("k", "period", "version")

    # What was carried has no time and comes first; at equal times versions come before events.
    merged = (
        known.withColumn("turn", F.lit(1))
        .unionByName(carried.withColumn("turn", F.lit(0)), allowMissingColumns=True)
        .unionByName(asked.withColumn("turn", F.lit(2)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("k", "period").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = merged.withColumn("latest", F.last("version", ignorenulls=True).over(so_far)).where("turn = 2")
    return latest.select("event.*", *[F.col(f"latest.{c}").alias(c) for c in columns])
