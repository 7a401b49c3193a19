"""Recommended Spark settings for running the jobs.

The jobs rely on adaptive query execution: it measures shuffle outputs at run
time, turns a join into a broadcast only when the measured side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` (sort-merge otherwise),
splits skewed join partitions, and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended(builder: SparkSession.Builder, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and any overrides) to a session builder."""
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder
