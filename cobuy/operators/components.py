"""Connected components of an edge list by iterative min-label propagation.

Every node starts with its own id as label; each round, every node takes the
smallest label among itself and its neighbours, then jumps to its label's
label (pointer jumping, which shortens long chains so that path-like
components need about log(diameter) rounds instead of diameter rounds). A
label is always an id of the same component, and at a fixed point labels are
equal across every edge, so each component ends labelled with its smallest id.

A round is two joins and one aggregate (partial before the shuffle), so a hub
with a huge number of neighbours is spread over the edge side's partitions and
pre-reduced before it reaches its own key. Labels are checkpointed to the
shared checkpoint folder every round to cut the lineage. The loop stops when a
round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.workspace import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(id, component_id) for every node of ``edges``; component_id is the smallest id in it."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = (
        pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .filter(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    nodes = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        offers = links.join(labels.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "label", F.lit(False).alias("own"))
        merged = (
            labels.withColumn("own", F.lit(True))
            .unionByName(offers)
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.min(F.when(F.col("own"), F.col("label"))).alias("previous"))
        )
        parent = merged.select(F.col("id").alias("label"), F.col("label").alias("__grand"))
        merged = (
            merged.join(parent, "label", "left")
            .select("id", F.least("label", F.coalesce("__grand", "label")).alias("label"), "previous")
            .checkpoint()
        )
        changed = merged.filter(F.col("label") < F.col("previous")).limit(1).count()
        labels = merged.select("id", "label")
        if changed == 0:
            return labels.select("id", F.col("label").alias("component_id"))


def with_component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component_id").select("id", "component_id", "component_size")
