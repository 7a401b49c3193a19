"""Mix sources to target weights: exact quotas, dealt to output shards by a splitting tree.

1. Each source gets a target number of words. Sources, in order of their names,
   weigh 1, 2, 3, 1, 2, ...; a target stops at three times the source's size and
   the excess goes to the others by weight.
2. A source is read in whole passes, then a last pass takes blocks in permuted
   order until the target is met. Only the block that crosses the target is cut,
   first into smaller blocks, then by document, so the sum is off by less than
   one document.
3. The blocks of all passes are dealt to the output shards. A tree halves the
   shards again and again; each halving draws half of the blocks at hand without
   replacement, so the sources' counts follow the multivariate hypergeometric
   law while every quota stays exact. Shards then take disjoint permuted blocks
   of each source, and rows are shuffled within their shard.

All draws are hashes with a seed, so reruns agree. Defined results: null text
has no words; null sources are one source, last in order; documents without
words follow their block; rows equal in id and text share one fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.tables import document_key, keyed, stored, table
from cobuy.workspace import run_dir

MAX_REPEATS = 3
BLOCKS = 1024  # blocks of a source, and smaller blocks of a cut block
SHARD_LEVELS = 4  # the tree's depth: 16 shards
SLICE_BITS = 12  # draws are ranked in 4,096 slices
SEED = 7


def n_words(text: Column) -> Column:
    return F.greatest(F.size(F.array_remove(F.split(text, "[ \\t-\\r]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words, from rows (source, size)."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = per_source.withColumn("rank", F.row_number().over(named)).withColumn("weight", (F.col("rank") - 1) % 3 + 1)
    cap = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "rank")
    capped_before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_from = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    # The share of one unit of weight if all sources before this one stop at their cap.
    share = weighed.withColumn("share", (total - capped_before) / weight_from)
    free = F.when(F.col("share") * F.col("weight") <= cap, F.struct((cap / F.col("weight")).alias("limit"), "rank", "share"))
    settled = F.min(free).over(Window.partitionBy())["share"]  # of the first source that stays below its cap
    target = F.least(cap.cast("double"), F.coalesce(settled, F.lit(0.0)) * F.col("weight"))
    return share.select("source", "source_size", target.alias("target"))


def _cut(parts: DataFrame, group: list[str], by: str) -> DataFrame:
    """Order the parts of each group at random; say what was taken before each (``before``)."""
    order = Window.partitionBy(*group).orderBy(F.xxhash64(F.lit(SEED), *group, by), by)
    return parts.withColumn("before", F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))


def draw_passes(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows of ``sizes`` with ``copies``, the number of times the mix takes them.

    ``sizes`` needs source (never null), size, block, part and spot.
    """
    full = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    plan = targets.withColumn("full", full).withColumn("rest", F.col("target") - F.col("full") * F.col("source_size"))
    blocks = _cut(sizes.groupBy("source", "block").agg(F.sum("size").alias("size")), ["source"], "block").join(plan, "source")
    whole = F.col("before") + F.col("size") <= F.col("rest")
    crossing = ~whole & (F.col("before") < F.col("rest"))
    blocks = blocks.select("source", "block", "full", whole.alias("block_in"), F.when(crossing, F.col("rest") - F.col("before")).alias("rest"))
    cut = blocks.where("rest IS NOT NULL").select("source", "block", "rest")
    inside = sizes.join(cut, ["source", "block"])
    parts = _cut(inside.groupBy("source", "block", "part").agg(F.sum("size").alias("size"), F.first("rest").alias("rest")), ["source", "block"], "part")
    parts = parts.select(
        "source", "block", "part", whole.alias("part_in"), F.when(crossing, F.col("rest") - F.col("before")).alias("part_rest")
    )
    last = _cut(sizes.join(parts.where("part_rest IS NOT NULL"), ["source", "block", "part"]), ["source", "block", "part"], "spot")
    last = last.where(F.col("before") + F.col("size") / 2 <= F.col("part_rest")).select("source", "block", "part", "spot").distinct()
    joined = (
        sizes.join(blocks.drop("rest"), ["source", "block"])
        .join(parts.select("source", "block", "part", "part_in"), ["source", "block", "part"], "left")
        .join(last.withColumn("spot_in", F.lit(True)), ["source", "block", "part", "spot"], "left")
    )
    taken = F.col("block_in") | F.coalesce("part_in", F.lit(False)) | F.coalesce("spot_in", F.lit(False))
    return joined.withColumn("copies", (F.col("full") + taken.cast("int")).cast("int"))


def _halve(node: DataFrame, level: int) -> DataFrame:
    """Split the counts (source, shard, n) of every shard between its two halves.

    Half of a shard's blocks, those with the lowest draws, go to the first half.
    Draws are ranked slice by slice, so no task sees all blocks of a shard.
    """
    tickets = node.select("shard", "source", F.explode(F.expr("sequence(1L, n)")).alias("ticket"))
    draw = F.xxhash64(F.lit(SEED), F.lit(level), "shard", "source", "ticket")
    drawn = tickets.withColumn("draw", draw).withColumn("slice", F.shiftright("draw", 64 - SLICE_BITS))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    half = F.floor(F.sum("size").over(Window.partitionBy("shard")) / 2)
    room = drawn.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("size")).select("shard", "slice", (half - before).alias("room"))
    rank = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("draw", "source", "ticket"))
    sides = drawn.withColumn("rank", rank).join(room, ["shard", "slice"])
    side = F.when(F.col("rank") > F.col("room"), 1).otherwise(0)
    return sides.groupBy("source", (F.col("shard") * 2 + side).alias("shard")).agg(F.count(F.lit(1)).alias("n"))


def split_quotas(blocks: DataFrame, path: str, levels: int = SHARD_LEVELS) -> DataFrame:
    """Deal rows (source, block, pass) to 2**levels shards through the splitting tree.

    Each level of the tree, one count per source and shard, is stored in the new folder ``path``.
    """
    node = stored(blocks.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumn("shard", F.lit(0)), f"{path}/0")
    for level in range(levels):
        node = stored(_halve(node, level), f"{path}/{level + 1}")
    last = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    ranges = node.select("source", F.struct(last.alias("last"), "shard").alias("range")).groupBy("source").agg(F.array_sort(F.collect_list("range")).alias("ranges"))
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(SEED), "source", "block", "pass"), "block", "pass")
    shard = F.expr("filter(ranges, r -> r.last >= turn)[0].shard").alias("shard")
    return blocks.withColumn("turn", F.row_number().over(permuted)).join(ranges, "source").select("source", "block", "pass", shard)


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, mix): ``copies`` and targets per row of ``docs``, and the mix's rows with shard and place."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "source_mix")
    draw = F.xxhash64(F.lit(SEED), "key_id", "key_text")
    # A name that no source can have stands for null, so that joins find it; it sorts last.
    named = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source"))).alias("source")
    sized = docs.select("doc_id", named, *document_key(), n_words(F.col("text")).alias("size"))
    sized.select(
        "*", F.pmod(draw, F.lit(BLOCKS)).alias("block"), F.pmod(F.floor(draw / BLOCKS), F.lit(BLOCKS)).alias("part"), draw.alias("spot")
    ).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    source_targets(sizes).orderBy("source").write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets")
    draw_passes(sizes, targets).write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    passes = copies.where("copies > 0").groupBy("source", "block").agg(F.max("copies").alias("n"))
    blocks = passes.select("source", "block", F.explode(F.expr("sequence(1, n)")).alias("pass"))
    split_quotas(blocks, f"{path}/tree").write.parquet(f"{path}/shards")
    each = copies.where("copies > 0").select("key_id", "key_text", "source", "block", F.explode(F.expr("sequence(1, copies)")).alias("pass")).distinct()
    mix = each.join(spark.read.parquet(f"{path}/shards"), ["source", "block", "pass"])
    place = F.xxhash64(F.lit(SEED), "key_id", "key_text", "pass")
    return copies.join(targets, "source"), mix.select("key_id", "key_text", "shard", place.alias("place"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them, repeats included, by shard and shuffled within each."""
    mix = plan_mix(docs)[1]
    mix = mix.select(F.col("key_id").alias("_key_id"), F.col("key_text").alias("_key_text"), F.col("shard").alias("_shard"), F.col("place").alias("_place"))
    rows = keyed(docs).join(mix, ["_key_id", "_key_text"])
    # Places are spread evenly over 64-bit numbers: their high bits cut a shard into pieces that tasks can hold.
    rows = rows.repartitionByRange("_shard", "_place").sortWithinPartitions("_shard", "_place")
    return rows.select(*docs.columns)


def mix_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document, beside its source's size and target."""
    documents, mix = plan_mix(table(spark, source_dir, "documents"))
    taken = mix.groupBy("key_id", "key_text").agg(F.count(F.lit(1)).alias("n"), F.min("shard").alias("first_shard"))
    out = documents.join(taken, ["key_id", "key_text"], "left")
    return out.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("n", F.lit(0))).alias("taken"), "first_shard"
    )
