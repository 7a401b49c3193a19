"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two sets that are similar enough share a shingle among the first quarter of each,
in whatever order all shingles are put. So only those are listed in the inverted
index, in an order that puts shingles first which few sets have. For half of all
shingles, drawn by hash, the number of sets is counted exactly; the others come
last. A set with more than a quarter of shingles to itself resembles no other, and
drops out here: what remains are copies and texts made of common passages. The
index therefore grows with the copies in a corpus, not with its vocabulary.

1. Equal sets are one class from the start.
2. Each index list compares its sets with its most central one, and what is
   similar is joined into components. Central is the set that has most of its
   listed shingles in common with others: of many copies, the least altered.
3. Sets of one component already have their answer and are skipped, instead of
   deriving it from the answers of a similar set. Other pairs of a list are
   compared, save those at positions so late in their sets that too few shingles
   follow.

Bit sketches give a lower bound of how many shingles differ. A short one rules
out most pairs of a list before they become rows, a longer one most of the
others before texts are compared in full. No pair that could be similar
is left out.

Words are runs without ASCII white space, A-Z taken as a-z. Defined results: a
text of one to four words has one shingle; null texts and texts without words
have none and stay alone; rows with a null id take part, and their group is
named after the smallest id in it, if there is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import document_key, keyed, small, stored, table
from cobuy.llm.text_hashes import distinct, mixed, word_hashes
from cobuy.operators.components import connected_components
from cobuy.workspace import run_dir

SHINGLE = 5
COUNTED = np.uint64(1 << 63)  # shingles below this hash are counted
MARKS = 8  # 64-bit numbers in the short sketch
STEP = np.uint64(0xA0761D6478BD642F)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles."""
    words = word_hashes(text or "")
    if len(words) == 0:
        return words
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total *= STEP
        total += words[i : len(words) - width + 1 + i]
    return distinct(mixed(total))


def sketch(found: np.ndarray) -> bytes:
    """Bits that say of each of some 2n cells whether it holds an odd number of shingles."""
    size = 1 << max(6, int(2 * len(found)).bit_length())
    return np.packbits(np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def marks(found: np.ndarray) -> np.ndarray:
    """The short sketch: the same number of cells for every set, as 64-bit integers."""
    cell = (found & np.uint64(64 * MARKS - 1)).astype(np.int64)
    return np.packbits(np.bincount(cell, minlength=64 * MARKS) & 1).view(np.int64)


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles that only one of two sets has."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def quarter(n: int) -> int:
    """How many of the first shingles of a set must hold one that a similar set has, too."""
    return n - -(-3 * n // 4) + 1 if n else 0


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its keys, ``set_id``, size, sketches and ``listed`` shingles by hash, of which the first ``counted`` are counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, sketches, short, counted, listed = [], [], [], [], [], []
            for text in batch.column(3).to_pylist():
                found = shingles(text)
                n = len(found)
                # Equal sets have equal sums; the sum of mixed hashes does not depend on order.
                ids.append(int(mixed(np.array([mixed(found ^ STEP).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0]))
                sizes.append(n)
                sketches.append(sketch(found))
                short.append(marks(found))
                counted.append(int(np.searchsorted(found, COUNTED)))
                listed.append(found[: max(counted[-1], quarter(n))].view(np.int64))
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(short, pa.list_(pa.int64())), pa.array(counted, pa.int32()), pa.array(listed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=["doc_id", "key_id", "key_text", "set_id", "n", "sketch", "marks", "counted", "listed"])

    rows = docs.select(F.col("doc_id").cast("long"), *document_key(), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, key_id long, key_text long, set_id long, n long, sketch binary, marks array<long>, counted int, listed array<long>")


def index_lists(sets: DataFrame, path: str) -> DataFrame:
    """``shingle``, ``set_id``, ``n`` and ``position`` for shingles that several sets have among their first quarter."""
    sized = sets.groupBy("set_id").agg(F.first("n").alias("n"), F.first("counted").alias("counted"))
    entries = sets.select("set_id", F.posexplode("listed").alias("place", "shingle")).repartition("shingle").dropDuplicates(["shingle", "set_id"])
    shared = stored(entries.withColumn("n_sets", F.expr("count(*) OVER (PARTITION BY shingle)")).where("n_sets > 1"), f"{path}/shared")
    # Counted shingles come by number of sets, those that no other set has first; the rest keep their place by hash.
    rare_first = "PARTITION BY set_id ORDER BY place >= counted, n_sets, shingle"
    ranked = shared.join(sized, "set_id").selectExpr(
        "*", f"row_number() OVER ({rare_first}) AS number", "count_if(place < counted) OVER (PARTITION BY set_id) AS n_counted"
    )
    position = F.expr("if(place < counted, counted - n_counted + number - 1, place)")
    first = ranked.select("shingle", "set_id", "n", position.alias("position")).where("position <= n - ceil(3 * n / 4)")
    return first.withColumn("n_sets", F.expr("count(*) OVER (PARTITION BY shingle)")).where("n_sets > 1").drop("n_sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose sets are similar, compared in full."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, x, y = (c.to_pylist() for c in batch.columns)
            keep = [7 * least_difference(p, q) <= m for m, p, q in zip(n, x, y, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def equal_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for p, q in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if p != last:
                    last, known = p, shingles(p)
                other = shingles(q)
                both = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * both >= 75 * (len(known) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = sets.groupBy("set_id").agg(F.min(F.struct("key_id", "key_text")).alias("key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    side = lambda name: one.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where("100 * least(n_a, n_b) >= 75 * greatest(n_a, n_b)")
    likely = stored(sized.select("a", "b", F.col("n_a") + F.col("n_b"), "sketch_a", "sketch_b").mapInArrow(near, "a long, b long"), f"{path}/likely")
    ends = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = stored(one.join(ends, "set_id").select("set_id", "key.*"), f"{path}/ends")
    texts = docs.select("text", *document_key()).join(small(keys), ["key_id", "key_text"]).dropDuplicates(["set_id"])
    texts = stored(texts.select("set_id", "text"), f"{path}/texts")
    side = lambda name: texts.select(F.col("set_id").alias(name), F.col("text").alias(f"text_{name}"))
    both = likely.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(equal_enough, "a long, b long"), f"{path}/similar")


def joined_groups(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """Components (id, component_id) after adding pairs (a, b), of which many join the same two components."""
    side = lambda name: known.select(F.col("id").alias(name), F.col("component_id").alias(f"of_{name}"))
    links = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    merged = connected_components(links.distinct(), "a", "b")
    new = merged.select("id", F.col("id").alias("component_id")).join(known.select("id"), "id", "left_anti")
    last = merged.select(F.col("id").alias("component_id"), F.col("component_id").alias("last"))
    return known.unionByName(new).join(last, "component_id", "left").select("id", F.coalesce("last", "component_id").alias("component_id"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``n_shingles``, ``component_id`` and ``first_of_group``, true for one row a group."""
    path = run_dir(docs.sparkSession, "similar_documents")
    sets = stored(shingle_sets(docs), f"{path}/sets")
    shared = stored(index_lists(sets, path), f"{path}/lists")
    weighed = shared.join(shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_shared")), "set_id")
    central = weighed.groupBy("shingle").agg(F.max(F.struct("n_shared", "set_id"))["set_id"].alias("a"))
    stars = shared.join(central, "shingle").where("set_id != a").select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b"))
    first = similar_pairs(stars.distinct(), sets, docs, f"{path}/first")
    known = stored(connected_components(first, "a", "b"), f"{path}/known")
    placed = shared.join(known.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component_id", F.coalesce("component_id", "set_id"))
    open_lists = placed.groupBy("shingle").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x < y").select("shingle")
    rest = stored(placed.join(open_lists, "shingle").select("shingle", "set_id", "n", "position", "component_id"), f"{path}/rest")
    # Two sets that already met in a list before this one need not be compared again.
    rest = rest.withColumn("before", F.expr("collect_list(shingle) OVER (PARTITION BY set_id ORDER BY position ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"))
    # Similar sets share 3/7 of their summed sizes at least, all of it from their first common shingle on.
    fits = "l.set_id < r.set_id AND l.component_id != r.component_id AND 7 * (least(l.n - l.position, r.n - r.position)) >= 3 * (l.n + r.n)"
    differ = " + ".join(f"bit_count(l.marks[{i}] ^ r.marks[{i}])" for i in range(MARKS))
    marked = rest.join(sets.groupBy("set_id").agg(F.first("marks").alias("marks")), "set_id")
    others = marked.alias("l").join(marked.alias("r"), "shingle").where(f"{fits} AND 7 * ({differ}) <= l.n + r.n AND NOT arrays_overlap(l.before, r.before)").selectExpr("l.set_id AS a", "r.set_id AS b").distinct()
    second = similar_pairs(others, sets, docs, f"{path}/second")
    groups = stored(joined_groups(known, second), f"{path}/groups")
    alone = F.when(F.col("n") == 0, F.struct("key_id", "key_text")).otherwise(F.struct(F.lit(0).cast("long").alias("key_id"), F.coalesce("component_id", "set_id").alias("key_text")))
    rows = sets.drop("sketch", "marks", "counted", "listed").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    rows = rows.select("doc_id", "key_id", "key_text", "n", alone.alias("component"), (F.col("n") == 0).alias("empty"))
    named = rows.groupBy("component", "empty").agg(F.min("doc_id").alias("component_id"), F.min(F.struct("key_id", "key_text")).alias("head"))
    return rows.join(named, ["component", "empty"]).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        (F.struct("key_id", "key_text") == F.col("head")).alias("first_of_group"), "key_id", "key_text",
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that resemble another: the first of each group stays."""
    heads = similar_groups(docs).where("first_of_group").select(F.col("key_id").alias("_key_id"), F.col("key_text").alias("_key_text"))
    key = ["_key_id", "_key_text"]
    return keyed(docs).join(heads, key, "left_semi").dropDuplicates(key).select(*docs.columns)


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the smallest id that it is linked to, directly or through others."""
    return similar_groups(table(spark, source_dir, "documents")).select("doc_id", "n_shingles", "component_id")
