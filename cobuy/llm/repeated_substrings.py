"""Remove every byte that lies in a 400-byte string which also starts somewhere else.

Most strings are ruled out by samples, the rest are compared by hashes:

1. Samples cover the text: of any 101 neighbouring places the one whose next
   bytes hash lowest is a sample. Equal strings have equal samples, and each
   400-byte string holds the 300 bytes from its sample on.
2. Each sample is named by a hash of these 300 bytes, its rank. Samples whose
   rank occurs once rule out all strings around them; that is most of the corpus.
3. Strings around equal samples differ at most in the 100 bytes before and after
   the 300, so only these surroundings are compared, each distinct one once.
   One task compares those of several ranks.
4. A rank with more distinct surroundings than one task should hold, such as a
   notice that stands in very many texts, is spread instead. Strings at
   different distances from the sample never match, so its strings are dealt by
   ranges of that distance and by the bytes that all strings of a range share.
   Ranges get narrower until every string is known to repeat or not.

Defined results: null and empty texts stay empty; a text under 400 bytes stays
whole; a row that repeats another's id and text is one more place, so both lose
what they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import document_key, small, stored, table
from cobuy.llm.text_hashes import BASE, INVERSE, mixed, powers, prefix_sums, spans
from cobuy.workspace import run_dir

LENGTH = 400
SPREAD = 101  # neighbouring places of which one is a sample
COMMON = LENGTH - SPREAD + 1  # bytes from a sample on that every string around it holds
GRAM = 8
BUCKET = 10_000  # surroundings that one task compares at a time, on average; a rank with more is spread
WIDTHS = (25, 5, 1)  # ranges of distances from the sample that a spread rank is dealt by, one after the other


def samples(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per sample: its place, the first and last start of the strings it stands for, and the rank of its bytes."""
    none = np.zeros(0, np.int64)
    if len(raw) < LENGTH:
        return none, none, none, none
    sums = prefix_sums(raw)
    places = np.arange(len(raw) - LENGTH + SPREAD)
    grams = (sums[GRAM : GRAM + len(places)] - sums[: len(places)]) * powers(INVERSE, len(places))
    least = (mixed(grams) & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64)
    width = 1
    while width < SPREAD:  # the minimum of ever wider runs of places
        step = min(width, SPREAD - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    at = chosen[first]
    return at, first, last, spans(sums, at, at + COMMON).view(np.int64)


def rank_samples(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its keys, size, digest and its samples' ranks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [(t or "").encode() for t in batch.column(3).to_pylist()]
            ranks = [samples(np.frombuffer(r, np.uint8))[3] for r in raw]
            columns = [pa.array([len(r) for r in raw], pa.int64()), pa.array([hashlib.sha256(r).hexdigest() for r in raw], pa.string()), pa.array(ranks, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=["doc_id", "key_id", "key_text", "n_bytes", "sha256", "ranks"])

    rows = docs.select(F.col("doc_id").cast("long"), *document_key(), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, key_id long, key_text long, n_bytes long, sha256 string, ranks array<long>")


def surroundings(texts: DataFrame) -> DataFrame:
    """For the samples numbered in ``hits``: what lies before the sample and after its common bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key_id", "key_text", "place", "first", "last", "rank", "before", "after"]
        for batch in batches:
            for key_id, key_text, text, hits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = text.encode()
                at, first, last, rank = (x[np.unique(hits)] for x in samples(np.frombuffer(raw, np.uint8)))
                before = [raw[f:a] for f, a in zip(first, at, strict=True)]
                after = [raw[a + COMMON : x + LENGTH] for a, x in zip(at, last, strict=True)]
                keys = [pa.array(n, pa.int64()) for n in (np.full(len(at), key_id), np.full(len(at), key_text), at)]
                distances = [pa.array(n.astype(np.int32)) for n in (first - at, last - at)]
                yield pa.RecordBatch.from_arrays([*keys, *distances, pa.array(rank, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())], names=names)

    schema = "key_id long, key_text long, place long, first int, last int, rank long, before binary, after binary"
    return texts.select("key_id", "key_text", "text", "hits").mapInArrow(run, schema)


def repeated_starts(bucket: pa.Table) -> pa.Table:
    """Runs of neighbouring starts, relative to the sample, whose strings occur twice or more in the bucket."""
    first, last, copies, ranks = (bucket.column(c).to_numpy() for c in ("first", "last", "n", "rank"))
    befores, afters = bucket.column("before").to_pylist(), bucket.column("after").to_pylist()
    where = [np.arange(a, b + 1) for a, b in zip(first, last, strict=True)]
    hashes = []
    for b, a, starts in zip(befores, afters, where, strict=True):
        sums = prefix_sums(np.frombuffer(b + a, np.uint8))
        begin = starts + len(b)
        hashes.append(spans(sums, begin, begin + SPREAD - 1))
    rows = np.repeat(np.arange(len(where)), [len(w) for w in where])
    starts = np.concatenate(where)
    keys = np.concatenate(hashes) + mixed(ranks.view(np.uint64)[rows] + starts.astype(np.uint64) * np.uint64(BASE))
    groups = np.unique(keys, return_inverse=True)[1]
    twice = np.bincount(groups, weights=copies[rows])[groups] > 1
    joined = twice[1:] & twice[:-1] & (rows[1:] == rows[:-1])
    first_of_run, last_of_run = twice & ~np.append(False, joined), twice & ~np.append(joined, False)
    owner = bucket.select(["context", "rank"]).take(pa.array(rows[first_of_run]))
    return owner.append_column("begin", pa.array(starts[first_of_run])).append_column("end", pa.array(starts[last_of_run]))


def dealt(rows: DataFrame, width: int) -> DataFrame:
    """Cut ``rows`` into ranges of ``width`` starts, each with the bytes its strings need.

    ``shared`` names the bytes that all strings of a range hold, ``whole`` all of
    its bytes: strings can only be equal where ``shared`` is, and all of them are
    where ``whole`` is.
    """
    low, first, last, before, after = (F.col(c) for c in ("low", "first", "last", "before", "after"))
    rows = rows.withColumn("low", F.explode(F.sequence(first - F.pmod(first, F.lit(width)), last, F.lit(width))))
    high = F.least(low + width - 1, F.lit(0))
    begin, end = F.greatest(first, low), F.least(last, high)
    rows = rows.select(
        "rank", "context", "n", begin.alias("first"), end.alias("last"),
        F.xxhash64("rank", "low", F.substring(before, high - first + 1, -high), F.substring(after, F.lit(1), low + SPREAD - 1)).alias("shared"),
        F.substring(before, begin - first + 1, -begin).alias("before"), F.substring(after, F.lit(1), end + SPREAD - 1).alias("after"),
    )
    return rows.withColumn("whole", F.xxhash64("shared", "first", "last", "before", "after"))


def spread_starts(rows: DataFrame, path: str) -> DataFrame:
    """What ``repeated_starts`` finds, for ranks with too many surroundings for one task."""
    found = []
    for width in WIDTHS:
        pieces = stored(dealt(rows, width), f"{path}/dealt_{width}")
        alike, equal = (pieces.groupBy(c).agg(F.sum("n").alias("copies")).where("copies > 1").select(c) for c in ("shared", "whole"))
        left = pieces.join(alike, "shared", "left_semi").join(equal.withColumn("repeated", F.lit(True)), "whole", "left")
        left = stored(left, f"{path}/left_{width}")
        found.append(left.where("repeated").select("context", "rank", F.col("first").cast("long").alias("begin"), F.col("last").cast("long").alias("end")))
        witnesses = left.where("repeated").dropDuplicates(["whole"])  # others may repeat some of their strings only
        rows = left.where("repeated is null").unionByName(witnesses)
    return reduce(DataFrame.unionByName, found)


def distinct_surroundings(around: DataFrame) -> DataFrame:
    """Each rank's distinct surroundings with the number ``n`` of places that have them."""
    return around.groupBy("rank", "context").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("first", "last", "before", "after")])


def cut(texts: DataFrame) -> DataFrame:
    """Remove the strings that begin from ``begins`` to ``ends``; say how much went and what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans_cut, left = [], [], []
            for text, begins, ends in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                edges = np.bincount(begins, minlength=len(raw) + 1) - np.bincount(np.add(ends, LENGTH), minlength=len(raw) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                removed.append(int(gone.sum()))
                spans_cut.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                left.append(raw[~gone].tobytes())
            columns = [pa.array(removed, pa.int64()), pa.array(spans_cut, pa.int64()), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["key_id", "key_text", "n_removed", "n_spans", "kept"])

    return texts.select("key_id", "key_text", "text", "runs.begin", "runs.end").mapInArrow(run, "key_id long, key_text long, n_removed long, n_spans long, kept binary")


def remove_repeated_substrings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(all documents with their size and digest, the cut ones with ``kept``, the bytes that are left)."""
    path, key = run_dir(docs.sparkSession, "repeated_substrings"), ["key_id", "key_text"]
    ranked = stored(rank_samples(docs), f"{path}/ranked")
    each = ranked.select(*key, F.posexplode("ranks").alias("number", "rank"))
    repeated = each.groupBy("rank").count().where("count > 1").select("rank")
    hits = each.join(repeated, "rank").groupBy(*key).agg(F.collect_set("number").alias("hits"))
    hits = stored(hits, f"{path}/hits")
    texts = stored(docs.select(*document_key(), "text").join(hits, key), f"{path}/texts")
    context = F.xxhash64("first", "last", "before", "after")
    around = stored(surroundings(texts).withColumn("context", context), f"{path}/surroundings")
    kinds = around.select("rank", "context").distinct().groupBy("rank").count()
    wide = stored(kinds.where(F.col("count") > BUCKET).select("rank"), f"{path}/wide")
    some_wide, wide = not wide.isEmpty(), small(wide)
    narrow = around.join(wide, "rank", "left_anti") if some_wide else around
    buckets = 1 + around.count() // BUCKET
    bucket = F.pmod("rank", F.lit(buckets)).alias("bucket")
    runs = distinct_surroundings(narrow).groupBy(bucket).applyInArrow(repeated_starts, "context long, rank long, begin long, end long")
    if some_wide:
        runs = runs.unionByName(spread_starts(distinct_surroundings(around.join(wide, "rank", "left_semi")), path))
    found = around.select(*key, "place", "rank", "context").join(runs, ["rank", "context"])
    run = F.struct((F.col("place") + F.col("begin")).alias("begin"), (F.col("place") + F.col("end")).alias("end"))
    gone = found.groupBy(*key).agg(F.collect_set(run).alias("runs"))
    return ranked.drop("ranks"), cut(texts.dropDuplicates(key).join(gone, key))


def deduplicated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, what was removed from it, and the digest of what is left."""
    ranked, changed = remove_repeated_substrings(table(spark, source_dir, "documents"))
    left = changed.select("key_id", "key_text", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return ranked.join(left, ["key_id", "key_text"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
