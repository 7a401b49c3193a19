"""Positional index over a corpus, and benchmark phrases found through it.

Every window of 13 words of a benchmark item is looked up by its rarest word.
The index stores, for each occurrence of such a word in the corpus, the
document, the position and the words around it. Shifting a posting by the
word's offset in the window gives the only place where the window can start;
it matches if the stored neighbours equal the window's other words.

Near copies, with words changed, left out or in another order, are stretches of
text that hold most of a window's words. A stretch may lack the rarest one, so
each window is looked up by as many of its rarest words as it takes for every
such stretch to hold one of them.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case. Defined results: null and empty texts have no words; items shorter
than a window are one window; items without words are never found; rows equal
in id and text are one document, and all of them get its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.tables import document_key, keyed, small, stored, table
from cobuy.workspace import run_dir

WINDOW = 13


def words(text: Column) -> Column:
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def phrase_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Windows of the items (item_id, text): ``item_id`` and ``phrase``, an array of words."""
    cut = items.select(F.col("item_id").cast("string"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.expr(f"transform(sequence(1, greatest(size(w) - {width - 1}, 1)), i -> slice(w, i, {width}))")
    return cut.select("item_id", F.explode(starts).alias("phrase")).distinct()


def corpus_words(docs: DataFrame) -> DataFrame:
    """Postings of the corpus: document key, word and position, with the document's words at hand."""
    cut = docs.select(*document_key(), words(F.col("text")).alias("w"))
    return cut.select("key_id", "key_text", "w", F.posexplode("w").alias("position", "word"))


def word_counts(docs: DataFrame, windows: DataFrame, path: str) -> DataFrame:
    """How often the corpus has each word of the windows; words that it lacks are left out."""
    terms = stored(windows.select(F.explode("phrase").alias("word")).distinct(), f"{path}/terms")
    return stored(corpus_words(docs).select("word").join(small(terms), "word").groupBy("word").count(), f"{path}/counts")


def anchor_windows(docs: DataFrame, windows: DataFrame, path: str) -> DataFrame:
    """Windows with their rarest word in the corpus (``word``) and its ``offset``.

    Windows with a word that the corpus lacks can't occur and are left out.
    """
    counts = word_counts(docs, windows, path)
    each = windows.select("item_id", "phrase", F.posexplode("phrase").alias("offset", "word")).join(counts, "word", "left")
    best = each.groupBy("item_id", "phrase").agg(
        F.min(F.struct("count", "word", "offset")).alias("rarest"), F.count(F.when(F.col("count").isNull(), 1)).alias("n_absent")
    )
    return best.where("n_absent = 0").select("item_id", "phrase", "rarest.word", "rarest.offset")


def build_postings(docs: DataFrame, terms: DataFrame, path: str, width: int = WINDOW) -> DataFrame:
    """Store the index: each occurrence of the terms with up to ``width - 1`` words on either side.

    The neighbours are cut out before the terms are looked up, so that no row
    takes its whole document along if that needs a shuffle.
    """
    side = width - 1
    around = F.expr(f"slice(w, greatest(position - {side}, 0) + 1, least(position, {side}) + {width})")
    places = corpus_words(docs).select(
        "word", "key_id", "key_text", "position", F.least("position", F.lit(side)).alias("n_before"), around.alias("around")
    )
    return stored(places.join(small(terms), "word"), path)


def exact_matches(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of the windows: document key, ``item_id``, first word's position and length."""
    placed = F.expr("n_before >= offset AND slice(around, greatest(n_before - offset, 0) + 1, size(phrase)) = phrase")
    return postings.join(windows, "word").where(placed).select(
        "key_id", "key_text", "item_id", (F.col("position") - F.col("offset")).alias("start"), F.size("phrase").alias("length")
    )


def lookup_words(docs: DataFrame, windows: DataFrame, min_words: int, path: str) -> DataFrame:
    """Windows with every word (``word``) that they must be looked up by to find ``min_words`` of their words.

    A stretch with that many of a window's n distinct words lacks at most
    n - min_words, so it has one of the n - min_words + 1 rarest. Words that the
    corpus lacks are the rarest, but need no look-up.
    """
    each = windows.select("item_id", "phrase", F.explode(F.array_distinct("phrase")).alias("word"))
    counted = each.join(word_counts(docs, windows, path), "word", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    ranked = counted.groupBy("item_id", "phrase").agg(F.array_sort(F.collect_list(F.struct("count", "word"))).alias("rarest"))
    rare = F.expr(f"filter(slice(rarest, 1, greatest(size(rarest) - {min_words - 1}, 0)), x -> x.count > 0)")
    return ranked.select("item_id", "phrase", F.explode(rare).alias("rare")).select("item_id", "phrase", "rare.word")


def proximity_matches(postings: DataFrame, windows: DataFrame, min_words: int, width: int = WINDOW) -> DataFrame:
    """Stretches of ``width`` words with at least ``min_words`` of a window's distinct words, in any order.

    Gives document key, ``item_id``, the first word's position (``start``) and
    the most words shared with one window (``n_shared``).
    """
    near = postings.join(windows, "word").where(F.size(F.array_intersect("around", "phrase")) >= min_words)
    stretches = F.expr(
        f"transform(sequence(0, greatest(size(around) - {width}, 0)), i -> struct(position - n_before + i AS start,"
        f" size(array_intersect(slice(around, i + 1, {width}), phrase)) AS n_shared))"
    )
    each = near.select("key_id", "key_text", "item_id", F.explode(stretches).alias("s")).where(F.col("s.n_shared") >= min_words)
    return each.groupBy("key_id", "key_text", "item_id", F.col("s.start").alias("start")).agg(F.max("s.n_shared").alias("n_shared"))


def near_matches(docs: DataFrame, items: DataFrame, min_words: int = 10) -> DataFrame:
    """All stretches of the documents that hold at least ``min_words`` words of a window of the items."""
    path = run_dir(docs.sparkSession, "near_phrases")
    windows = stored(phrase_windows(items), f"{path}/windows")
    looked_up = stored(lookup_words(docs, windows, min_words, path), f"{path}/lookups")
    terms = stored(looked_up.select("word").distinct(), f"{path}/lookup_words")
    return proximity_matches(build_postings(docs, terms, f"{path}/postings"), looked_up, min_words)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark phrases, the items found, and the verdict.

    A document is contaminated if at least one in twenty of its words is hit.
    """
    path = run_dir(docs.sparkSession, "phrase_index")
    windows = stored(phrase_windows(items), f"{path}/windows")
    anchored = stored(anchor_windows(docs, windows, path), f"{path}/anchors")
    terms = stored(anchored.select("word").distinct(), f"{path}/anchor_words")
    matches = exact_matches(build_postings(docs, terms, f"{path}/postings"), anchored)
    found = stored(matches.distinct(), f"{path}/matches")
    key = ["key_id", "key_text"]
    # A word is counted by the last occurrence that begins at or before it: runs are merged without listing words.
    spans = found.groupBy(*key, "start").agg(F.max("length").alias("length"))
    reach = F.max(F.col("start") + F.col("length")).over(Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest(F.col("start"), F.coalesce(reach, F.lit(0))))
    hit = spans.withColumn("fresh", fresh).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    listed = found.groupBy(*key).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    sizes = docs.select("doc_id", *document_key(), F.greatest(F.size(words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    out = sizes.join(hit.join(listed, key), key, "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), *key,
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    bad = contamination(docs, items).where("contaminated").select(F.col("key_id").alias("_key_id"), F.col("key_text").alias("_key_text"))
    return keyed(docs).join(bad.distinct(), ["_key_id", "_key_text"], "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document judged against the benchmark, with a digest of the items it holds."""
    judged = contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated"
    )
