"""Remove passages of three or more lines, and whole shorter texts, that occurred before.

Every run of three consecutive lines is a window, and so is the whole of a text
that has only one or two. A window whose lines make up an earlier one (by
document id, then line number) is a later occurrence, and all lines that later
occurrences cover are removed; overlapping windows thus merge into one removed
passage. The first occurrence stays whole.

Defined results: null text has no lines and stays null; blank texts under three
lines stay as they are; a text whose lines all go is empty; rows equal in id and
text are one document, and all of them get its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import document_key, table

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: document key, first line number and a 128-bit hash of its lines."""
    lines = F.split("text", "\n", -1)
    compared = (F.size(lines) >= WINDOW) | F.col("text").rlike("\\S")
    per_doc = docs.where(F.col("text").isNotNull() & compared).select(*document_key(), lines.alias("lines"))
    # Lines are picked one by one: a slice would copy the whole text's lines for every window.
    window = ", ".join(f"get(lines, i + {n})" for n in range(WINDOW))
    hashes = F.expr(
        f"transform(sequence(0, greatest(size(lines) - {WINDOW}, 0)), i -> struct(i AS line,"
        f" xxhash64({window}) AS h1, xxhash64('b', {window}) AS h2))"
    )
    return per_doc.select("key_id", "key_text", F.explode(hashes).alias("w")).select("key_id", "key_text", "w.*")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with cleaned text, ``n_lines`` before and ``n_removed_lines``."""
    windows = line_windows(docs)
    place = F.struct("key_id", "key_text", "line")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = windows.join(repeated.drop("last"), ["h1", "h2"]).where(place != F.col("first"))
    covered = later.select("key_id", "key_text", F.explode(F.expr(f"sequence(line, line + {WINDOW - 1})")).alias("line"))
    marks = covered.groupBy("key_id", "key_text").agg(F.sort_array(F.collect_set("line")).alias("covered"))
    keyed = docs.select("doc_id", "text", *document_key())
    # One flag per line up to the last covered one, so that a text's lines are passed once.
    flags = "flatten(transform(covered, (x, i) -> array_append(array_repeat(false, x - coalesce(get(covered, i - 1), -1) - 1), true)))"
    kept = F.expr(f"zip_with(split(text, '\\n', -1), {flags}, (x, gone) -> IF(gone, NULL, x))")
    out = keyed.join(marks, ["key_id", "key_text"], "left")
    n_lines = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0))
    return out.select(
        "doc_id",
        F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        # The window of a text under three lines reaches past its end.
        F.least(F.coalesce(F.size("covered"), F.lit(0)), n_lines).cast("long").alias("n_removed_lines"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return remove_repeated_lines(table(spark, source_dir, "documents"))
