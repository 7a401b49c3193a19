"""Quality rules as a ledger: each rule is judged once, policies only read its bits.

``measure`` writes per document the measurements and ``fail_bits``, an integer
whose bit i says that rule i failed. A policy is a named set of rules; applying
or comparing policies reads the ledger's bits and never the texts again.

Defined results: null and empty texts have no words and fail ``few_words``;
every row is judged by itself, so repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import map_texts, table

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
PHRASE = 8

#: Conditions under which a rule fails, over the measurements; a rule's place is its bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 25 * n_words)",
}
BASE = ("few_words", "repeated_phrases")
POLICIES = {"base": BASE, "v1": tuple(RULES)}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_phrase_words(words: list[bytes]) -> int:
    """Words inside any 8-word phrase that the text holds twice or more."""
    n = len(words) - PHRASE + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    step = 1
    while step < PHRASE:  # ids of phrases of 2, 4, then 8 words
        ids = np.unique(ids[:-step] * (len(words) + 1) + ids[step:], return_inverse=True)[1]
        step *= 2
    twice = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[PHRASE:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip(SPACE)]
    chars = len(text) - (len(raw) - len(raw.translate(None, SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated_phrase_words(words)


def measure(docs: DataFrame, whole: bool = False) -> DataFrame:
    """The ledger: ``doc_id``, or with ``whole`` the row, the measurements and ``fail_bits`` for every row of ``docs``."""
    bits = " + ".join(f"CASE WHEN {rule} THEN {1 << i}L ELSE 0L END" for i, rule in enumerate(RULES.values()))
    return map_texts(docs, lambda texts: [measure_text(t) for t in texts], MEASURES, whole).withColumn("fail_bits", F.expr(bits))


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in POLICIES[policy])


def passes(policy: str):
    return F.col("fail_bits").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def passing_documents(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` that a policy keeps."""
    return measure(docs, whole=True).where(passes(policy)).select("document.*")


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those only it rejects (kept without the rule)."""
    mask = policy_mask(policy)
    per_mask = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        per_mask.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only"),
        )
    )


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measurements with the verdicts of the base and the current policy."""
    ledger = measure(table(spark, source_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "fail_bits",
    )
