"""Group words with the likely misspellings of them: variants that one edit apart, and much rarer.

The vocabulary is a finite-state acceptor. Composed with a transducer that
inserts, deletes or replaces one letter, and with itself again, it accepts
exactly the pairs of words that are one edit apart; these are read off the
composition. No task holds the whole acceptor:

1. Words of a length m and of m + 1 form a part, since one edit joins no others.
2. A part with more than ``LIMIT`` words is cut in two: an edit in the first half
   of a word leaves the last letters alone, one in the second half the first.
   So each word goes to two smaller parts, one of words with the same first
   letters (those behind one state of the acceptor), one of words with the same
   last letters. Parts that are still too large are cut again.
3. A task builds the minimal acceptor of one part at a time, from the letters
   that its words don't share, and enumerates the pairs that the composition
   accepts. Each pair is found in one part only.

A word's form is the most frequent word next to it, if that is at least
``RATIO`` times as frequent. Following forms leads to the root of a word.

Defined results: words are runs of Latin letters, A-Z taken as a-z; null texts
have none; of equally frequent neighbours the first in code-point order counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.llm.tables import small, stored
from cobuy.workspace import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_LETTERS = r"[^A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
LIMIT = 20_000  # words in one acceptor

PART = ["m", "head", "tail", "shared"]


def words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every word of every text."""
    runs = F.explode(F.split(F.translate("text", UPPER, LOWER), NOT_LETTERS))
    return docs.select("doc_id", runs.alias("word")).where("word != ''")


def vocabulary(found: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs, of the words that are long and frequent enough."""
    counts = found.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


class Acceptor:
    """The minimal automaton of a sorted list of words, which also numbers them in their order."""

    def __init__(self, sorted_words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []  # letter: state, number of words before it
        self.size: list[int] = []  # words accepted from a state on
        known: dict[tuple, int] = {}
        path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
        last = ""
        for word in [*sorted_words, ""]:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            while len(path) > shared + 1:
                (final,), arcs = path.pop()
                path[-1][1][last[len(path) - 1]] = self.state(known, final, arcs)
            for letter in word[shared:]:
                path.append(([False], {}))
            if word:
                path[-1][0][0] = True
            last = word
        self.start = self.state(known, path[0][0][0], path[0][1])

    def state(self, known: dict[tuple, int], final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        if key not in known:
            known[key] = len(self.arcs)
            before, numbered = int(final), {}
            for letter, target in arcs.items():
                numbered[letter] = target, before
                before += self.size[target]
            self.final.append(final)
            self.arcs.append(numbered)
            self.size.append(before)
        return known[key]

    def common(self, p: int, q: int, i: int, j: int, not_first: str = "") -> Iterator[tuple[int, int]]:
        """Numbers of the words that end alike from two states on; ``i`` and ``j`` are the numbers so far."""
        open_states = [(p, q, i, j, not_first)]
        while open_states:
            p, q, i, j, skipped = open_states.pop()
            if p == q and not skipped:  # equal states accept the same endings
                yield from zip(range(i, i + self.size[p]), range(j, j + self.size[p]))
                continue
            if self.final[p] and self.final[q]:
                yield i, j
            others = self.arcs[q]
            for letter, (target, before) in self.arcs[p].items():
                if letter in others and letter != skipped:
                    open_states.append((target, others[letter][0], i + before, j + others[letter][1], ""))

    def neighbours(self) -> list[tuple[int, int]]:
        """Numbers of all pairs of words that are one edit apart, each pair once.

        A state pairs the endings that differ at its first letter and takes over the pairs of the states after it.
        """
        pairs: list[list[tuple[int, int]]] = []
        for p, arcs in enumerate(self.arcs):  # a state comes after those that it leads to
            here: list[tuple[int, int]] = []
            ahead = list(arcs.items())
            for k, (letter, (target, before)) in enumerate(ahead):
                here.extend((i + before, j + before) for i, j in pairs[target])
                here.extend(self.common(p, target, 0, before, letter))
                for _, (other, before_other) in ahead[k + 1 :]:
                    here.extend(self.common(target, other, before, before_other))
            pairs.append(here)
        return pairs[self.start]


def near_in_part(part: tuple, rows: list[tuple[str, int]]) -> Iterator[tuple[str, int, str, int]]:
    """Pairs (word, n, word, n) of one part that are one edit apart and belong to it."""
    m, head, tail, _ = part
    inner = sorted((word[head : len(word) - tail], word, n) for word, n in rows)
    open_letters = m - head - tail
    if all(len(w) > open_letters for w, _, _ in inner):
        return
    for i, j in Acceptor([w for w, _, _ in inner]).neighbours():
        (a, *left), (b, *right) = inner[i], inner[j]
        # Pairs of two longer words belong to the next m, pairs that differ only later to a later part.
        if min(len(a), len(b)) == open_letters and (tail == 0 or a[:open_letters] != b[:open_letters]):
            yield *left, *right


def near_words(parts: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, in both directions: ``word``, ``near`` and ``near_n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[str, str, int]] = []
        for part, members in groupby(rows, key=lambda r: r[:4]):
            listed = [r[4:] for r in members]
            if len(listed) > 1:
                for a, n, b, k in near_in_part(part, listed):
                    found += [(a, b, k), (b, a, n)]
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["word", "near", "near_n"])

    dealt = parts.select(*PART, "word", "n").repartition(*PART).sortWithinPartitions(*PART)
    return dealt.mapInArrow(run, "word string, near string, near_n long")


def shared_letters() -> Column:
    return F.expr("concat(left(word, head), '|', right(word, tail))")


def acceptor_parts(counted: DataFrame, path: str, limit: int = LIMIT) -> Iterator[DataFrame]:
    """Rows of the vocabulary with the part that they belong to, in tables of parts of at most ``limit`` words.

    Parts whose words differ in one place only aren't cut further; the alphabet bounds their size.
    """
    size = F.length("word")
    whole = counted.select(F.explode(F.array(size, size - 1)).alias("m"), F.lit(0).alias("head"), F.lit(0).alias("tail"), "word", "n")
    rows, level = whole.withColumn("shared", shared_letters()), 0
    while True:
        rows = stored(rows, f"{path}/{level}")
        large = stored(rows.where("m - head - tail > 1").groupBy(*PART).count().where(F.col("count") > limit).select(*PART), f"{path}/large{level}")
        if large.isEmpty():
            yield rows
            return
        large = small(large)
        yield rows.join(large, PART, "left_anti")
        half = F.expr("int((m - head - tail) / 2)")
        ends = [F.struct("head", (F.expr("m - head") - half).alias("tail")), F.struct((F.col("head") + half).alias("head"), "tail")]
        cut = rows.join(large, PART, "left_semi").select("m", F.explode(F.array(*ends)).alias("open"), "word", "n")
        rows, level = cut.select("m", "open.*", "word", "n").withColumn("shared", shared_letters()), level + 1


def follow_forms(forms: DataFrame, path: str) -> DataFrame:
    """``word`` and ``root``, where its forms lead to, for the words in ``forms`` (word, form).

    Each round doubles the steps taken. Forms grow in frequency by ``RATIO``, so few rounds reach every root.
    """
    roots, level = stored(forms.select("word", F.col("form").alias("root")), f"{path}/0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        level += 1
        moved = stored(moved, f"{path}/{level}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def grouped_words(found: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for the vocabulary of ``found``, one row per occurrence of a ``word``."""
    path = run_dir(found.sparkSession, "spelling_variants")
    counted = stored(vocabulary(found), f"{path}/vocabulary")
    pairs = None
    for parts in acceptor_parts(counted, f"{path}/parts", limit):
        pairs = near_words(parts) if pairs is None else pairs.unionByName(near_words(parts))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left").withColumn("known", -F.col("best.rank") >= RATIO * F.col("n"))
    rows = stored(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("known"), F.col("best.near")).alias("form"), F.when(F.col("known"), -F.col("best.rank")).alias("form_n")),
        f"{path}/forms",
    )
    roots = follow_forms(rows.where("form IS NOT NULL"), f"{path}/roots")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
