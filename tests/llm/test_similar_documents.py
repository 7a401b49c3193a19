"""Similarity groups against a comparison of all pairs; all texts are made up."""

import random
import re
from collections import Counter

import corpus

from cobuy.llm import similar_documents


def plain_set(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    sets, group = [plain_set(r[1]) for r in rows], list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                group[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root(i)] = min(least.get(root(i), r[0]), r[0])
    return Counter((r[0], len(s), least.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


def near_copies(seed):
    rng = random.Random(seed)
    out = corpus.texts(seed)
    for _ in range(6):
        base = corpus.prose(rng, rng.choice([12, 60, 150])).split(" ")
        for _ in range(15):  # chains of edits, so that groups hold pairs that are not similar themselves
            spot = rng.randrange(len(base))
            base = [*base[:spot], corpus.prose(rng, 1), *base[spot + 1 :]]
            out.append(" ".join(base))
    return [(7 * i % 1009, t, None, None, None) for i, t in enumerate(out)]


def test_groups_equal_all_pairs(spark):
    for rows in (corpus.rows(), near_copies(3)):
        got = similar_documents.similar_groups(spark.createDataFrame(rows, corpus.SCHEMA).repartition(3)).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain_groups(rows)


def test_empty_table(spark):
    assert similar_documents.similar_groups(spark.createDataFrame([], corpus.SCHEMA)).count() == 0
