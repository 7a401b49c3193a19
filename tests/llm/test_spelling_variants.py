"""Word groups against a comparison of all pairs; the texts are made up."""

import random
import re
from collections import Counter

import pytest

from cobuy.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(texts):
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    n = {w: k for w, k in counts.items() if k >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 5 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abéÉ", k=rng.randint(5, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ÀÿÀÿÀÿ", "q" * 3000, "q" * 3001]
    for w in words[:50]:
        i = rng.randrange(len(w))
        words += [w[:i] + w[i + 1 :], w[:i] + rng.choice("abé") + w[i:], w[:i] + rng.choice("abé") + w[i + 1 :]]
    bag = [w if rng.random() < 0.5 else w.upper() for i, w in enumerate(words) for _ in range(rng.choice([1, 5, 6, 25, 30, 150, 800]) if len(w) < 99 else 5)]
    rng.shuffle(bag)
    return [rng.choice([" ", "1", "\n", "ł"]).join(bag[i : i + 40]) for i in range(0, len(bag), 40)] + [None, "", "12 34"]


@pytest.mark.parametrize("limit", [spelling_variants.LIMIT, 12, 1])
def test_groups_equal_a_comparison_of_all_pairs(spark, limit):
    texts = corpus(3)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = spelling_variants.grouped_words(spelling_variants.words(docs), limit).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == groups(texts)
    assert any(r.root != r.form for r in got if r.form)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (None, "few short words")], "doc_id long, text string")
    assert spelling_variants.grouped_words(spelling_variants.words(docs)).count() == 0
