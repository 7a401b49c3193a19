"""The quality classifier: counts and fit against plain Python, held-out labels, odd rows. All texts are made up."""

import random

import numpy as np
import pytest

from cobuy.llm import quality_classifier as qc

DOC, LABEL = "doc_id long, text string", "doc_id long, label int"


def grams(text):
    data = (text or "").encode()
    value = lambda i: int.from_bytes(data[i : i + 4], "little") * 2654435761 % 2**32 >> 32 - qc.BITS
    return sorted({value(i) for i in range(len(data) - 3)})


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    good, bad = ["the river runs", "a quiet town", "she wrote", "in winter", "they agreed"], ["CLICK here", "buy now!!", "$$$ free", "win win", "a quiet offer"]
    text = lambda label: " ".join(rng.choices(good if label else bad, k=rng.randint(3, 40)) + rng.choices(good + bad, k=4))
    return [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]


def frames(spark, rows):
    return spark.createDataFrame([r[:2] for r in rows], DOC).repartition(3), spark.createDataFrame([(r[0], r[2]) for r in rows], LABEL)


def test_features_and_their_packing():
    for text in (None, "", "abc", "abcd", "ÀÉ abcd abcd", "".join(map(chr, range(300, 40_000)))):
        found = qc.features(text)
        assert found.tolist() == grams(text) == qc.unpacked(qc.packed(found)).tolist()
        assert len(qc.packed(found)) <= 1 << 15


def test_counts_by_class(spark, rows, scratch_dir):
    table = spark.createDataFrame([(t, y, i / 600) for i, t, y in rows], "text string, label int, draw double").repartition(4)
    counted = qc.class_counts(table, 0.5, f"{scratch_dir}/counts")
    got = qc.sum_arrays(counted.where("kind = -1")).reshape(2, -1)
    expected = np.zeros((2, (1 << qc.BITS) + 1), np.int64)
    for _, text, label in rows:
        expected[label, [*grams(text), -1]] += 1
    assert (got == expected).all()
    assert sorted((r.kind, bytes(r.data)) for r in counted.where("kind >= 0").collect()) == sorted((y, qc.packed(qc.features(t))) for i, t, y in rows if i < 300)


def test_fit_reaches_the_least_hinge_loss(monkeypatch):
    """The fit minimises |w|^2 / 2 + sum of cost * hinge loss: no small step from it does better."""
    monkeypatch.setattr(qc, "EPOCHS", 400)
    rng = np.random.default_rng(1)
    rows = [np.append(np.flatnonzero(rng.random(12) < 0.5), 12) for _ in range(60)]
    signs, ratios = np.where(np.array([0 in r for r in rows]) ^ (rng.random(60) < 0.1), 1, -1), np.append(rng.normal(size=12), 1.0)
    cost = qc.COST * 60 / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))
    x = np.array([[ratios[j] if j in r else 0 for j in range(13)] for r in rows])
    loss = lambda w: w @ w / 2 + (cost * np.maximum(0, 1 - signs * (x @ w))).sum()
    found = qc.fit_hinge(rows, signs, ratios) / ratios
    assert all(loss(found) <= loss(found + step) + 1e-3 for step in rng.normal(scale=0.02, size=(300, 13)))


def test_held_out_labels_and_odd_texts(spark, rows):
    docs, labels = frames(spark, [r for r in rows if r[0] % 5])
    weights = qc.train(docs, labels)
    odd = [(10**6, None, 0), (10**6 + 1, "", 0), (None, "a quiet town", 1), (10**6 + 2, "the river runs " * 50_000, 1)]
    unseen, _ = frames(spark, [r for r in rows if r[0] % 5 == 0] + odd + odd[-1:])
    scores = [(r.doc_id, r.score) for r in qc.score(unseen, weights).collect()]
    assert len(scores) == 125 and all(0 <= s <= 1 for _, s in scores)
    truth = {i: y for i, _, y in rows}
    assert sum((s >= 0.5) == truth[i] for i, s in scores if i in truth) >= 114
    known = dict(scores)
    assert known[10**6] == known[10**6 + 1]  # nothing to judge by
    assert sum(i == 10**6 + 2 for i, _ in scores) == 2


@pytest.mark.parametrize("label", [0, 1, None])
def test_one_class_or_none(spark, rows, label):
    docs, labels = frames(spark, [(i, t, label) for i, t, _ in rows[:50]])
    weights = qc.train(docs, labels.where("label IS NOT NULL"))
    (found,) = {r.score for r in qc.score(docs, weights).collect()}
    assert {0: found < 0.1, 1: found > 0.9, None: abs(found - 0.5) < 0.01}[label]
    assert qc.score(docs.limit(0), weights).count() == 0


def test_sample_bounds_what_is_learnt_from(spark, rows, monkeypatch):
    seen = []
    counts = qc.class_counts
    monkeypatch.setattr(qc, "class_counts", lambda table, *rest: seen.append(table.count()) or counts(table, *rest))
    qc.train(*frames(spark, rows), counted=100, fitted=50)
    assert 60 < seen[0] < 140
