"""Quality scores from a linear model on n-grams weighted by naive Bayes log-count ratios.

A text's features are the byte 4-grams it contains, hashed to a fixed table.
They are counted by class over about ``COUNTED`` labelled rows; the log of the
counts' ratio scales each feature, and a linear hinge-loss model is fitted on
the scaled features of about ``FITTED`` of these rows by dual coordinate
descent. A part of those turns margins into probabilities. The rows are drawn
from the labels alone, so that only their texts are looked at before scoring.

Defined results: null and empty texts have no features and get the score that
the model's constant gives; rows without a label are scored but never learnt
from; a document with both labels counts as good; if all labels agree, every
score is near their share of ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.tables import sum_arrays, table
from cobuy.workspace import run_dir

BITS = 18
COUNTED = 24_000  # labelled rows to learn from, if there are so many
FITTED = 6_000
EPOCHS = 12
COST = 0.1


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the hashed 4-grams in a text."""
    b = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.uint32)
    grams = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return np.unique((grams * np.uint32(2654435761)) >> np.uint32(32 - BITS))


def packed(found: np.ndarray) -> bytes:
    """Feature numbers as a list, or as bits where those are shorter: 32 KB at most, however long the text."""
    if len(found) < 1 << (BITS - 5):
        return found.astype(np.uint32).tobytes()
    bits = np.zeros(1 << BITS, bool)
    bits[found] = True
    return np.packbits(bits).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    if len(data) < 1 << (BITS - 3):
        return np.frombuffer(data, np.uint32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8))).astype(np.uint32)


def class_counts(rows: DataFrame, share: float, path: str) -> DataFrame:
    """Rows (text, label, draw) reduced to feature counts by class, and the sample's features.

    ``kind`` is -1 for counts, one row per task, and else the label of a sampled row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            kinds, found = [], []
            for text, label, draw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                f = features(text)
                counts[label, f] += 1
                counts[label, -1] += 1
                if draw < share:
                    kinds.append(label)
                    found.append(packed(f))
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(found, pa.binary())], names=["kind", "data"])
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["kind", "data"])

    rows.mapInArrow(run, "kind int, data binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the ratio-scaled features (the last is the constant) by dual coordinate descent."""
    weights, dual = np.zeros(len(ratios)), np.zeros(len(rows))
    values = [ratios[r] for r in rows]
    norms = np.array([v @ v for v in values])
    cost = COST * len(rows) / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0), cost[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights * ratios


def fit_probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and constant of a logistic curve through the margins, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - labels) + 1e-2 * theta
        theta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(theta[0]), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, counted: int = COUNTED, fitted: int = FITTED) -> np.ndarray:
    """Feature weights and a constant, from the texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) covers.

    ``counted`` and ``fitted`` bound about how many rows are learnt from; the ids drawn are sent to all executors.
    """
    path = run_dir(docs.sparkSession, "quality_classifier")
    n = max(labels.count(), 1)
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)).alias("draw")
    ids = labels.select("doc_id", F.col("label").cast("int").alias("label"), draw).where(F.col("draw") < counted / n)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label", "draw")
    counted = class_counts(rows, fitted / n, f"{path}/counts")
    total = sum_arrays(counted.where("kind = -1"))
    counts = np.zeros((2, (1 << BITS) + 1)) if total is None else total.reshape(2, -1)
    if not counts[:, -1].all():
        share = (counts[1, -1] + 0.5) / (counts[:, -1].sum() + 1)
        return np.append(np.zeros(1 << BITS), np.log(share / (1 - share)))
    smooth = counts[:, :-1] + 1.0
    ratios = np.append(np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum()), 1.0)
    drawn = counted.where("kind >= 0").collect()
    drawn.sort(key=lambda r: (r.data, r.kind))
    labels = np.array([r.kind for r in drawn], float)
    rows = [np.append(unpacked(r.data), np.uint32(1 << BITS)) for r in drawn]
    held = np.arange(len(rows)) % 4 == 0  # only for the curve from margins to probabilities
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = True
    fit = ~held if not held.all() else held
    weights = fit_hinge([r for r, f in zip(rows, fit, strict=True) if f], labels[fit] * 2 - 1, ratios)
    margins = np.array([weights[r].sum() for r, h in zip(rows, held, strict=True) if h])
    slope, constant = fit_probability(margins, labels[held])
    weights *= slope
    weights[-1] += constant
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``."""
    small = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.array([small[features(t)].sum() + small[-1] for t in batch.column(1).to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the ids is held out from learning."""
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = table(spark, source_dir, "labels").where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
