"""Removal of repeated 400-byte strings against a count of all of them; all texts are made up."""

import hashlib
import random
import tempfile
from collections import Counter

import corpus

from cobuy.llm import repeated_substrings


def passages(seed):
    """Texts that share passages of lengths around the limit, cut and joined at odd places."""
    rng = random.Random(seed)
    source = corpus.prose(rng, 2500)
    out = []
    for i in range(60):
        a, n = rng.randrange(len(source) - 1500), rng.choice([390, 398, 399, 400, 401, 410, 600, 1400])
        out.append((i, corpus.prose(rng, rng.choice([1, 40])) + source[a : a + n] + corpus.prose(rng, rng.choice([1, 60])), None, None, None))
    return out


def plain_result(rows):
    raw = [(r[1] or "").encode() for r in rows]
    seen = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    out = Counter()
    for r, b in zip(rows, raw, strict=True):
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = bytes(gone).replace(b"\0", b" ").split()
        left = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out[r[0], len(b), sum(gone), len(spans), hashlib.sha256(left).hexdigest()] += 1
    return out


def test_removal_equals_a_count_of_all_strings(spark):
    for rows in (passages(5), corpus.rows(), []):
        folder = tempfile.mkdtemp(prefix="cobuy-case-")
        spark.createDataFrame(rows, corpus.SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
        got = repeated_substrings.deduplicated_substrings(spark, folder).collect()
        assert Counter(map(tuple, got)) == plain_result(rows)


def test_a_passage_with_many_surroundings_is_spread_over_tasks(spark, monkeypatch):
    """Lowering the bound makes nearly every repeated sample count as one with too many surroundings."""
    rng = random.Random(8)
    notice = corpus.prose(rng, 90)[:450]
    hot = [(i, corpus.prose(rng, 12)[: rng.randrange(60)] + notice + corpus.prose(rng, 12)[: rng.randrange(60)] * (i % 3), None, None, None) for i in range(150)]
    calls = []
    spread = repeated_substrings.spread_starts
    monkeypatch.setattr(repeated_substrings, "spread_starts", lambda *a: calls.append(1) or spread(*a))
    for bound, rows in ((1, passages(6)), (20, hot), (1, corpus.rows())):
        monkeypatch.setattr(repeated_substrings, "BUCKET", bound)
        folder = tempfile.mkdtemp(prefix="cobuy-case-")
        spark.createDataFrame(rows, corpus.SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
        got = repeated_substrings.deduplicated_substrings(spark, folder).collect()
        assert Counter(map(tuple, got)) == plain_result(rows)
    assert len(calls) >= 2
