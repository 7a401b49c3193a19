"""Repairs against a search through all short edit sequences' costs; the turns are made up."""

import hashlib
import itertools
import random
import re
from functools import cache

from cobuy.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def best_edits(marks):
    """Least (cost, letters) for (initial, truncated, must go) marks, by a plain search over suffixes."""
    good = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def rest(i, said, inserted):
        options = [(0, "")] if i == len(marks) and said in ("", "a") else []
        if inserted < 3:
            options += [step(3, "I", rest(i, good[said, r], inserted + 1)) for r in "ua" if (said, r) in good]
        if i < len(marks):
            initial, truncated, must_go = marks[i]
            options.append(step(4, "D", rest(i + 1, said, 0)))
            if not must_go:
                options += [step(3 + 3 * truncated, "R", rest(i + 1, good[said, r], 0)) for r in "ua" if (said, r) in good]
                if (said, initial) in good:
                    options.append(step(3 * truncated, "K", rest(i + 1, good[said, initial], 0)))
        return min(options, default=(10**9, ""))

    step = lambda cost, letter, ahead: (cost + ahead[0], letter + ahead[1])
    return rest(0, "", 0)


def summary(turns):
    turns = sorted([(t, r or " " if r != "" else "", x if x is not None else " ") for t, r, x in turns], key=lambda t: (t[0] is not None, t))
    faults, seen = [], set()
    for _, role, text in turns:
        body = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, audit = best_edits([(r[:1], f == "truncated", f in ("blank", "duplicate")) for (_, r, _), f in zip(turns, faults)])
    lines, said, ahead = [], "", iter(turns)
    for letter in audit:
        _, role, text = next(ahead) if letter != "I" else (None, None, "")
        if letter != "D":
            role = role if letter == "K" else "assistant" if said == "u" else "user"
            lines.append(f"{role}:{text}")
            said = role[:1]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversations():
    rng = random.Random(4)
    roles, texts = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", None, ""], ["One.", "Two?", "Three! \n", "cut", "cut,", "", None, " \t", "é.", "Long. " * 3000]
    out = {i: [(rng.choice([None, j, j, j + 5]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{i} {j}.") for j in range(rng.choice([1, 2, 3, 7, 20]))] for i in range(250)}
    out[None] = [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi."), (9, "assistant", "Hello.")]
    out[999] = [(j, rng.choice(roles[:11]), f"{j}." if rng.random() < 0.9 else f"{j}") for j in range(150)]
    return out


def test_repairs_equal_a_plain_search(spark, monkeypatch):
    expected = conversations()
    rows = [(c, *t) for c, turns in expected.items() for t in turns]
    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")  # conversations cross batches
    try:
        got = repair.repair_summary(repair.conversation_edits(spark.createDataFrame(rows, SCHEMA).repartition(4))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(expected)
    for row in got:
        assert tuple(row)[1:] == summary(expected[row.conv_id]), row.conv_id


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (2, 5, "user", "Well"), (3, 0, "user", " ")]
    got = repair.conversation_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got if r.conv_id == 1] == [
        (1, None, None, "", None, "Insert", "user"),
        (1, 0, "assistant", "Hello.", None, "Keep", "assistant"),
        (1, 1, "user", "Hi.", None, "Keep", "user"),
        (1, 2, "user", "Hi.", "duplicate", "Delete", None),
        (1, None, None, "", None, "Insert", "assistant"),
    ]  # as cheap as giving the first two turns other roles
    assert [tuple(r) for r in got if r.conv_id == 2] == [(2, 5, "user", "Well", "truncated", "Delete", None)]
    assert [tuple(r) for r in got if r.conv_id == 3] == [(3, 0, "user", " ", "blank", "Delete", None)]


def test_missing_answer_is_inserted(spark):
    got = repair.conversation_edits(spark.createDataFrame([(1, 0, "user", "Why?")], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "Why?", None, "Keep", "user"), (1, None, None, "", None, "Insert", "assistant")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_summary(repair.conversation_edits(none)).count() == 0
