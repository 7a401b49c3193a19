"""Repair the order of roles in conversations by the cheapest edits.

A good conversation alternates between user and assistant, starts with the user
or a system turn, and ends with the assistant. Turns may be kept, given another
role, deleted, or inserted; blank and repeated turns must go.

The cheapest way from any turn to the end depends on four numbers only, one per
state of the conversation: nothing said yet, after the system, the user or the
assistant. Less their minimum, these cost vectors take few values. So the
transitions of every block of ``BLOCK`` turns are computed once, for every
vector, and conversations are read backward a block at a time by lookup. The
block's entry also holds the vectors between its turns. With them, a second
pass forward picks the edits, of equally cheap ones that with the first letter.

Both passes read one sorted stream and hold a batch of turns in memory, however
long a conversation is.

Defined results: turns are ordered by number, nulls first, then role and text; a
null role or text counts as one space; a role other than system, user and
assistant can't be kept; a turn's first fault of blank, duplicate (role and text
stand earlier in the conversation) and truncated (no full stop, exclamation or
question mark at the end) counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 3
DELETE, EDIT = 4, 3
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

ROLES = ["s", "u", "a", ""]  # initials of the roles that can be kept, and all others
NEXT_STATE = [2, 2, 3, 2]  # after a turn of the user or the assistant, whichever may follow
KEPT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
STATE_ROLE = {2: "user", 3: "assistant"}
END = (0, 2 * EDIT, EDIT, 0)  # cost of ending a conversation in each state, by inserting what is missing
EDIT_NAMES = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}
EDIT_COSTS = {"Keep": 0, "Rerole": EDIT, "Delete": DELETE, "Insert": EDIT}

# A turn's symbol is 2 * role + truncated, or this if it must be deleted.
MUST_DELETE = 2 * len(ROLES)
SYMBOLS = MUST_DELETE + 1


def choices(after: tuple[int, ...], symbol: int) -> list[tuple[int, str, int, int]]:
    """For each state before a turn: least cost to the end, first edit, its own cost and the next state.

    An insertion leaves the turn to be read again from the next state.
    """
    role, truncated = ROLES[symbol // 2] if symbol < MUST_DELETE else None, EDIT * (symbol % 2)
    found = []
    for state in range(4):
        options = [(DELETE + after[state], "D", DELETE, state)]
        if role is not None:
            options.append((EDIT + truncated + after[NEXT_STATE[state]], "R", EDIT + truncated, NEXT_STATE[state]))
            if (state, role) in KEPT_STATE:
                options.append((truncated + after[KEPT_STATE[state, role]], "K", truncated, KEPT_STATE[state, role]))
        found.append(min(options))
    for _ in range(2):  # no more than two insertions help before a turn
        found = [min(own, (EDIT + found[NEXT_STATE[q]][0], "I", EDIT, NEXT_STATE[q])) for q, own in enumerate(found)]
    return found


class Tables:
    """Normalised cost vectors, the edits to pick by them, and the transitions of whole blocks of turns.

    A code is a turn's symbol, plus ``SYMBOLS`` if the turn is the last of its conversation.
    """

    def __init__(self) -> None:
        vectors, steps, self.edits = [END], [], []
        for vector in vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                best = choices(vector, symbol)
                least = min(cost for cost, *_ in best)
                before = tuple(cost - least for cost, *_ in best)
                if before not in vectors:
                    vectors.append(before)
                row.append(vectors.index(before))
                self.edits.append([edit for _, *edit in best])
            steps.append(row)
        step = np.array([row + steps[0] for row in steps], np.int32)  # the last turn is followed by the end, vector 0
        after = np.array([[v] * SYMBOLS + [0] * SYMBOLS for v in range(len(vectors))], np.int32)
        codes = np.indices((2 * SYMBOLS,) * BLOCK).reshape(BLOCK, -1)
        at = np.repeat(np.arange(len(vectors), dtype=np.int32)[:, None], codes.shape[1], axis=1)
        between = []
        for code in codes:
            between.append(after[at, code])
            at = step[at, code]
        self.after, self.step = after, step
        self.between = np.stack(between, axis=2)  # vector, block, turn in the block
        self.jump = at.tolist()

    def backward(self, codes: np.ndarray, vector: int) -> tuple[np.ndarray, int]:
        """The vector after each turn, for turns in backward order, and the vector before them all."""
        whole = len(codes) - len(codes) % BLOCK
        blocks = codes[:whole].reshape(-1, BLOCK) @ (2 * SYMBOLS) ** np.arange(BLOCK)[::-1]
        entered = []
        for block in blocks.tolist():
            entered.append(vector)
            vector = self.jump[vector][block]
        found = [self.between[np.array(entered, np.int64), blocks].reshape(-1)]
        for code in codes[whole:].tolist():
            found.append(self.after[vector, [code]])
            vector = int(self.step[vector, code])
        return np.concatenate(found), vector


@cache
def tables() -> Tables:
    return Tables()


def starts(ids: pa.Array, previous: pa.Scalar | None) -> np.ndarray:
    """Which rows have another id than the row before; ``previous`` is the id before the first."""
    new = np.ones(len(ids), bool)
    values = ids.fill_null(0).to_numpy(zero_copy_only=False)
    nulls = ids.is_null().to_numpy(zero_copy_only=False)
    new[1:] = (values[1:] != values[:-1]) | (nulls[1:] != nulls[:-1])
    if len(ids) and previous is not None:
        new[0] = ids[0].as_py() != previous.as_py()
    return new


TURN_ORDER = ["conv_id", "turn", "role", "text", "copy"]
TURN_SCHEMA = "conv_id long, turn long, role string, text string, fault string, copy int, symbol int"
EDIT_SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"


def judged_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their first fault and symbol, all of a conversation in one partition."""
    plain = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # The window needs no shuffle of its own: equal turns of a conversation already lie together.
    seen = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn)")
    fault = (
        F.when(~F.col("text").rlike(WORD_CHARACTER), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(ENDED), "truncated")
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_DELETE).otherwise(2 * role + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    return plain.repartition("conv_id").withColumn("copy", seen).withColumn("fault", fault).withColumn("symbol", symbol.cast("int")).select("conv_id", "turn", "role", "text", "fault", "copy", "symbol")


def with_costs_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in backward order with the number of the cost vector after each, and whether it is the last."""
    known, vector, previous = tables(), 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        last = starts(batch.column("conv_id"), previous)
        codes = batch.column("symbol").to_numpy() + SYMBOLS * last
        after, vector = known.backward(codes.astype(np.int64), vector)
        previous = batch.column("conv_id")[-1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(after, pa.int32()), pa.array(last)], names=[*batch.schema.names, "after", "last"])


def with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation in order, from its turns in forward order."""
    edits, state = tables().edits, 0
    for batch in batches:
        rows, names, roles = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("symbol", "after", "last"))
        for i, (symbol, after, last) in enumerate(zip(*columns, strict=True)):
            edit = None
            while edit in (None, "I"):
                edit, _, state = edits[after * SYMBOLS + symbol][state]
                rows.append(i)
                names.append(edit)
                roles.append(STATE_ROLE[state] if edit in "IR" else None)
            while last and END[state]:
                state = NEXT_STATE[state]
                rows.append(i)
                names.append("I")
                roles.append(STATE_ROLE[state])
            state = 0 if last else state
        taken = {c: batch.column(c).take(pa.array(rows, pa.int32())) for c in ("conv_id", "turn", "role", "text", "fault")}
        letters = np.array(names, "U1")
        inserted, kept = pa.array(letters == "I"), pa.array(letters == "K")
        for name in ("turn", "role", "fault"):
            taken[name] = pc.if_else(inserted, pa.scalar(None, taken[name].type), taken[name])
        taken["text"] = pc.if_else(inserted, "", taken["text"])
        taken["edit"] = pa.array([EDIT_NAMES[e] for e in names], pa.string())
        taken["new_role"] = pc.if_else(kept, taken["role"], pa.array(roles, pa.string()))
        yield pa.RecordBatch.from_pydict(taken)


def conversation_edits(conversations: DataFrame) -> DataFrame:
    """One row per edit: the turn with its fault, ``edit`` and ``new_role``, which is null for deleted turns.

    An inserted turn has neither number nor role of its own, and an empty text.
    The repaired conversation is what has a new role. A conversation's edits
    follow one another in one partition, in order.
    """
    backward = [F.col(c).desc() for c in TURN_ORDER]
    judged = judged_turns(conversations).sortWithinPartitions(*backward)
    costed = judged.mapInArrow(with_costs_ahead, f"{TURN_SCHEMA}, after int, last boolean")
    return costed.sortWithinPartitions(*TURN_ORDER).mapInArrow(with_edits, EDIT_SCHEMA)


class Summary:
    """What is known of one conversation while its edits are read."""

    def __init__(self) -> None:
        self.turns, self.first, self.turn, self.role = 0, None, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.hash, self.empty = 0, 0, [], hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit[0])
        self.cost += EDIT_COSTS[edit]
        if edit != "Insert":
            if turn is not None and turn != self.turn:
                self.turns, self.turn = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        if fault is not None:
            self.faults[fault] += 1
            self.cost += EDIT * (fault == "truncated" and edit != "Delete")
        if new_role is not None:
            self.hash.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


SUMMARY_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation, from the rows of :func:`conversation_edits` as it returns them.

    ``gaps`` are missing turn numbers, ``illegal`` is the number of neighbouring
    turns whose roles may not follow each other, ``audit`` has the first letter
    of every edit, and the digest covers the repaired ``role:text`` lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, done = None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            new = starts(batch.column(0), conversation)
            columns = [c.to_pylist() for c in batch.columns]
            for is_new, conv_id, *edit in zip(new.tolist(), *columns, strict=True):
                if is_new:
                    if current is not None:
                        done.append((name, *current.row()))
                    name, current = conv_id, Summary()
                current.add(*edit)
            conversation = batch.column(0)[-1]
            yield rows(done)
            done = []
        yield rows([(name, *current.row())] if current is not None else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * 9
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 7 + [pa.string()] * 2, strict=True)], names=[f.split()[0] for f in SUMMARY_SCHEMA.split(", ")])

    return edits.mapInArrow(run, SUMMARY_SCHEMA)
