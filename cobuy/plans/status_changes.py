"""Batch status changes: cancelling an order, completing a group-buy, deactivating a member.

The changes of one key are judged in the order of their requests, each against
the row that its predecessors left. The current rows of the changed keys and
the changes themselves go through one stream, sorted by key and time, that
remembers a single row at a time. A key with very many changes therefore takes
time but no memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.expressions import micros_between, moment
from cobuy.operators.versions import current_rows, latest_per_key
from cobuy.plans.changes import ENTITY_TABLE
from cobuy.plans.database import Database
from cobuy.plans.oracle import current
from cobuy.sources.schemas import ENTITY_TABLES

INVALID, NOT_FOUND, SUPERSEDED, NOT_ALLOWED, APPLIED = "invalid_value", "not_found", "superseded", "not_allowed", "applied"

SWITCHED = {("active", "inactive"), ("inactive", "active")}
MOVES = {
    "member": SWITCHED,
    "supplier": SWITCHED,
    "product": SWITCHED,
    "groupbuy": {("active", "completed"), ("active", "cancelled")},
    "member_order": {("pending", "confirmed"), ("pending", "cancelled"), ("confirmed", "cancelled")},
}

JUDGED = "change_id long, entity string, entity_id long, new_status string, requested_ts timestamp_ntz, from_status string, outcome string"


def judge_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of changes that follow the row they change; rows have no ``change_id``."""
    key, status, updated = None, None, None
    for batch in batches:
        kept, before, outcomes = [], [], []
        entities, ids, changes, new, times = (batch.column(c).to_pylist() for c in ("entity", "entity_id", "change_id", "new_status", "at"))
        for i, (entity, entity_id, change_id, new_status, at) in enumerate(zip(entities, ids, changes, new, times, strict=True)):
            if change_id is None:
                key, status, updated = (entity, entity_id), new_status, at
                continue
            found = key == (entity, entity_id)
            kept.append(i)
            before.append(status if found else None)
            if not found:
                outcomes.append(NOT_FOUND)
            elif at <= updated:
                outcomes.append(SUPERSEDED)
            elif (status, new_status) not in MOVES[entity]:
                outcomes.append(NOT_ALLOWED)
            else:
                outcomes.append(APPLIED)
                status, updated = new_status, at
        rows = batch.take(pa.array(kept, pa.int64()))
        columns = [rows.column(c) for c in ("change_id", "entity", "entity_id", "new_status", "requested_ts")]
        names = ["change_id", "entity", "entity_id", "new_status", "requested_ts", "from_status", "outcome"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.string()), pa.array(outcomes, pa.string())], names=names)


def judge_changes(db: Database, changes: DataFrame) -> DataFrame:
    """One row per ``change_id``, with the status found, the outcome, and what was asked for."""
    asked = changes.dropDuplicates(["change_id"]).select("change_id", "entity", "entity_id", "new_status", "requested_ts")
    valid = F.col("entity_id").isNotNull() & F.col("new_status").isNotNull() & F.coalesce(F.col("entity").isin(*MOVES), F.lit(False))
    refused = asked.where(~valid).select("*", F.lit(None).cast("string").alias("from_status"), F.lit(INVALID).alias("outcome"))
    # Times as whole numbers compare in Python without being converted.
    micros = lambda time: micros_between(moment("1970-01-01"), F.col(time)).alias("at")
    stream = asked.where(valid).select("*", micros("requested_ts"))
    for entity, table in ENTITY_TABLE.items():
        key = ENTITY_TABLES[table].key
        changed = asked.where(valid & (F.col("entity") == entity)).select(F.col("entity_id").alias(key)).distinct()
        versions = db.history[table].select(key, "status", "updated_ts").join(changed, key, "left_semi")
        rows = current_rows(versions, key).select(
            F.lit(None).cast("long").alias("change_id"), F.lit(entity).alias("entity"), F.col(key).alias("entity_id"),
            F.col("status").alias("new_status"), F.col("updated_ts").alias("requested_ts"), micros("updated_ts"),
        )
        stream = stream.unionByName(rows)
    order = ["entity", "entity_id", F.col("change_id").isNotNull(), "at", "change_id"]
    judged = stream.repartition("entity", "entity_id").sortWithinPartitions(*order).mapInArrow(judge_in_order, JUDGED)
    return judged.unionByName(refused)


def next_table(db: Database, table: str, judged: DataFrame) -> DataFrame:
    """The current rows of a table with the applied changes in ``status`` and ``updated_ts``."""
    key = ENTITY_TABLES[table].key
    entity = next(e for e, t in ENTITY_TABLE.items() if t == table)
    applied = judged.where((F.col("entity") == entity) & (F.col("outcome") == APPLIED))
    last = latest_per_key(applied, "entity_id", "requested_ts").select(F.col("entity_id").alias(key), F.col("new_status").alias("_status"), F.col("requested_ts").alias("_at"))
    changed = {"status": F.coalesce("_status", "status"), "updated_ts": F.coalesce("_at", "updated_ts")}
    return db.current(table).join(last, key, "left").select(*[changed.get(c, F.col(c)).alias(c) for c in db.current(table).columns])


def _moves_sql() -> str:
    return ", ".join(f"('{e}', '{a}', '{b}')" for e, moves in MOVES.items() for a, b in sorted(moves))


APPLY_STATUS_CHANGES_SQL = f"""
WITH RECURSIVE asked AS (SELECT DISTINCT * FROM status_changes),
moves(entity, a, b) AS (VALUES {_moves_sql()}),
stored AS ({" UNION ALL ".join(f"SELECT '{e}' AS entity, {ENTITY_TABLES[t].key} AS entity_id, status, updated_ts FROM {current(t)}" for e, t in ENTITY_TABLE.items())}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity, entity_id ORDER BY requested_ts, change_id) AS k FROM asked
  WHERE entity_id IS NOT NULL AND new_status IS NOT NULL AND entity IN (SELECT entity FROM moves)
),
judged AS (
  SELECT entity, entity_id, CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS change_id, status AS from_status, '' AS outcome, status, updated_ts FROM stored
  UNION ALL
  SELECT entity, entity_id, k, change_id, from_status, outcome,
         CASE WHEN outcome = 'applied' THEN new_status ELSE from_status END, CASE WHEN outcome = 'applied' THEN requested_ts ELSE updated_ts END
  FROM (SELECT r.*, j.status AS from_status, j.updated_ts,
               CASE WHEN r.requested_ts <= j.updated_ts THEN 'superseded'
                    WHEN (r.entity, j.status, r.new_status) NOT IN (SELECT (entity, a, b) FROM moves) THEN 'not_allowed' ELSE 'applied' END AS outcome
        FROM judged j JOIN ranked r ON r.entity = j.entity AND r.entity_id = j.entity_id AND r.k = j.k + 1)
)
SELECT a.change_id, a.entity, a.entity_id, j.from_status,
       coalesce(j.outcome, CASE WHEN r.change_id IS NULL THEN 'invalid_value' ELSE 'not_found' END) AS outcome
FROM asked a LEFT JOIN ranked r ON r.change_id = a.change_id LEFT JOIN judged j ON j.change_id = a.change_id
"""
