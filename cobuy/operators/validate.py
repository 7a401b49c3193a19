"""Set-based validation of submitted creates and deletes.

A batch of submissions is judged entirely with joins and aggregations: one
outcome per submission (creates) or per requested key (deletes), decided by
an ordered chain of rules where the first match wins. Nothing is looped on the
driver and no group of submissions is gathered into one task: repeated keys
are found with a partial count per key joined back to the batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid_value"
DUPLICATE = "duplicate_key"
WRONG_STATUS = "wrong_status"
NOT_ELIGIBLE = "parent_not_eligible"
ACCEPTED = "accepted"

NOT_FOUND = "not_found"
REFERENCED = "referenced"
DELETED = "deleted"


def submissions(requests: DataFrame, op: str, entity: str) -> DataFrame:
    """Distinct submissions of one (op, entity); a re-sent request_id counts once."""
    return requests.filter((F.col("op") == op) & (F.col("entity") == entity)).dropDuplicates(["request_id"])


def blank(c: str) -> Column:
    """Null, or empty after trimming white space (Unicode spaces included)."""
    return F.col(c).isNull() | (F.length(F.regexp_replace(F.col(c), r"[\s\p{Z}]", "")) == 0)


@dataclass(frozen=True)
class CreateRules:
    """How one entity's create submissions are judged."""

    entity: str
    key: str
    required: tuple[str, ...]
    allowed_status: str
    invalid: Callable[[], Column] | None = None


def judge_creates(
    candidates: DataFrame,
    existing_keys: DataFrame,
    rules: CreateRules,
    eligible: DataFrame | None = None,
) -> DataFrame:
    """Outcome of each candidate: request_id, the proposed key and outcome.

    ``existing_keys`` has one column, the current keys of the target table.
    ``eligible`` holds (request_id, eligible) from the parent checks; without
    it every candidate passes the parent rule.
    """
    bad = F.lit(False)
    for c in rules.required:
        bad = bad | F.col(c).isNull()
    if rules.invalid is not None:
        bad = bad | F.coalesce(rules.invalid(), F.lit(False))

    shared = (
        candidates.filter(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("__proposals"))
    )
    taken = existing_keys.select(F.col(existing_keys.columns[0]).alias("entity_id")).withColumn("__taken", F.lit(True))
    judged = candidates.join(shared, "entity_id", "left").join(taken, "entity_id", "left")
    if eligible is not None:
        judged = judged.join(eligible, "request_id", "left")
    else:
        judged = judged.withColumn("eligible", F.lit(True))

    outcome = (
        F.when(bad, INVALID)
        .when(F.coalesce(F.col("__taken"), F.lit(False)) | (F.coalesce(F.col("__proposals"), F.lit(0)) >= 2), DUPLICATE)
        .when(F.col("status") != rules.allowed_status, WRONG_STATUS)
        .when(~F.coalesce(F.col("eligible"), F.lit(False)), NOT_ELIGIBLE)
        .otherwise(ACCEPTED)
    )
    return judged.select("request_id", F.col("entity_id").alias(rules.key), outcome.alias("outcome"))


def accepted_submissions(candidates: DataFrame, outcomes: DataFrame) -> DataFrame:
    ok = outcomes.filter(F.col("outcome") == ACCEPTED).select("request_id")
    return candidates.join(ok, "request_id", "left_semi")


def requested_keys(requests: DataFrame, entity: str, key: str) -> DataFrame:
    """Distinct non-null keys of one entity's delete submissions."""
    return (
        requests.filter((F.col("op") == "delete") & (F.col("entity") == entity) & F.col("entity_id").isNotNull())
        .select(F.col("entity_id").alias(key))
        .distinct()
    )


def judge_deletes(
    keys: DataFrame,
    current: DataFrame,
    key: str,
    deletable_status: str,
    references: list[DataFrame],
) -> DataFrame:
    """Outcome of each requested key: not_found, wrong_status, referenced or deleted.

    ``references`` are single-column frames of referencing key values. The few
    that are requested are picked first, then made distinct (partially before
    the shuffle, so a key that many rows refer to collapses to one row per task).
    """
    rows = current.select(key, F.col("status").alias("__status"), F.lit(True).alias("__found"))
    judged = keys.join(rows, key, "left")
    if references:
        refs = None
        for r in references:
            r = r.select(F.col(r.columns[0]).alias(key)).filter(F.col(key).isNotNull())
            refs = r if refs is None else refs.unionByName(r)
        hits = refs.join(keys, key, "left_semi").distinct().withColumn("__ref", F.lit(True))
        judged = judged.join(hits, key, "left")
    else:
        judged = judged.withColumn("__ref", F.lit(False))
    outcome = (
        F.when(F.col("__found").isNull(), NOT_FOUND)
        .when(F.col("__status") != deletable_status, WRONG_STATUS)
        .when(F.coalesce(F.col("__ref"), F.lit(False)), REFERENCED)
        .otherwise(DELETED)
    )
    return judged.select(key, outcome.alias("outcome"))


def without_deleted(current: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    gone = outcomes.filter(F.col("outcome") == DELETED).select(key)
    return current.join(gone, key, "left_anti")
