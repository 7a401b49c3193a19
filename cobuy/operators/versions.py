"""Version-history operators over change-log tables.

Each entity export holds one row per saved version of a key, ``updated_ts``
being the version time; exact re-deliveries repeat a whole row. These
operators pick versions with a windowed ``row_number`` so that Spark plans a
partial (map-side) per-key limit before the shuffle and keeps only one row per
key and task on the wire, however many versions or copies a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.functions.expressions import moment

_RANK = "__version_rank"


def latest_per_key(df: DataFrame, key: str | list[str], order: str = "updated_ts") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows tied on (key, order) are exact copies in the exports, so any of them
    may be kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def current_rows(df: DataFrame, key: str) -> DataFrame:
    """Current state of a change log: per key, its latest version."""
    return latest_per_key(df, key, "updated_ts")


def rows_as_of(df: DataFrame, key: str, at: Column | str) -> DataFrame:
    """State of every key at moment ``at``: its latest version with ``updated_ts <= at``.

    Keys whose first version is after ``at`` are absent.
    """
    at_col = moment(at) if isinstance(at, str) else at
    return current_rows(df.filter(F.col("updated_ts") <= at_col), key)


def distinct_versions(df: DataFrame) -> DataFrame:
    """Drop exact re-deliveries, keeping every distinct version."""
    return df.dropDuplicates()


def state_at_request(
    requests: DataFrame,
    history: DataFrame,
    ref_col: str,
    history_key: str,
    at_col: str,
    prefix: str,
    columns: list[str],
) -> DataFrame:
    """As-of lookup: attach to each request the version of the referenced key current at ``at_col``.

    ``requests`` must have a unique ``request_id``. The version chosen is the
    one with the latest ``updated_ts <= at_col``; when none exists the looked-up
    columns are null. The join is an equi-join on the key followed by a per
    request pick, so its output is bounded by the versions of each key, never
    by pairs of requests.
    """
    hist = history.select(
        F.col(history_key).alias("__hk"),
        F.col("updated_ts").alias("__hts"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    probe = requests.select("request_id", F.col(ref_col).alias("__rk"), F.col(at_col).alias("__at"))
    matched = probe.join(
        hist, (probe["__rk"] == hist["__hk"]) & (hist["__hts"] <= probe["__at"]), "inner"
    )
    picked = latest_per_key(matched, "request_id", "__hts").select(
        "request_id", *[f"{prefix}{c}" for c in columns]
    )
    return requests.join(picked, "request_id", "left")
