"""Typed bulk load of the raw exports into current-row tables, with an audit.

The audit counts, per table, the rows read, exact repeats, distinct keys, keys
with several distinct versions, and current rows whose references match no
current parent. Parquet enforces no keys, so this audit is where broken
references are found; the quarantine list names each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.plans.database import Database
from cobuy.sources.schemas import ENTITY_TABLES
from cobuy.workspace import run_all

AUDIT_COLUMNS = ["table_name", "row_count", "repeated_rows", "current_rows", "duplicate_keys", "orphan_rows"]


def create_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Declare the seven entity tables as empty typed Parquet datasets under ``root``."""
    paths = {}
    for name in ENTITY_TABLES:
        paths[name] = f"{root}/{name}"
    run_all(
        [
            lambda n=n: spark.createDataFrame([], ENTITY_TABLES[n].schema).write.mode("overwrite").parquet(paths[n])
            for n in ENTITY_TABLES
        ]
    )
    return paths


def broken_references(db: Database) -> DataFrame:
    """Every (current row, reference column) whose value matches no current parent key.

    Columns: table_name, key_value, column_name, missing_id. A parent counts
    whatever its status; null references point nowhere and are not listed.
    """
    parts = []
    for name, spec in ENTITY_TABLES.items():
        for column, parent in spec.references:
            parent_key = ENTITY_TABLES[parent].key
            parents = db.current(parent).select(F.col(parent_key).alias("__pk"))
            rows = db.current(name).select(F.col(spec.key).alias("key_value"), F.col(column).alias("missing_id"))
            missing = rows.filter(F.col("missing_id").isNotNull()).join(
                parents, F.col("missing_id") == F.col("__pk"), "left_anti"
            )
            parts.append(
                missing.select(
                    F.lit(name).alias("table_name"),
                    F.col("key_value").cast("long"),
                    F.lit(column).alias("column_name"),
                    F.col("missing_id").cast("long"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_audit(db: Database) -> DataFrame:
    """One audit row per entity table; see the module docstring for the columns."""
    broken = broken_references(db)
    orphans = broken.groupBy("table_name").agg(F.countDistinct("key_value").alias("orphan_rows"))
    parts = []
    for name, spec in ENTITY_TABLES.items():
        raw = db.history[name]
        # Version -> copies; key -> versions and rows read; table -> totals. Rows of one key and time are copies.
        per_row = raw.groupBy(spec.key, "updated_ts").agg(F.count(F.lit(1)).alias("__copies"))
        per_key = per_row.groupBy(spec.key).agg(
            F.count(F.lit(1)).alias("__versions"), F.sum("__copies").alias("__rows")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum("__rows") - F.sum("__versions"), F.lit(0)).cast("long").alias("repeated_rows"),
                F.count(F.lit(1)).alias("current_rows"),
                F.count(F.when(F.col("__versions") > 1, 1)).alias("duplicate_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "repeated_rows", "current_rows", "duplicate_keys")
        )
    audit = parts[0]
    for p in parts[1:]:
        audit = audit.unionByName(p)
    return audit.join(orphans, "table_name", "left").select(
        *AUDIT_COLUMNS[:-1], F.coalesce("orphan_rows", F.lit(0).cast("long")).alias("orphan_rows")
    )


def load_tables(db: Database, root: str) -> DataFrame:
    """Write one current-row table per entity and the audit under ``root``; return the audit.

    Written tables hold every current row, orphans included. The audit is
    computed from the raw exports and written last.
    """
    spark = db.history["members"].sparkSession
    write_current_tables(db, root)
    # Orphans are checked on the written current tables; counts come from the raw exports.
    table_audit(open_loaded(spark, root, history=db)).write.mode("overwrite").parquet(f"{root}/audit")
    return spark.read.parquet(f"{root}/audit")


def write_current_tables(db: Database, root: str) -> None:
    """Write the current rows of every entity table to ``root/tables/<name>``."""
    run_all(
        [lambda n=n: db.current(n).write.mode("overwrite").parquet(f"{root}/tables/{n}") for n in ENTITY_TABLES]
    )


def open_loaded(spark: SparkSession, root: str, history: Database | None = None) -> Database:
    """A Database over tables written by :func:`load_tables`.

    With ``history``, the written tables serve as its current rows while the
    version history (needed for checks as of a past moment) stays that of
    ``history``.
    """
    frames = {
        name: spark.read.schema(spec.schema).parquet(f"{root}/tables/{name}") for name, spec in ENTITY_TABLES.items()
    }
    if history is None:
        return Database.from_current(frames)
    return Database(history=history.history, requests_log=history.requests_log, _current=dict(frames))


def _audit_sql(name: str) -> str:
    spec = ENTITY_TABLES[name]
    key = spec.key
    return f"""
SELECT '{name}' AS table_name,
  (SELECT CAST(count(*) AS BIGINT) FROM {name}) AS row_count,
  (SELECT CAST(count(*) AS BIGINT) FROM {name}) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
  (SELECT CAST(count(DISTINCT {key}) AS BIGINT) FROM {name}) AS current_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT CAST(count(DISTINCT key_value) AS BIGINT) FROM ({QUARANTINE_ROWS_SQL}) q WHERE q.table_name = '{name}') AS orphan_rows
"""


def _quarantine_sql() -> str:
    from cobuy.plans.oracle import current

    parts = []
    for name, spec in ENTITY_TABLES.items():
        for column, parent in spec.references:
            pk = ENTITY_TABLES[parent].key
            parts.append(
                f"SELECT '{name}' AS table_name, CAST(t.{spec.key} AS BIGINT) AS key_value, '{column}' AS column_name, "
                f"CAST(t.{column} AS BIGINT) AS missing_id FROM {current(name)} t "
                f"WHERE t.{column} IS NOT NULL AND t.{column} NOT IN (SELECT {pk} FROM {parent})"
            )
    return " UNION ALL ".join(parts)


QUARANTINE_ROWS_SQL = _quarantine_sql()

LOAD_TABLES_SQL = " UNION ALL ".join(_audit_sql(n) for n in ENTITY_TABLES)
