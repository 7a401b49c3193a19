"""Fill declared entity tables so that every reference in them resolves.

The seven tables are declared first, empty and typed. Loading goes down the
reference graph, parents before children: a row whose reference matches no
current parent row is an orphan, and a row that refers to a row set aside goes
with it. Both kinds are written apart, with the reason, for review.

What is set aside is decided on keys and references alone, and only distinct
references are looked up, so a parent with a third of all children costs one
lookup. Full rows are read once, when the declared table is filled. A null
reference points nowhere and holds no row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.versions import current_rows
from cobuy.plans.database import Database
from cobuy.plans.oracle import current
from cobuy.sources.load import create_tables
from cobuy.sources.schemas import ENTITY_TABLES
from cobuy.workspace import run_all

ORPHAN, CASCADED = "orphan", "cascaded"


def unresolved_rows(db: Database, name: str, set_aside: dict[str, DataFrame]) -> DataFrame:
    """``key`` and ``reason`` of the current rows of a table with a reference that matches no loaded row.

    ``set_aside`` holds the same for the tables that it refers to.
    """
    spec = ENTITY_TABLES[name]
    columns = dict.fromkeys([spec.key, *[column for column, _ in spec.references], "updated_ts"])
    rows = current_rows(db.history[name].select(*columns), spec.key)
    found = None
    for column, parent in spec.references:
        present = db.history[parent].select(F.col(ENTITY_TABLES[parent].key).alias("ref")).distinct()
        dropped = set_aside[parent].select(F.col("key").alias("ref"), F.lit(CASCADED).alias("reason"))
        wanted = rows.select(F.col(column).alias("ref")).dropna().distinct()
        missing = wanted.join(present, "ref", "left_anti").withColumn("reason", F.lit(ORPHAN))
        reasons = missing.unionByName(wanted.join(dropped, "ref"))
        hit = rows.select(F.col(spec.key).alias("key"), F.col(column).alias("ref")).join(reasons, "ref").select("key", "reason")
        found = hit if found is None else found.unionByName(hit)
    if found is None:
        return rows.select(F.col(spec.key).alias("key"), F.lit(ORPHAN).alias("reason")).limit(0)
    return found.groupBy("key").agg(F.max("reason").alias("reason"))  # an orphan stays one, whatever else it refers to


def fill_table(db: Database, name: str, root: str, set_aside: DataFrame) -> None:
    """Replace the contents of a declared table, and of the rows set aside beside it."""
    spark = set_aside.sparkSession
    key, path = ENTITY_TABLES[name].key, f"{root}/tables/{name}"
    declared = spark.read.parquet(path).schema
    history = db.history[name].select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
    dropped = set_aside.withColumnRenamed("key", key)
    current_rows(history, key).join(dropped, key, "left_anti").write.mode("overwrite").parquet(path)
    current_rows(history.join(dropped, key, "left_semi"), key).join(dropped, key).write.mode("overwrite").parquet(f"{root}/set_aside/{name}")


def load_declared_tables(db: Database, root: str) -> DataFrame:
    """Declare the tables under ``root/tables``, fill them, and return one row of counts per table.

    A rerun replaces all of it. The report is written last, so a run without
    one did not finish.
    """
    spark = db.history["members"].sparkSession
    create_tables(spark, f"{root}/tables")
    set_aside: dict[str, DataFrame] = {}
    for name in ENTITY_TABLES:  # parents first
        path = f"{root}/set_aside_keys/{name}"
        unresolved_rows(db, name, set_aside).write.mode("overwrite").parquet(path)
        set_aside[name] = spark.read.parquet(path)
    run_all([lambda n=n: fill_table(db, n, root, set_aside[n]) for n in ENTITY_TABLES])
    report = None
    for name in ENTITY_TABLES:
        loaded = spark.read.parquet(f"{root}/tables/{name}").select(F.lit("loaded").alias("reason"))
        every = loaded.unionByName(set_aside[name].select("reason"))
        count = lambda reason: F.count(F.when(F.col("reason") == reason, 1))
        counts = every.agg(F.count(F.lit(1)).alias("current_rows"), count("loaded").alias("loaded_rows"), count(ORPHAN).alias("orphan_rows"), count(CASCADED).alias("cascaded_rows"))
        row = counts.select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    report.write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def _loaded_sql() -> str:
    steps = []
    for name, spec in ENTITY_TABLES.items():
        exists = [f"EXISTS (SELECT 1 FROM {parent} p WHERE p.{ENTITY_TABLES[parent].key} = t.{column})" for column, parent in spec.references]
        loads = [f"t.{column} IN (SELECT {ENTITY_TABLES[parent].key} FROM loaded_{parent})" for column, parent in spec.references]
        steps.append(f"all_{name} AS (SELECT t.*, {' AND '.join(exists) or 'true'} AS has_parents, {' AND '.join(loads) or 'true'} AS loads FROM {current(name)} t)")
        steps.append(f"loaded_{name} AS (SELECT * FROM all_{name} WHERE loads)")
    return ",\n".join(steps)


#: For tables without null references: the rows that load, as loaded_members and so on.
LOADED_TABLES_SQL = _loaded_sql()

LOAD_DECLARED_TABLES_SQL = f"WITH {LOADED_TABLES_SQL}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS current_rows, count(*) FILTER (WHERE loads) AS loaded_rows, "
    f"count(*) FILTER (WHERE NOT has_parents) AS orphan_rows, count(*) FILTER (WHERE has_parents AND NOT loads) AS cascaded_rows FROM all_{name}"
    for name in ENTITY_TABLES
)
