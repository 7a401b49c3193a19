"""Incremental loading of a change log into a current-row table, by arrival time.

Each run loads the rows that arrived after the last loaded arrival time (and
before an optional bound), merges them into the previous run's table by latest
``updated_ts`` per key, writes the new table to a fresh folder and only then
appends a commit row (run number, table path, last loaded arrival time) to the
run log. A run stopped before its commit row is simply redone by the next run;
a committed run is never rewritten, and repeating a run that has nothing new
reproduces the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cobuy.functions.expressions import moment
from cobuy.operators.versions import latest_per_key

RUN_LOG = StructType(
    [
        StructField("run_no", LongType()),
        StructField("table_path", StringType()),
        StructField("loaded_through", TimestampNTZType()),
    ]
)


def last_commit(spark: SparkSession, store: str) -> tuple[int, str | None, dt.datetime | None]:
    """(run_no, table_path, loaded_through) of the latest committed run, or (0, None, None)."""
    try:
        log = spark.read.schema(RUN_LOG).parquet(f"{store}/runs")
        top = log.orderBy(F.col("run_no").desc()).limit(1).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None, None
    if not top:
        return 0, None, None
    return int(top[0]["run_no"]), top[0]["table_path"], top[0]["loaded_through"]


def load_increment(
    spark: SparkSession,
    history: DataFrame,
    key: str,
    store: str,
    arrived_before: dt.datetime | None = None,
) -> DataFrame:
    """Run one incremental load into ``store`` and return the resulting current table."""
    run_no, prev_path, loaded_through = last_commit(spark, store)
    rows = history
    if loaded_through is not None:
        rows = rows.filter(F.col("ingest_ts") >= moment(loaded_through))
    if arrived_before is not None:
        rows = rows.filter(F.col("ingest_ts") < moment(arrived_before))
    arrived = rows
    if prev_path is not None:
        rows = spark.read.schema(history.schema).parquet(prev_path).unionByName(rows)
    table_path = f"{store}/tables/run={run_no + 1}-{uuid.uuid4().hex[:8]}"
    latest_per_key(rows, key).write.parquet(table_path)
    table = spark.read.schema(history.schema).parquet(table_path)
    newest = arrived.agg(F.max("ingest_ts")).collect()[0][0]
    through = max([t for t in (newest, loaded_through) if t is not None], default=None)
    commit = spark.createDataFrame([(run_no + 1, table_path, through)], RUN_LOG)
    commit.coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return table


INCREMENTAL_LOAD_SQL = """
SELECT * FROM member_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
"""
