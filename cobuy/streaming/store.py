"""Versioned Parquet snapshots written from streaming micro-batches.

Each micro-batch writes a complete new snapshot to a fresh folder and then
appends one commit row (batch_id, path) to the store's commit log. Readers
take the committed snapshot with the highest batch id, so a batch stopped
half-way never becomes visible, and a replayed batch simply commits a new,
equal snapshot. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

COMMITS = StructType([StructField("batch_id", LongType()), StructField("path", StringType())])


class SnapshotStore:
    def __init__(self, root: str, schema: StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def latest_path(self, spark: SparkSession) -> str | None:
        try:
            top = (
                spark.read.schema(COMMITS)
                .parquet(f"{self.root}/_commits")
                .orderBy(F.col("batch_id").desc())
                .limit(1)
                .collect()
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return top[0]["path"] if top else None

    def path_before(self, spark: SparkSession, batch_id: int) -> str | None:
        """Path of the latest snapshot committed by a batch before ``batch_id``."""
        try:
            top = (
                spark.read.schema(COMMITS)
                .parquet(f"{self.root}/_commits")
                .filter(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc())
                .limit(1)
                .collect()
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return top[0]["path"] if top else None

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The snapshot a replayed or new ``batch_id`` must build on (empty if none)."""
        path = self.path_before(spark, batch_id)
        if path is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        path = self.latest_path(spark)
        return None if path is None else spark.read.schema(self.schema).parquet(path)

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        df = self.read(spark)
        return df if df is not None else spark.createDataFrame([], self.schema)

    def commit(self, df: DataFrame, batch_id: int) -> str:
        spark = df.sparkSession
        path = f"{self.root}/snapshots/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]).write.parquet(path)
        spark.createDataFrame([(int(batch_id), path)], COMMITS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits"
        )
        return path


SIGN = StructField("sign", IntegerType())
SIGNED_COMMITS = StructType([*COMMITS.fields, StructField("merged", StringType())])


class SignedStore:
    """A table kept as signed rows, so that a micro-batch writes only what it changes.

    Each batch commits the rows that it adds (sign 1) and takes back (sign -1);
    the table is the sum of all batches. Every ``merge_every`` batches, rows that
    cancel out are dropped by writing the sum so far, from which later reads
    start: the number of files to read stays bounded. A replayed batch takes the
    place of its first run.
    """

    def __init__(self, root: str, schema: StructType, merge_every: int = 50):
        self.root = root.rstrip("/")
        self.schema = StructType([*schema.fields, SIGN])
        self.merge_every = merge_every

    def _paths_before(self, spark: SparkSession, batch_id: int) -> list[str]:
        """The last sum written before ``batch_id``, if any, and the batches since then."""
        try:
            commits = spark.read.schema(SIGNED_COMMITS).parquet(f"{self.root}/_commits").where(F.col("batch_id") < batch_id)
            last = commits.where("merged IS NOT NULL").agg(F.max("batch_id"), F.max_by("merged", "batch_id")).first()
            since = commits.where(F.col("batch_id") > (-1 if last[0] is None else last[0]))
            paths = [r["path"] for r in since.groupBy("batch_id").agg(F.max("path").alias("path")).collect()]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return paths if last[1] is None else [last[1], *paths]

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The signed rows that a replayed or new ``batch_id`` must build on."""
        return self._read(spark, self._paths_before(spark, batch_id))

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit the signed rows of one batch; return them as written."""
        spark = df.sparkSession
        name = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        path, merged = f"{self.root}/changes/{name}", None
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]).write.parquet(path)
        earlier = self._paths_before(spark, batch_id)
        if len(earlier) >= self.merge_every:
            merged = f"{self.root}/merged/{name}"
            total = self._read(spark, [*earlier, path]).groupBy(*self.schema.fieldNames()[:-1]).agg(F.sum("sign").cast("int").alias("sign"))
            total.where("sign <> 0").write.parquet(merged)
        spark.createDataFrame([(int(batch_id), path, merged)], SIGNED_COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return self._read(spark, [path])


PART_COMMITS = StructType(
    [StructField("batch_id", LongType()), StructField("part", StringType()), StructField("path", StringType())]
)


class PartitionedSnapshotStore:
    """Snapshots kept per partition, so a micro-batch rewrites only the partitions it touches.

    Each commit row names (batch_id, partition value, path); the table is the
    latest committed path of every partition. A batch reads the current files
    of the partitions it touches, merges, writes those partitions to a fresh
    folder and commits one row per partition; untouched partitions keep their
    files. A replayed batch re-merges into its own committed output, which is
    harmless when the merge is idempotent.
    """

    def __init__(self, root: str, schema: StructType, part_col: str):
        self.root = root.rstrip("/")
        self.schema = schema
        self.part_col = part_col

    def latest_paths(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """Path of every part; with ``before``, as it was before that batch, also if the batch is being replayed."""
        try:
            commits = spark.read.schema(PART_COMMITS).parquet(f"{self.root}/_commits")
            rows = (
                commits.filter(F.lit(True) if before is None else F.col("batch_id") < before)
                .groupBy("part")
                .agg(F.max_by("path", "batch_id").alias("path"))
                .collect()
            )
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["part"]: r["path"] for r in rows if r["path"]}

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def read_parts(self, spark: SparkSession, parts: list[str], before: int | None = None) -> DataFrame:
        latest = self.latest_paths(spark, before)
        return self._read(spark, [latest[p] for p in parts if p in latest])

    def read_all(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return self._read(spark, list(self.latest_paths(spark, before).values()))

    def commit(self, df: DataFrame, batch_id: int, parts: list[str]) -> None:
        """Write ``df`` (rows of ``parts`` only, with the partition column) and commit those parts."""
        spark = df.sparkSession
        path = f"{self.root}/snapshots/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        # Rebalance on the partition column: one file per partition and task group,
        # and adaptive execution splits a partition holding a large share of rows.
        out = df.select(*cols, F.col(self.part_col).cast("string").alias(self.part_col))
        out.hint("rebalance", self.part_col).write.partitionBy(self.part_col).parquet(path)
        layout = StructType([*self.schema.fields, StructField(self.part_col, StringType())])
        written = {r[0] for r in spark.read.schema(layout).parquet(path).select(self.part_col).distinct().collect()}
        # A part that has lost all its rows is committed without a path.
        rows = [(int(batch_id), p, f"{path}/{self.part_col}={p}" if p in written else None) for p in parts]
        spark.createDataFrame(rows, PART_COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
