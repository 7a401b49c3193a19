"""Reading the corpus tables and naming documents that share or lack an id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Two columns that tell documents apart even where ``doc_id`` is null or repeated.

    Rows equal in id and text share a key: they are one document delivered twice.
    """
    return [
        F.coalesce("doc_id", F.lit(-(2**63))).alias("key_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("key_text"),
    ]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with their keys in ``_key_id`` and ``_key_text``, names that its own columns won't have."""
    return docs.select("*", *[k.alias(f"_{n}") for n, k in zip(("key_id", "key_text"), document_key(), strict=True)])


def map_texts(docs: DataFrame, measure: Callable[[list[str | None]], list[tuple]], fields: list[str], whole: bool = False) -> DataFrame:
    """``doc_id`` with whole-number ``fields`` that ``measure`` finds for the texts of a batch.

    With ``whole``, the row itself stands in the column ``document`` instead of
    its id, so that its columns, whatever their names, stay apart from the fields.
    """
    first = F.struct(*docs.columns).alias("document") if whole else F.col("doc_id").cast("long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measure(batch.column(1).to_pylist())
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64()) for _ in fields]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[batch.schema.names[0], *fields])

    rows = docs.select(first, F.col("text").cast("string"))
    schema = StructType([rows.schema[0], *[StructField(f, LongType()) for f in fields]])
    return rows.mapInArrow(run, schema)


#: Tables up to this many rows are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table of short rows for broadcast if its size, counted now, allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and go on from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_order(df: DataFrame) -> list[Column]:
    """Columns that sort ``df``, read from Parquet files that Spark wrote, into the order in which it was written."""
    file = df.metadataColumn("_metadata")
    number = F.regexp_extract(file["file_name"], r"^part-(\d+)", 1).try_cast("long")
    return [number, file["file_name"], file["row_index"]]


def sum_arrays(rows: DataFrame, parts: int = 16) -> np.ndarray | None:
    """Sum of equally long arrays of 64-bit integers in the binary column ``data``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                counts = np.frombuffer(data.as_buffer(), np.int64)
                total = counts.copy() if total is None else total + counts
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["data"])

    total = None
    for row in rows.select("data").repartition(parts).mapInArrow(add, "data binary").toLocalIterator():
        counts = np.frombuffer(row.data, np.int64)
        total = counts if total is None else total + counts
    return total
