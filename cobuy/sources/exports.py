"""Reading the raw Parquet exports with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.sources.schemas import ALL_TABLES


def export_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one export file (or folder of files) of ``table`` with its declared schema."""
    spec = ALL_TABLES[table]
    return spark.read.schema(spec.schema).parquet(export_path(source_dir, table))


def read_exports(spark: SparkSession, source_dir: str, tables=None) -> dict[str, DataFrame]:
    """Lazily open every export of ``source_dir``; no job runs until an action."""
    names = list(tables) if tables is not None else list(ALL_TABLES)
    return {name: read_export(spark, source_dir, name) for name in names}
