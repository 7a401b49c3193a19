"""Write loaded tables as SQL scripts that insert their rows into a relational database.

Rows become text by built-in expressions. Each task then joins its rows into
INSERT statements of a bounded size, so no task holds more than one statement.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from cobuy.sources.declared import LOADED_TABLES_SQL
from cobuy.sources.schemas import ENTITY_TABLES
from cobuy.workspace import run_all

#: Statements are closed once they hold this many bytes; databases take 16 MB at most by default.
STATEMENT_BYTES = 1_000_000

#: Characters that text in quotes can't hold as they are; the backslash comes first.
ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def sql_value(field: StructField) -> Column:
    """A column's value as SQL text."""
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, TimestampNTZType):
        text = F.concat(F.lit("'"), F.split_part(text, F.lit("."), F.lit(1)), F.lit("."), F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0"), F.lit("'"))
    elif isinstance(field.dataType, StringType):
        for plain, escaped in ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        text = F.concat(F.lit("'"), text, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def row_values(df: DataFrame) -> Column:
    """All columns of a row in brackets, as a VALUES list takes them."""
    return F.concat(F.lit("("), F.concat_ws(",", *map(sql_value, df.schema.fields)), F.lit(")"))


def write_script(rows: DataFrame, table: str, path: str) -> None:
    """Write ``row_values`` of ``rows`` as INSERT statements to text files in the new folder ``path``."""

    def statements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"value": [f"INSERT INTO {table} VALUES\n" + ",\n".join(held) + ";"]})

        held, size = [], 0
        for batch in batches:
            for row in batch.column(0).to_pylist():
                length = len(row.encode())
                if held and size + length > STATEMENT_BYTES:
                    yield closed()
                    held, size = [], 0
                held.append(row)
                size += length + 2
        if held:
            yield closed()

    rows.select("row_values").mapInArrow(statements, "value string").write.text(path)


def export_load_script(spark: SparkSession, tables: str, root: str) -> DataFrame:
    """Write the tables under ``tables`` as scripts to ``root/scripts``, and list every exported row.

    Folders are numbered in the order in which they load, parents first. The
    scripts are written from the listed rows, so both hold the same.
    """
    listed = f"{root}/rows"

    def export(number: int, name: str) -> None:
        df = spark.read.parquet(f"{tables}/{name}")
        path = f"{listed}/table_name={name}"
        df.select(F.col(df.columns[0]).alias("key_value"), row_values(df).alias("row_values")).write.parquet(path)
        write_script(spark.read.parquet(path), name, f"{root}/scripts/{number:02}_{name}")

    run_all([lambda n=n, t=t: export(n, t) for n, t in enumerate(ENTITY_TABLES, 1)])
    return spark.read.parquet(listed).select("table_name", "key_value", "row_values")


def _value_sql(field: StructField) -> str:
    if isinstance(field.dataType, TimestampNTZType):
        text = f"strftime({field.name}, '''%Y-%m-%d %H:%M:%S.%f''')"
    elif isinstance(field.dataType, StringType):
        text = f"replace(replace({field.name}, '\\', '\\\\'), '''', '\\''')"
        for code, letter in ((10, "n"), (13, "r"), (0, "0")):
            text = f"replace({text}, chr({code}), '\\{letter}')"
        text = f"'''' || {text} || ''''"
    else:
        text = f"CAST({field.name} AS VARCHAR)"
    return f"coalesce({text}, 'NULL')"


EXPORT_LOAD_SCRIPT_SQL = f"WITH {LOADED_TABLES_SQL}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, {spec.columns[0]} AS key_value, '(' || {" || ',' || ".join(map(_value_sql, spec.schema.fields))} || ')' AS row_values FROM loaded_{name}"
    for name, spec in ENTITY_TABLES.items()
)
