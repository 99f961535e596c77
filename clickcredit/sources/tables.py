"""Reading the four input tables in their declared types.

Every operator takes DataFrames, so any Spark source works; these helpers are
the common case of one Parquet path per table. Columns are selected by name
and cast to the declared type, which lets Catalyst prune everything else at
the scan (``ReadSchema`` shows only the columns a query uses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit import schemas
from clickcredit.sources.storage import files_fingerprint


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds it in an unreadable type."""


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` in its order and types.

    Missing columns raise :class:`SchemaMismatch`. Columns already in the
    declared type pass through untouched (no cast node); others are cast.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{what} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Files whose schema was checked in this process, by path and table name.
_checked: dict[tuple[str, str], str] = {}


def check_columns(spark: SparkSession, path: str, schema: T.StructType, what: str) -> None:
    """Fail unless the files at ``path`` hold every declared column in its declared type."""
    present = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{what} lacks declared column(s): {', '.join(missing)}")
    wrong = [f.name for f in schema.fields if present[f.name] != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{what} holds column(s) in other types: {', '.join(wrong)}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` in the declared schema of ``name``.

    The file schema is checked against the declared one the first time that a
    process reads a path, and again when its files have changed. Otherwise the
    declared schema is handed to the reader directly, so building a query costs
    a listing but reads no file footers.
    Files whose columns need casting go through
    :mod:`clickcredit.sources.ingest` first.
    """
    schema = schemas.TABLES[name]
    path = table_path(folder, name)
    files = files_fingerprint(spark, path)
    if _checked.get((path, name)) != files:
        check_columns(spark, path, schema, name)
        _checked[path, name] = files
    return spark.read.schema(schema).parquet(path)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sessions")


def read_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leads")


def read_ad_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Both platforms' spend tables, vk_ads first."""
    return [read_table(spark, folder, "vk_ads"), read_table(spark, folder, "ya_ads")]
