"""CSV extracts for people: one UTF-8 file with a header.

Extracts are top-k results (ten or fifteen rows), so writing them through a
single task is bounded by construction. Values follow RFC 4180: fields with
commas, quotes or line breaks are quoted and quotes are doubled. NULL is an
empty field; an empty string is written as ``""`` but, like NULL, reads back
as NULL. Timestamps are written to the millisecond (cut, not rounded) and
dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickcredit.sources.storage import list_files, new_folder, replace_file

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
DATE_FORMAT = "yyyy-MM-dd"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    # Spark trims text fields when it writes CSV unless told not to.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def stage_csv(df: DataFrame, path: str) -> str:
    """Write the rows of ``df``, in their order, as one CSV file in a fresh folder beside ``path``.

    ``df`` must be small (an extract); its rows pass through one task.
    """
    spark = df.sparkSession
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staging = new_folder(parent, prefix="_csv")
    df.coalesce(1).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(staging)
    parts = [f for f in list_files(spark, staging) if f.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    return parts[0]


def export_csv(df: DataFrame, path: str) -> str:
    """Write the small ``df`` as the single CSV file ``path``, in place of an earlier one.

    The finished file is moved into place, so ``path`` never holds a partial file.
    """
    replace_file(df.sparkSession, stage_csv(df, path), path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract written by :func:`export_csv` back in the given types."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(path)
