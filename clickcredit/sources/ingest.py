"""Loading raw export files into typed, stored input tables.

Every file is checked against the declared schema. A Parquet footer must
hold each declared column in the declared type, or in a narrower integer type
that widens without loss; a CSV export must name each declared column in its
header (in any order) and every value must parse in the declared type. Parse
failures are found by the same distributed read that loads the rows. A file
that fails is rejected whole and reported; the others still load. Values pass unchanged:
nothing is trimmed, case-folded, deduplicated or defaulted, and timestamps
must already be wall-clock (``TIMESTAMP_NTZ``) so no time-zone shift can
happen.

Loading is idempotent per file: the stored table keeps one part per source
path together with the file's size and modification time. Loading the same
file again is skipped; a file that changed replaces its own part. All
accepted files of one call are read and written by a single Spark job,
partitioned by file, so a large delivery is one distributed write.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.sources.storage import Manifest, StoredTable, exists, file_fingerprint, part_folder

log = logging.getLogger(__name__)

_WIDENS_TO = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
}

# Files whose footers or headers are read at the same time, each by a small Spark job.
READERS = 32

_FILE_KEY = "source_file_key"
_BAD_ROW = "_bad_row"
_CORRUPT = "_corrupt_record"

# CSV exports: UTF-8 with a header line, RFC 4180 quoting, values on several lines allowed.
_CSV_READ = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true"}


@dataclass
class IngestResult:
    """The stored table after loading, and the files that were rejected (path, reason)."""

    table: DataFrame
    loaded: list[str]
    skipped: list[str]
    rejected: list[tuple[str, str]]


def readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    return actual == declared or actual in _WIDENS_TO.get(declared, ())


def _unreadable(exc: Exception) -> str:
    return f"unreadable: {type(exc).__name__}: {str(exc).splitlines()[0][:200]}"


def file_layout(spark: SparkSession, path: str, fmt: str) -> T.StructType | str:
    """Columns of a file, from its Parquet footer or CSV header, or why it cannot be read."""
    try:
        return (spark.read.parquet(path) if fmt == "parquet" else spark.read.options(**_CSV_READ).csv(path)).schema
    except Exception as exc:  # unreadable footer or header, other format, missing file
        return _unreadable(exc)


def check_layout(layout: T.StructType, schema: T.StructType, fmt: str = "parquet") -> str | None:
    """Why a file with the columns ``layout`` cannot be loaded as ``schema``, or None if it can.

    CSV files carry no types, so only their column names are checked here;
    values that do not parse in the declared types reject the file when it is read.
    """
    actual, problems = {f.name: f.dataType for f in layout.fields}, []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"lacks column {field.name}")
        elif fmt == "parquet" and not readable_as(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    return "; ".join(problems) or None


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path fully qualified, as Spark's file metadata spells it (``file:/x`` for ``/x`` or ``file:///x``)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return str(fs.makeQualified(jpath).toString())


def expand_files(
    spark: SparkSession, paths: list[str], rejected: list[tuple[str, str]]
) -> list[tuple[str, str]]:
    """(name to report, data file) behind ``paths``: a folder stands for every file in it.

    A file given directly is reported under the path as given. A path that
    cannot be listed is added to ``rejected``. No file is opened.
    """
    files = []
    for path in paths:
        try:
            found = [unquote(f) for f in spark.read.text(path).inputFiles()]
        except Exception as exc:  # missing path
            rejected.append((path, _unreadable(exc)))
            continue
        if len(found) == 1 and qualified_path(spark, found[0]) == qualified_path(spark, path):
            files.append((path, found[0]))
        else:
            files.extend((f, f) for f in sorted(found))
    return files


def _without_rows(spark: SparkSession, path: str, fmt: str) -> bool:
    return (spark.read.parquet(path) if fmt == "parquet" else spark.read.option("header", True).csv(path)).isEmpty()


def _file_key(spark: SparkSession, path: str) -> str:
    """Key of a file by its path as file metadata spells it, with spaces and the like encoded."""
    encoded = str(spark._jvm.org.apache.hadoop.fs.Path(path).toUri().toString())
    return hashlib.sha256(encoded.encode("utf-8")).hexdigest()[:24]


def _typed(raw: DataFrame, schema: T.StructType, constants: dict[str, str], bad: F.Column) -> DataFrame:
    return raw.select(
        *[F.lit(v).alias(k) for k, v in constants.items()],
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
        bad.alias(_BAD_ROW),
        F.substring(F.sha2(F.col("_metadata.file_path"), 256), 1, 24).alias(_FILE_KEY),
    )


def _read_typed(
    spark: SparkSession, layouts: dict[str, T.StructType], schema: T.StructType, constants: dict[str, str], fmt: str
) -> DataFrame:
    """Read accepted files, given with their columns, in the declared types, tagged with their file key and bad rows."""
    frames = []
    by_layout: dict[str, list[str]] = {}
    for path, layout in layouts.items():
        by_layout.setdefault(layout.json(), []).append(path)
    if fmt == "csv":
        declared = {f.name: f.dataType for f in schema.fields}
        for group in by_layout.values():
            header = layouts[group[0]].names
            layout = T.StructType(
                [T.StructField(c, declared.get(c, T.StringType())) for c in header]
                + [T.StructField(_CORRUPT, T.StringType())]
            )
            raw = (
                spark.read.schema(layout)
                .options(**_CSV_READ, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT)
                .csv(group)
            )
            frames.append(_typed(raw, schema, constants, F.col(_CORRUPT).isNotNull()))
    else:
        for group in by_layout.values():
            raw = spark.read.schema(layouts[group[0]]).parquet(*group)
            frames.append(_typed(raw, schema, constants, F.lit(False)))
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.unionByName(other)
    return merged


def ingest_files(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType,
    table_root: str,
    constants: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> IngestResult:
    """Load ``paths`` into the stored table at ``table_root``; see the module docstring.

    ``constants`` adds leading string columns (for example the platform of a
    spend export) to every row. ``fmt`` is ``parquet`` or ``csv`` (UTF-8 with
    a header line; columns in any order; an empty field reads as NULL).
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    constants = constants or {}
    store = StoredTable(spark, table_root)
    current = store.manifest()
    parts = dict(current.parts) if current else {}
    prints = dict(current.note.get("fingerprints", {})) if current else {}
    rejected_before = dict(current.note.get("rejected", {})) if current else {}

    accepted, skipped, rejected = [], [], []
    shown_as: dict[str, str] = {}
    layouts: dict[str, T.StructType] = {}
    files = expand_files(spark, paths, rejected)
    with ThreadPoolExecutor(READERS) as pool:
        found = list(pool.map(lambda file: file_layout(spark, file[1], fmt), files))
    for (shown, path), layout in zip(files, found, strict=True):
        reason = layout if isinstance(layout, str) else check_layout(layout, schema, fmt)
        if reason is not None:
            rejected.append((shown, reason))
            log.warning("rejected %s: %s", shown, reason)
            continue
        qualified = qualified_path(spark, path)
        fp = file_fingerprint(spark, qualified)
        already = prints.get(qualified) == fp and qualified in parts and exists(spark, parts[qualified])
        if already or qualified in accepted:
            skipped.append(shown)
            continue
        accepted.append(qualified)
        layouts[qualified] = layout
        shown_as[qualified] = shown

    out_schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in constants] + list(schema.fields)
    )
    if accepted or rejected or current is None:
        if accepted:
            folder = store.write_folder(_read_typed(spark, layouts, schema, constants, fmt), partition_key=_FILE_KEY)
            # Files with a row that did not parse in the declared types: one key per file at most.
            bad_keys = {
                r[0] for r in spark.read.parquet(folder).where(F.col(_BAD_ROW)).select(_FILE_KEY).distinct().collect()
            }
            for path in list(accepted):
                part = part_folder(folder, _FILE_KEY, _file_key(spark, path))
                if _file_key(spark, path) in bad_keys:
                    rejected.append((shown_as[path], "values not readable in the declared types"))
                    accepted.remove(path)
                    continue
                if not exists(spark, part) and _without_rows(spark, path, fmt):
                    spark.createDataFrame([], out_schema).write.parquet(part)
                if not exists(spark, part):
                    raise RuntimeError(f"load of {path} wrote no part at {part}; nothing was published")
                parts[path] = part
                prints[path] = file_fingerprint(spark, path)
        rejected_now = {**rejected_before, **dict(rejected)}
        for path in accepted:
            rejected_now.pop(path, None)
        store.commit(
            Manifest(parts=parts, schema=out_schema.json(), note={"fingerprints": prints, "rejected": rejected_now})
        )
    return IngestResult(table=store.read(), loaded=accepted, skipped=skipped, rejected=rejected)


def rejected_files(spark: SparkSession, table_root: str) -> DataFrame:
    """The files rejected so far by loads into ``table_root``, with the reason."""
    m = StoredTable(spark, table_root).manifest()
    rows = sorted((m.note.get("rejected", {}) if m else {}).items())
    return spark.createDataFrame(rows, "path string, reason string")
