"""Stored result tables that are replaced or updated atomically.

A stored table is a folder holding immutable data folders and a small JSON
manifest naming the data folders that make up the live version. Writers put
new rows into fresh folders and then swap the manifest with a single rename,
so

* readers see either the old or the new version, never a mixture;
* a failed or stopped run leaves the previous version live;
* an update can keep untouched parts as they are and replace only the parts
  it recomputed, without copying the rest.

Nothing is deleted: superseded folders stay until an operator prunes them.
All file operations go through the Hadoop FileSystem of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFESTS = "_manifests"

# Files that one task keeps open while it writes to folders by key.
OPEN_FILES = 16
# What one task takes of a table whose rows it has to hold: bytes of files, and rows after a shuffle.
TASK_BYTES = 32 * 2**20
TASK_ROWS = 500_000


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_new(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists.

    The text goes to a hidden temporary file first and is renamed into place,
    so a reader never sees a half-written file.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    parent = path.rsplit("/", 1)[0]
    tmp = _jvm_path(spark, f"{parent}/.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise FileExistsError(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def move_file(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    if not fs.rename(src, _jvm_path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` in one step, in place of a file already there."""
    jvm = spark._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fs, src = _fs(spark, source)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(src, _jvm_path(spark, target), options)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isFile()]


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Names, lengths and modification times of the file or folder of files ``path``, by one listing."""
    fs, jpath = _fs(spark, path)
    found = [(str(s.getPath().getName()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(jpath)]
    return json.dumps(sorted(found))


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Path, length and modification time of a file, as one string."""
    fs, jpath = _fs(spark, path)
    status = fs.getFileStatus(jpath)
    return f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and result tables of this session.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    folder set on the SparkContext). Only a local session without one gets a
    fresh private folder, which then becomes its checkpoint folder too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="clickcredit-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(root: str, prefix: str = "data") -> str:
    """A fresh, unique folder name under ``root`` (not created yet)."""
    return f"{root.rstrip('/')}/{prefix}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


@contextmanager
def files_kept_open(spark: SparkSession, most: int = OPEN_FILES) -> Iterator[None]:
    """Within it, tasks that write to folders by key keep a file open for each key instead of sorting their rows.

    A sort would hold a task's rows unpacked in memory. Tasks that meet more than
    ``most`` keys sort the rows that are left.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def tasks_kept_small(df: DataFrame) -> Iterator[None]:
    """Within it, tasks over the rows of ``df`` grow in number with them, not in size.

    They read at most ``TASK_BYTES`` of files and get about ``TASK_ROWS`` rows after
    a shuffle. Smaller sizes that the session asks for stay. Rows are counted once.
    """
    spark, read, shuffled = df.sparkSession, "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name) for name in (read, shuffled)}
    read_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[read])
    spark.conf.set(read, min(read_bytes, TASK_BYTES))
    spark.conf.set(shuffled, max(int(before[shuffled]), -(-df.count() // TASK_ROWS)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@dataclass
class Manifest:
    """The live version of a stored table: data folders keyed by part."""

    parts: dict[str, str] = field(default_factory=dict)
    schema: str | None = None
    note: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"parts": self.parts, "schema": self.schema, "note": self.note}, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> Manifest:
        data = json.loads(text)
        return Manifest(parts=data.get("parts", {}), schema=data.get("schema"), note=data.get("note", {}))


class StoredTable:
    """A table folder whose live version is named by its manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_folder(self) -> str:
        return f"{self.root}/{MANIFESTS}"

    def _versions(self) -> list[int]:
        names = list_names(self.spark, self.manifest_folder)
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def manifest(self, version: int | None = None) -> Manifest | None:
        """The manifest of ``version``, by default the live one (highest number)."""
        v = self.version() if version is None else version
        if v is None:
            return None
        text = read_text(self.spark, f"{self.manifest_folder}/{v:010d}.json")
        return None if text is None else Manifest.from_json(text)

    def exists(self) -> bool:
        return self.manifest() is not None

    def read(self, version: int | None = None, keys: list[str] | None = None) -> DataFrame:
        """Rows of ``version`` (default: live), optionally only of the parts ``keys``."""
        m = self.manifest(version)
        if m is None:
            raise FileNotFoundError(f"no stored table at {self.root}")
        return self.read_manifest(m, keys)

    def read_manifest(self, m: Manifest, keys: list[str] | None = None) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(m.schema)) if m.schema else None
        chosen = m.parts if keys is None else {k: v for k, v in m.parts.items() if k in set(keys)}
        folders = sorted(set(chosen.values()))
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*folders)

    def write_folder(self, df: DataFrame, partition_key: str | None = None) -> str:
        """Write ``df`` to a fresh data folder (optionally split by a string column)."""
        folder = new_folder(self.root)
        writer = df.write.mode("errorifexists")
        if partition_key is None:
            writer.parquet(folder)
        else:
            with files_kept_open(df.sparkSession):
                writer.partitionBy(partition_key).parquet(folder)
        return folder

    def commit(self, manifest: Manifest) -> int:
        """Publish ``manifest`` as the next version; fails if another writer got there first."""
        current = self.version()
        nxt = 0 if current is None else current + 1
        write_text_new(self.spark, f"{self.manifest_folder}/{nxt:010d}.json", manifest.to_json())
        return nxt

    def replace(self, df: DataFrame, note: dict | None = None) -> DataFrame:
        """Publish ``df`` as the whole new version; returns the stored rows."""
        folder = self.write_folder(df)
        self.commit(Manifest(parts={"all": folder}, schema=df.schema.json(), note=note or {}))
        return self.read()


def part_folder(folder: str, partition_key: str, value: str) -> str:
    """Folder of one ``partitionBy`` value inside a written data folder."""
    return f"{folder}/{partition_key}={value}"


__all__ = [
    "Manifest",
    "StoredTable",
    "exists",
    "file_fingerprint",
    "files_kept_open",
    "list_files",
    "move_file",
    "new_folder",
    "part_folder",
    "read_text",
    "replace_file",
    "tasks_kept_small",
    "work_root",
    "write_text_new",
    "list_names",
]

