"""Streaming tables made from stored rows: attribution, daily campaigns, traffic and leads.

A later paid click withdraws a visitor's earlier attribution rows and moves
it to another day of the campaign table, which no append-only or
aggregate-only streaming operator can express. Distinct visitors and leads of a
day could be kept in streaming state, but it would hold every visitor of every
group and be loaded for each batch. These tables are therefore maintained from
``foreachBatch``:

1. the batch's rows are added to a stored history of each input: plain Parquet
   partitioned by batch id, so a replayed batch is not added twice, and by a key;
2. the keys the batch can change are found (visitors for attribution, days
   for the daily tables) and only those keys are recomputed from history;
3. the recomputed parts replace the stored ones in one manifest commit.

The input streams are merged into one stream tagged with the table name, so
every batch sees visits, leads and spend that arrived together. History is split
by month, so a batch writes few folders and the day filters of an update, which
the scan applies, skip the rows of other months' files. The attribution table and
its clicks are split into hash buckets of the visitor, and a batch recomputes only
the buckets of the visitors it touches.
Every batch adds its own files, so start refreshes on a schedule rather than
for every few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit import operators as ops
from clickcredit.functions.channels import is_paid
from clickcredit.plans.upsert import (
    NULL_PART,
    PART_KEY,
    bucket_key,
    distinct_keys,
    store_parts,
    upsert_daily_campaigns,
    upsert_daily_series,
)
from clickcredit.sources.storage import (
    StoredTable,
    exists,
    files_kept_open,
    move_file,
    new_folder,
    tasks_kept_small,
)

TABLE_TAG = "_table"
# Columns that the streamed tables are made from; the others are not stored.
SPEND_COLUMNS = ("campaign_date", "utm_source", "utm_medium", "utm_campaign", "daily_spent")
COLUMNS = {
    "sessions": ("visitor_id", "visit_date", "source", "medium", "campaign"),
    "leads": ("lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id"),
    "vk_ads": SPEND_COLUMNS,
    "ya_ads": SPEND_COLUMNS,
}
# The time of a row, by whose month it is stored.
TIMES = {"sessions": "visit_date", "leads": "created_at", "vk_ads": "campaign_date", "ya_ads": "campaign_date"}


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream holding the rows of all ``streams``, tagged with the table name.

    Columns are the union of all tables' columns (missing ones NULL); columns
    of the same name must share a type.
    """
    types: dict[str, T.DataType] = {}
    for df in streams.values():
        for f in df.schema.fields:
            if types.setdefault(f.name, f.dataType) != f.dataType:
                raise TypeError(f"column {f.name} has two types across the streams")
    merged = None
    for name, df in streams.items():
        present = set(df.columns)
        shaped = df.select(
            F.lit(name).alias(TABLE_TAG),
            *[F.col(c) if c in present else F.lit(None).cast(t).alias(c) for c, t in types.items()],
        )
        merged = shaped if merged is None else merged.unionByName(shaped)
    return merged


def rows_of(batch: DataFrame, name: str) -> DataFrame:
    """The rows of table ``name`` in a tagged batch, in the columns that are stored."""
    return batch.where(F.col(TABLE_TAG) == name).select(*COLUMNS[name])


def add_batch(rows: DataFrame, root: str, key: Column, batch_id: int) -> DataFrame:
    """Store ``rows`` as plain Parquet under ``root/batch_id=<batch_id>``, split by ``key``; returns them as stored.

    Rows are written by the tasks that read them, so ``key`` should have few values in
    each file that arrives, as months have.
    The folder is moved into place when it is complete. A batch that is repeated
    after a failure holds the same rows, so one already in place stays.
    """
    spark, folder = rows.sparkSession, f"{root}/batch_id={batch_id}"
    if not exists(spark, folder):
        staged = new_folder(f"{root}/_staging", "batch")
        with files_kept_open(spark):
            rows.withColumn(PART_KEY, key).write.partitionBy(PART_KEY).parquet(staged)
        move_file(spark, staged, folder)
    return stored_batches(spark, folder, rows.schema)


def stored_batches(
    spark: SparkSession, root: str, schema: T.StructType, part_values: Sequence[str] | None = None
) -> DataFrame:
    """Rows of all batches under ``root``; with ``part_values`` only files of these values of the key are read."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(PART_KEY, T.StringType())])).parquet(root)
    if part_values is not None:
        rows = rows.where(F.col(PART_KEY).isin(list(part_values)))
    return rows.select(*schema.names)


def month_key(col: Column) -> Column:
    """Part key of a date or timestamp by month (yyyy-MM), 'none' for NULL."""
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit(NULL_PART))


def add_rows(batch: DataFrame, name: str, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store the rows of table ``name`` in a tagged batch; returns them and all rows of the table stored so far."""
    history = f"{root}/history/{name}"
    new = add_batch(rows_of(batch, name), history, month_key(F.col(TIMES[name])), batch_id)
    return new, stored_batches(batch.sparkSession, history, new.schema)


class AttributionMaintainer:
    """``foreachBatch`` sink keeping the attribution table under ``root/attribution`` current.

    A visitor's last paid clicks are among those stored before and its new visits, so they
    are stored under ``root/clicks`` and old visits are never read again.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, bucket = batch.sparkSession, bucket_key(F.col("visitor_id"))
        clicks, result = StoredTable(spark, f"{self.root}/clicks"), StoredTable(spark, f"{self.root}/attribution")
        base = result.manifest()
        if base is not None and base.note["batch_id"] >= batch_id:
            return  # Its visits are among the stored clicks already.
        visits, _ = add_rows(batch, "sessions", self.root, batch_id)
        new_leads, leads = add_rows(batch, "leads", self.root, batch_id)
        visits = visits.where(is_paid("medium"))
        visitors = visits.select("visitor_id").unionByName(new_leads.select("visitor_id"))
        buckets = distinct_keys(visitors.where(F.col("visitor_id").isNotNull()), bucket)
        if not buckets:
            return
        with tasks_kept_small(visits):
            clicks_base = None
            if base is not None:
                clicks_base = clicks.manifest(base.note["clicks_version"])
                visits = clicks.read_manifest(clicks_base, buckets).unionByName(visits)
            version = store_parts(clicks, ops.last_paid_sessions(visits), bucket, buckets, clicks_base)
            recomputed = ops.attribute_leads(clicks.read(version, buckets), leads.where(bucket.isin(buckets)))
            note = {"batch_id": batch_id, "clicks_version": version}
            store_parts(result, recomputed, bucket, buckets, base, note=note)


class DailySeriesMaintainer:
    """``foreachBatch`` sink keeping a daily series of one table current under ``root/result``."""

    def __init__(self, root: str, series: Callable[[DataFrame], DataFrame], time: str):
        self.root, self.series, self.time = root.rstrip("/"), series, time

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        history = f"{self.root}/history"
        new = add_batch(batch, history, month_key(F.col(self.time)), batch_id)
        every = stored_batches(batch.sparkSession, history, batch.schema)
        upsert_daily_series(self.series, self.time, every, new, f"{self.root}/result")


class DailyTrafficMaintainer(DailySeriesMaintainer):
    """Keeps distinct visitors per day, UTM triple and organic/paid tag current."""

    def __init__(self, root: str):
        super().__init__(root, ops.daily_traffic, "visit_date")


class DailyLeadsMaintainer(DailySeriesMaintainer):
    """Keeps distinct leads per creation day current."""

    def __init__(self, root: str):
        super().__init__(root, ops.daily_leads, "created_at")


class DailyCampaignMaintainer:
    """``foreachBatch`` sink keeping the daily campaign table under ``root/daily_campaigns`` current."""

    AD_TABLES = ("vk_ads", "ya_ads")

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new, every = {}, {}
        for name in TIMES:
            new[name], every[name] = add_rows(batch, name, self.root, batch_id)
        upsert_daily_campaigns(
            every["sessions"],
            every["leads"],
            [every[n] for n in self.AD_TABLES],
            new["sessions"],
            new["leads"],
            [new[n] for n in self.AD_TABLES],
            f"{self.root}/daily_campaigns",
        )
