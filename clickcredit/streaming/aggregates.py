"""Streaming versions of the organic and paid series and of the last paid click time.

These are Structured Streaming stateful aggregations; no row is ever dropped
for lateness (no watermark), because a late visit must still update its own
day. The state therefore grows with the data:

* the last paid click time keeps one maximum per visitor;
* organic versus paid keeps two counters per day.

On a cluster, run them with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk and in checkpoints rather than in executor memory.

Distinct counts would need an entry for every visitor of every group, so they
are kept current from stored rows (see :mod:`clickcredit.streaming.maintained`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, is_organic, is_paid
from clickcredit.plans.upsert import bucket_key, distinct_keys, store_parts
from clickcredit.sources.storage import StoredTable


def last_paid_time_updates(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Streaming latest paid visit time per visitor (emit in update mode)."""
    return (
        sessions.where(is_paid("medium", organic))
        .groupBy("visitor_id")
        .agg(F.max("visit_date").alias("last_paid_click_date"))
    )


def organic_paid_counts(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Streaming organic and paid visit counts per day (before the report's row rules)."""
    return sessions.groupBy(F.to_date("visit_date").alias("visit_date")).agg(
        F.count(F.when(is_organic("medium", organic), F.lit(1))).alias("_organic"),
        F.count(F.when(is_paid("medium", organic), F.lit(1))).alias("not_organic_count"),
    )


def organic_vs_paid_rows(counts: DataFrame) -> DataFrame:
    """The report rows from the per-day counters: paid days only, NULL organic when none."""
    return counts.where(F.col("not_organic_count") > 0).select(
        "visit_date",
        F.when(F.col("visit_date").isNotNull() & (F.col("_organic") > 0), F.col("_organic")).alias("organic_count"),
        "not_organic_count",
    )


def replace_each_batch(root: str, finish=None):
    """``foreachBatch`` sink for complete mode: each batch is the whole result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish is not None else batch
        StoredTable(batch.sparkSession, root).replace(rows, note={"batch_id": batch_id})

    return publish


def merge_by_visitor(root: str):
    """``foreachBatch`` sink for update mode keyed by visitor_id (NULL is a key).

    The stored table is split into hash buckets of the visitor; a batch
    rewrites only the buckets of the visitors it updates, replacing their
    rows and keeping every other row as stored.
    """

    bucket = bucket_key(F.col("visitor_id"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store = StoredTable(batch.sparkSession, root)
        base = store.manifest()
        touched = distinct_keys(batch, bucket)
        if not touched:
            return
        merged = batch
        if base is not None:
            old = store.read_manifest(base, touched)
            keep = old.join(
                batch.select(F.col("visitor_id").alias("_v")), F.col("visitor_id").eqNullSafe(F.col("_v")), "left_anti"
            )
            merged = keep.unionByName(batch)
        store_parts(store, merged, bucket, touched, base, note={"batch_id": batch_id})

    return publish
