"""Keeping stored daily tables current as visits, leads and spend arrive.

Both stored tables are split into one part per day (see
:mod:`clickcredit.sources.storage`). An update finds the days that new rows
can change, recomputes exactly those days from all rows now present and
publishes a new version that replaces their parts and keeps every other day
as stored. Recomputing a day from scratch is what makes the update exact:
distinct counts are never added up across batches, so a visitor already
counted in a group is not counted twice, and rows of a day that lost its
last visitor disappear instead of lingering beside the new version. An
update without new rows publishes nothing.

Which days can change:

* daily traffic: the days of the new visits;
* daily campaigns: for every visitor with new visits or leads, the day of
  its last paid click before and after the update (a later paid click moves
  the visitor to another day), plus the days of new spend rows.

Inputs are append-only, so a visitor's new last paid click is the later of
the stored one and the latest paid visit among the new rows: the update
never rescans old visits to find it. The per-visitor click times are kept in
a side table split into hash buckets of the visitor, and only the buckets of
visitors with new rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.operators.campaigns import attach_spend, outcomes_of_clicks
from clickcredit.operators.clicks import visits_at
from clickcredit.sources.storage import Manifest, StoredTable, list_names

PART_KEY = "part_key"
NULL_PART = "none"

# Hash buckets of the per-visitor click-time table.
CLICK_BUCKETS = 64


def day_key(col: Column) -> Column:
    """String part key of a date or timestamp: yyyy-MM-dd, or 'none' for NULL."""
    return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(NULL_PART))


def bucket_key(visitor: Column, buckets: int = CLICK_BUCKETS) -> Column:
    """String part key of a visitor: its hash bucket among ``buckets``."""
    return F.pmod(F.xxhash64(visitor), F.lit(buckets)).cast("string")


def distinct_keys(df: DataFrame, key: Column) -> list[str]:
    """Distinct part keys of ``df``; bounded by the number of days or buckets."""
    return sorted(r[0] for r in df.select(key.alias("_k")).distinct().collect())


def keys_filter(col: Column, keys: Sequence[str]) -> Column:
    """Rows whose day key is in ``keys``.

    Runs of days become ranges of the time column itself, which the Parquet
    scan can use to skip data; a filter on its date could not be pushed down.
    """
    days = sorted(date.fromisoformat(k) for k in keys if k != NULL_PART)
    cond = F.lit(False)
    while days:
        start = end = days.pop(0)
        while days and days[0] <= end + timedelta(days=1):
            end = days.pop(0)
        first, after = (F.lit(str(d)).cast("timestamp_ntz") for d in (start, end + timedelta(days=1)))
        cond = cond | ((col >= first) & (col < after))
    if NULL_PART in keys:
        cond = cond | col.isNull()
    return cond


def write_parts(store: StoredTable, df: DataFrame, key: Column) -> dict[str, str]:
    """Write ``df`` to new folders, one for each value of ``key``; returns them by value.

    Small parts are written by one task each. Adaptive execution gives a large
    part to as many tasks as its size needs, whatever the number of parts.
    """
    keyed = df.withColumn(PART_KEY, key).hint("rebalance", F.col(PART_KEY))
    folder, prefix = store.write_folder(keyed, partition_key=PART_KEY), f"{PART_KEY}="
    names = [n for n in list_names(store.spark, folder) if n.startswith(prefix)]
    return {n[len(prefix) :]: f"{folder}/{n}" for n in names}


def store_parts(
    store: StoredTable,
    df: DataFrame,
    key: Column,
    replaced: Sequence[str] | None,
    base: Manifest | None,
    note: dict | None = None,
) -> int:
    """Publish ``df`` split by ``key``: its parts replace ``replaced`` keys of ``base``.

    With ``replaced=None`` the new version holds only ``df``. Returns the
    published version number.
    """
    parts = dict(base.parts) if (base is not None and replaced is not None) else {}
    for k in replaced or []:
        parts.pop(k, None)
    parts |= write_parts(store, df, key)
    return store.commit(Manifest(parts=parts, schema=df.schema.json(), note=note or {}))


# Daily series ------------------------------------------------------------------


def build_daily_series(series: Callable[[DataFrame], DataFrame], time: str, rows: DataFrame, root: str) -> DataFrame:
    """Store ``series`` over ``rows`` as a new table at ``root``; ``time`` names the time of a row and the series' day."""
    store = StoredTable(rows.sparkSession, root)
    store_parts(store, series(rows), day_key(F.col(time)), None, None)
    return store.read()


def upsert_daily_series(
    series: Callable[[DataFrame], DataFrame], time: str, rows: DataFrame, new_rows: DataFrame, root: str
) -> DataFrame:
    """Bring the stored daily series at ``root`` up to date: the days of ``new_rows`` are taken from ``rows`` again.

    ``rows`` holds all rows now present, the new ones included.
    """
    store = StoredTable(rows.sparkSession, root)
    base = store.manifest()
    if base is None:
        return build_daily_series(series, time, rows, root)
    days = distinct_keys(new_rows, day_key(F.col(time)))
    if days:
        touched = series(rows.where(keys_filter(F.col(time), days)))
        store_parts(store, touched, day_key(F.col(time)), days, base)
    return store.read()


def build_daily_traffic(sessions: DataFrame, root: str) -> DataFrame:
    """Store daily traffic over ``sessions`` as a new table at ``root``."""
    return build_daily_series(ops.daily_traffic, "visit_date", sessions, root)


def upsert_daily_traffic(sessions: DataFrame, new_sessions: DataFrame, root: str) -> DataFrame:
    """Bring the stored daily traffic at ``root`` up to date with ``new_sessions``.

    ``sessions`` holds all visits now present, the new ones included.
    """
    return upsert_daily_series(ops.daily_traffic, "visit_date", sessions, new_sessions, root)


# Daily campaigns ---------------------------------------------------------------


def _click_times(sessions: DataFrame) -> DataFrame:
    """Per-visitor last paid click time, for visitors that have one."""
    return ops.last_paid_time(sessions).where(
        F.col("visitor_id").isNotNull() & F.col("last_paid_click_date").isNotNull()
    )


def _daily_for_days(
    sessions: DataFrame, leads: DataFrame, ad_tables: Sequence[DataFrame], clicks: DataFrame, days: Sequence[str]
) -> DataFrame:
    """Daily campaign rows of the given days, from the per-visitor click times."""
    on_days = clicks.where(keys_filter(F.col("last_paid_click_date"), days))
    winning = visits_at(sessions.where(keys_filter(F.col("visit_date"), days)), on_days)
    real_days = [d for d in days if d != NULL_PART]
    if real_days:
        leads = leads.where(F.col("created_at") >= F.lit(min(real_days)).cast("timestamp_ntz"))
    outcomes = outcomes_of_clicks(winning, leads, instants=on_days)
    spend = ops.combined_spend(*[a.where(keys_filter(F.col("campaign_date"), days)) for a in ad_tables])
    return attach_spend(outcomes, spend)


def build_daily_campaigns(
    sessions: DataFrame,
    leads: DataFrame,
    ad_tables: Sequence[DataFrame],
    root: str,
    buckets: int = CLICK_BUCKETS,
) -> DataFrame:
    """Store the daily campaign table and the per-visitor click times under ``root``.

    ``buckets`` splits the click times by visitor hash; later updates rewrite
    only the buckets of visitors with new rows, so more buckets mean smaller
    rewrites. The count is recorded with the table and reused by updates.
    """
    spark = sessions.sparkSession
    clicks_version = store_parts(
        StoredTable(spark, f"{root}/clicks"),
        _click_times(sessions),
        bucket_key(F.col("visitor_id"), buckets),
        None,
        None,
        note={"buckets": buckets},
    )
    daily = StoredTable(spark, f"{root}/daily")
    store_parts(
        daily,
        ops.daily_campaigns(sessions, leads, *ad_tables),
        day_key(F.col("visit_date")),
        None,
        None,
        note={"clicks_version": clicks_version},
    )
    return daily.read()


def upsert_daily_campaigns(
    sessions: DataFrame,
    leads: DataFrame,
    ad_tables: Sequence[DataFrame],
    new_sessions: DataFrame,
    new_leads: DataFrame,
    new_ad_tables: Sequence[DataFrame],
    root: str,
) -> DataFrame:
    """Bring the stored daily campaign table under ``root`` up to date.

    ``sessions``, ``leads`` and ``ad_tables`` hold all rows now present; the
    ``new_*`` frames hold the rows that arrived since the last build or update.

    The daily table records the version of the click-time table it was built
    from, and an update always starts from that version. An update that
    stopped between its two commits is therefore simply redone: the click
    times it published but the daily table never used are ignored.
    """
    spark: SparkSession = sessions.sparkSession
    clicks_store = StoredTable(spark, f"{root}/clicks")
    daily_store = StoredTable(spark, f"{root}/daily")
    base = daily_store.manifest()
    if base is None or clicks_store.manifest() is None:
        return build_daily_campaigns(sessions, leads, ad_tables, root)

    visitors = (
        new_sessions.select("visitor_id")
        .unionByName(new_leads.select("visitor_id"))
        .where(F.col("visitor_id").isNotNull())
        .distinct()
    )
    clicks_version = base.note.get("clicks_version")
    clicks_base = clicks_store.manifest(clicks_version)
    n_buckets = int(clicks_base.note.get("buckets", CLICK_BUCKETS))
    buckets = distinct_keys(visitors, bucket_key(F.col("visitor_id"), n_buckets))
    touched_clicks = clicks_store.read_manifest(clicks_base, buckets)
    old_times = touched_clicks.join(visitors, "visitor_id", "left_semi")
    new_times = (
        old_times.unionByName(_click_times(new_sessions))
        .groupBy("visitor_id")
        .agg(F.max("last_paid_click_date").alias("last_paid_click_date"))
    )
    moved = old_times.select("last_paid_click_date").unionByName(new_times.select("last_paid_click_date"))
    spend_days = [a.select(F.col("campaign_date").alias("last_paid_click_date")) for a in new_ad_tables]
    for s in spend_days:
        moved = moved.unionByName(s)
    days = distinct_keys(moved, day_key(F.col("last_paid_click_date")))
    if not days and not buckets:
        return daily_store.read()

    if buckets:
        kept = touched_clicks.join(visitors, "visitor_id", "left_anti")
        clicks_version = store_parts(
            clicks_store,
            kept.unionByName(new_times),
            bucket_key(F.col("visitor_id"), n_buckets),
            buckets,
            clicks_base,
            note={"buckets": n_buckets},
        )
    recomputed = _daily_for_days(sessions, leads, ad_tables, clicks_store.read(clicks_version), days)
    store_parts(
        daily_store, recomputed, day_key(F.col("visit_date")), days, base, note={"clicks_version": clicks_version}
    )
    return daily_store.read()
