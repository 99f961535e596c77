"""Starting the streaming refreshes and reading their current results.

Every refresh reads the landing folders of its input tables
(``<landing>/<table>/``), keeps its checkpoint and results under ``root``
and, by default, processes all files present and stops, so it can run on a
schedule; a later start resumes from the checkpoint without losing or
recounting rows. Pass ``until_caught_up=False`` to keep it running, and
``max_files`` to take a large backlog in batches of so many files a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickcredit.sources.storage import StoredTable
from clickcredit.streaming.aggregates import (
    last_paid_time_updates,
    merge_by_visitor,
    organic_paid_counts,
    organic_vs_paid_rows,
    replace_each_batch,
)
from clickcredit.streaming.maintained import (
    COLUMNS,
    AttributionMaintainer,
    DailyCampaignMaintainer,
    DailyLeadsMaintainer,
    DailyTrafficMaintainer,
    tagged_union,
)
from clickcredit.streaming.sources import run_stream, stream_table


def _landing(landing: str, table: str) -> str:
    return f"{landing.rstrip('/')}/{table}"


def _stream(spark: SparkSession, landing: str, table: str, max_files: int | None) -> DataFrame:
    """Arriving rows of ``table`` in the columns that are stored; the scan reads no others."""
    return stream_table(spark, _landing(landing, table), table, max_files).select(*COLUMNS[table])


def _finish(query: StreamingQuery, until_caught_up: bool) -> StreamingQuery:
    if until_caught_up:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def refresh_daily_traffic(
    spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, max_files: int | None = None
) -> StreamingQuery:
    visits = _stream(spark, landing, "sessions", max_files)
    q = run_stream(visits, DailyTrafficMaintainer(root), f"{root}/checkpoint", "append", until_caught_up)
    return _finish(q, until_caught_up)


def refresh_daily_leads(
    spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, max_files: int | None = None
) -> StreamingQuery:
    leads = _stream(spark, landing, "leads", max_files).select("lead_id", "created_at")
    q = run_stream(leads, DailyLeadsMaintainer(root), f"{root}/checkpoint", "append", until_caught_up)
    return _finish(q, until_caught_up)


def refresh_organic_vs_paid(
    spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, max_files: int | None = None
) -> StreamingQuery:
    counts = organic_paid_counts(stream_table(spark, _landing(landing, "sessions"), "sessions", max_files))
    sink = replace_each_batch(f"{root}/result", organic_vs_paid_rows)
    q = run_stream(counts, sink, f"{root}/checkpoint", "complete", until_caught_up)
    return _finish(q, until_caught_up)


def refresh_last_paid_time(
    spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, max_files: int | None = None
) -> StreamingQuery:
    updates = last_paid_time_updates(stream_table(spark, _landing(landing, "sessions"), "sessions", max_files))
    q = run_stream(updates, merge_by_visitor(f"{root}/result"), f"{root}/checkpoint", "update", until_caught_up)
    return _finish(q, until_caught_up)


def refresh_attribution(
    spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, max_files: int | None = None
) -> StreamingQuery:
    tagged = tagged_union({name: _stream(spark, landing, name, max_files) for name in ("sessions", "leads")})
    q = run_stream(tagged, AttributionMaintainer(root), f"{root}/checkpoint", "append", until_caught_up)
    return _finish(q, until_caught_up)


def refresh_daily_campaigns(
    spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, max_files: int | None = None
) -> StreamingQuery:
    tables = ("sessions", "leads", "vk_ads", "ya_ads")
    tagged = tagged_union({name: _stream(spark, landing, name, max_files) for name in tables})
    q = run_stream(tagged, DailyCampaignMaintainer(root), f"{root}/checkpoint", "append", until_caught_up)
    return _finish(q, until_caught_up)


# Where each refresh publishes its current result, relative to its root.
RESULT_TABLES = {
    refresh_daily_traffic: "result",
    refresh_daily_leads: "result",
    refresh_organic_vs_paid: "result",
    refresh_last_paid_time: "result",
    refresh_attribution: "attribution",
    refresh_daily_campaigns: "daily_campaigns/daily",
}


def current_result(spark: SparkSession, refresh, root: str) -> DataFrame:
    """The result table a refresh keeps under ``root``, as of its last batch."""
    return StoredTable(spark, f"{root.rstrip('/')}/{RESULT_TABLES[refresh]}").read()
