"""Loading the raw exports of a delivery folder into the stored input tables.

The stored tables live under the session's shared work folder, one per
delivery folder, so loading the same delivery again finds the files already
loaded and adds nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clickcredit import schemas
from clickcredit.sources.ingest import IngestResult, ingest_files
from clickcredit.sources.storage import work_root
from clickcredit.sources.tables import table_path

# Platform tag of each spend export.
PLATFORMS = {"vk_ads": "vk", "ya_ads": "ya"}


def _tables_root(spark: SparkSession, folder: str) -> str:
    tag = hashlib.sha256(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/clickcredit/tables/{tag}"


def load_sessions(spark: SparkSession, paths: list[str], root: str, fmt: str = "parquet") -> IngestResult:
    return ingest_files(spark, paths, schemas.SESSIONS, f"{root}/sessions", fmt=fmt)


def load_leads(spark: SparkSession, paths: list[str], root: str, fmt: str = "parquet") -> IngestResult:
    return ingest_files(spark, paths, schemas.LEADS, f"{root}/leads", fmt=fmt)


def load_ad_spend(
    spark: SparkSession, paths_by_platform: dict[str, list[str]], root: str, fmt: str = "parquet"
) -> IngestResult:
    """Load each platform's files into one spend table tagged by ``platform``; the result covers all platforms."""
    results = [
        ingest_files(spark, paths, schemas.AD_SPEND, f"{root}/ad_spend", constants={"platform": platform}, fmt=fmt)
        for platform, paths in paths_by_platform.items()
    ]
    return IngestResult(
        table=results[-1].table,
        loaded=[f for r in results for f in r.loaded],
        skipped=[f for r in results for f in r.skipped],
        rejected=[f for r in results for f in r.rejected],
    )


def ingest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return load_sessions(spark, [table_path(folder, "sessions")], _tables_root(spark, folder)).table


def ingest_leads(spark: SparkSession, folder: str) -> DataFrame:
    return load_leads(spark, [table_path(folder, "leads")], _tables_root(spark, folder)).table


def ingest_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    paths = {platform: [table_path(folder, name)] for name, platform in PLATFORMS.items()}
    return load_ad_spend(spark, paths, _tables_root(spark, folder)).table


INGEST_SESSIONS_SQL = "SELECT visitor_id, visit_date, landing_page, source, medium, campaign, content FROM sessions"

INGEST_LEADS_SQL = (
    "SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id, learning_format FROM leads"
)

_SPEND_COLUMNS = (
    "ad_id, campaign_id, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, campaign_date, daily_spent"
)

INGEST_AD_SPEND_SQL = (
    f"SELECT 'vk' AS platform, {_SPEND_COLUMNS} FROM vk_ads "
    f"UNION ALL SELECT 'ya' AS platform, {_SPEND_COLUMNS} FROM ya_ads"
)
