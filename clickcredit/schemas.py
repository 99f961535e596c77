"""Declared schemas of the four input tables and of the main result tables.

Inputs are never schema-inferred: :func:`clickcredit.sources.tables.conform`
selects and casts exactly these columns, so a file with extra columns still
loads and a file with a missing column fails early with a clear message.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.IntegerType()),
        T.StructField("learning_format", T.StringType()),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("campaign_date", T.DateType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

TABLES = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "vk_ads": AD_SPEND,
    "ya_ads": AD_SPEND,
}

# The visit-level attribution table: one row per (last paid click, lead).
ATTRIBUTION_COLUMNS = [
    "visitor_id",
    "visit_date",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "lead_id",
    "created_at",
    "amount",
    "closing_reason",
    "status_id",
]

# The daily campaign table, in its published column order.
DAILY_CAMPAIGN_COLUMNS = [
    "visit_date",
    "visitors_count",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
]

UTM = ["utm_source", "utm_medium", "utm_campaign"]
SPEND_KEY = ["campaign_date", *UTM]
