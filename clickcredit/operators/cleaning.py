"""Clean visits: UTM tags evened out and completed from the landing URL, repeats dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.urls import query_parameter, tidy

# Visit columns and the URL parameters that complete them.
TAGS = {"source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign", "content": "utm_content"}


def usable_visits(sessions: DataFrame) -> DataFrame:
    return sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")


def unusable_visits(sessions: DataFrame) -> DataFrame:
    """Visits without a visitor or a time, unchanged."""
    return sessions.where("visitor_id IS NULL OR visit_date IS NULL")


def clean_visits(sessions: DataFrame) -> DataFrame:
    """Usable visits with tidy tags, each different one once.

    Tags lose white space at their ends and capitals. A tag that is missing then
    is taken from the landing page's parameter of its name. Cleaning the result
    again changes nothing.
    """
    tags = {c: F.coalesce(tidy(F.col(c)), tidy(query_parameter(F.col("landing_page"), p))) for c, p in TAGS.items()}
    return usable_visits(sessions).withColumns(tags).distinct()
