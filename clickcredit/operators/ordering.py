"""Presentation orders and the top-k extracts shown to people.

Operators return unsorted frames; these orders are applied last, so that
composing operators never pays for a sort. A sort followed by ``limit`` is
planned as ``TakeOrderedAndProject``: every task keeps its own top k and only
those rows reach the final merge, so an extract never sorts the whole table.
NULL placement is stated on every key; strings compare in binary (code point)
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.schemas import UTM

# Rows in the attribution extract and the daily campaign extract.
TOP_ATTRIBUTIONS = 10
TOP_DAILY_CAMPAIGNS = 15
TOP_CAMPAIGNS = 10


def attribution_order() -> list[Column]:
    """Largest amount first; then click time and UTM; then visitor and lead."""
    return [
        F.desc_nulls_last("amount"),
        F.asc_nulls_last("visit_date"),
        *[F.asc_nulls_last(c) for c in UTM],
        F.asc_nulls_last("visitor_id"),
        F.asc_nulls_last("lead_id"),
    ]


def daily_campaign_order() -> list[Column]:
    """Largest revenue first; then day, most visitors, UTM and cost."""
    return [
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("visit_date"),
        F.desc_nulls_last("visitors_count"),
        *[F.asc_nulls_last(c) for c in UTM],
        F.asc_nulls_last("total_cost"),
    ]


def top_attributions(attributed: DataFrame, n: int = TOP_ATTRIBUTIONS) -> DataFrame:
    """The first ``n`` attribution rows in :func:`attribution_order`."""
    return attributed.orderBy(*attribution_order()).limit(n)


def top_daily_campaigns(daily: DataFrame, n: int = TOP_DAILY_CAMPAIGNS) -> DataFrame:
    """The first ``n`` daily campaign rows in :func:`daily_campaign_order`."""
    return daily.orderBy(*daily_campaign_order()).limit(n)


def top_campaigns_by_visitors(by_campaign: DataFrame, n: int = TOP_CAMPAIGNS) -> DataFrame:
    """The ``n`` UTM triples with most visitors; ties by UTM, NULLs last."""
    return top_by_visitors(by_campaign, UTM, n)


def top_by_visitors(visitors: DataFrame, by: list[str], n: int = TOP_CAMPAIGNS) -> DataFrame:
    """The ``n`` groups of ``by`` with most visitors; ties by the group columns, NULLs last."""
    return visitors.orderBy(F.desc_nulls_last("visitors_count"), *[F.asc_nulls_last(c) for c in by]).limit(n)


def _attribution_sql() -> str:
    from clickcredit.operators.clicks import ATTRIBUTE_LEADS_SQL

    return ATTRIBUTE_LEADS_SQL


def _daily_sql() -> str:
    from clickcredit.operators.campaigns import DAILY_CAMPAIGNS_SQL

    return DAILY_CAMPAIGNS_SQL


TOP_ATTRIBUTIONS_SQL = f"""
SELECT * FROM ({_attribution_sql()}) a
ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST, utm_source ASC NULLS LAST,
         utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST,
         lead_id ASC NULLS LAST
LIMIT 10
"""

TOP_DAILY_CAMPAIGNS_SQL = f"""
SELECT * FROM ({_daily_sql()}) d
ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST, visitors_count DESC NULLS LAST,
         utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST,
         total_cost ASC NULLS LAST
LIMIT 15
"""

TOP_CAMPAIGNS_BY_VISITORS_SQL = f"""
SELECT utm_source, utm_medium, utm_campaign, count(DISTINCT visitor_id) AS visitors_count
FROM ({_attribution_sql()}) a
GROUP BY ALL
ORDER BY visitors_count DESC, utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST,
         utm_campaign ASC NULLS LAST
LIMIT 10
"""
