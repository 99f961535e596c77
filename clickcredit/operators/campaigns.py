"""The daily campaign table: per click day and UTM triple, attributed outcomes and spend.

Unlike the attribution table, the winning visits here are *all* visits at the
instant of the visitor's last paid click, whatever their medium, so an
organic visit tied with the paid click forms its own (organic) group with the
visitor's leads. Visitors and leads are distinct counts; purchases and
revenue count joined rows, so tied clicks and repeated lead rows inflate
them. Everything is dated by the click, not by the lead.

Spend joins on (day, source, medium, campaign) with plain equality, so a NULL
part never matches, and spend with no attributed visitor is dropped.

The outcome aggregate has two distinct counts; Catalyst rewrites them into an
``Expand`` whose shuffles are keyed on (group, visitor) and (group, lead), so a
single hot day and campaign is spread over many reducers. The spend side is
the small side of the final join; adaptive execution broadcasts it when its
measured size is under the broadcast threshold and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS
from clickcredit.operators.clicks import (
    HOT_VISITOR_LEAD_ROWS,
    click_instants,
    credit_leads,
    last_paid_sessions_any_medium,
)
from clickcredit.operators.spend import combined_spend
from clickcredit.schemas import DAILY_CAMPAIGN_COLUMNS, UTM


def daily_outcomes(
    sessions: DataFrame,
    leads: DataFrame,
    purchase_status: int = PURCHASE_STATUS,
    organic: str = ORGANIC,
) -> DataFrame:
    """Visitors, leads, purchases and revenue per click day and UTM triple, before spend."""
    instants = click_instants(sessions, organic)
    clicks = last_paid_sessions_any_medium(sessions, organic)
    return outcomes_of_clicks(clicks, leads, purchase_status, instants)


def outcomes_of_clicks(
    clicks: DataFrame,
    leads: DataFrame,
    purchase_status: int = PURCHASE_STATUS,
    instants: DataFrame | None = None,
    hot_lead_rows: int = HOT_VISITOR_LEAD_ROWS,
) -> DataFrame:
    """Roll winning visits and their credited leads up by click day and UTM triple.

    ``clicks`` holds the winning visits (visitor_id, visit_date, source,
    medium, campaign), as from
    :func:`clickcredit.operators.clicks.last_paid_sessions_any_medium`, and
    ``instants`` the per-visitor click times they were chosen by.
    ``hot_lead_rows`` is passed to :func:`credit_leads`.
    """
    credited = credit_leads(clicks, leads, instants, hot_lead_rows=hot_lead_rows)
    return credited.groupBy(
        F.to_date("visit_date").alias("visit_date"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).agg(
        F.countDistinct("visitor_id").alias("visitors_count"),
        F.countDistinct("lead_id").alias("leads_count"),
        F.count(F.when(F.col("status_id") == purchase_status, F.lit(1))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    )


def attach_spend(outcomes: DataFrame, spend: DataFrame) -> DataFrame:
    """Left-join spend totals to outcome rows on day and UTM triple (NULL never matches)."""
    spend_keyed = spend.withColumnRenamed("campaign_date", "visit_date")
    return outcomes.join(spend_keyed, ["visit_date", *UTM], "left").select(*DAILY_CAMPAIGN_COLUMNS)


def daily_campaigns(
    sessions: DataFrame,
    leads: DataFrame,
    *ad_tables: DataFrame,
    purchase_status: int = PURCHASE_STATUS,
    organic: str = ORGANIC,
) -> DataFrame:
    """The daily campaign table, nine columns in published order, unsorted."""
    outcomes = daily_outcomes(sessions, leads, purchase_status, organic)
    return attach_spend(outcomes, combined_spend(*ad_tables))


def unmatched_spend(outcomes: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend rows whose day and UTM triple has no outcome row (NULL parts never match)."""
    keys = outcomes.select(F.col("visit_date").alias("campaign_date"), *UTM)
    return spend.join(keys, ["campaign_date", *UTM], "left_anti")


DAILY_OUTCOMES_SQL = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t
  FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL
  GROUP BY visitor_id
), clicks AS (
  SELECT s.* FROM sessions s JOIN t ON s.visitor_id = t.visitor_id AND s.visit_date = t.t
)
SELECT CAST(c.visit_date AS DATE) AS visit_date, c.source AS utm_source, c.medium AS utm_medium,
       c.campaign AS utm_campaign,
       count(DISTINCT c.visitor_id) AS visitors_count,
       count(DISTINCT l.lead_id) AS leads_count,
       count(CASE WHEN l.status_id = 142 THEN 1 END) AS purchases_count,
       CAST(sum(l.amount) AS BIGINT) AS revenue
FROM clicks c
LEFT JOIN leads l ON l.visitor_id = c.visitor_id AND l.created_at >= c.visit_date
GROUP BY 1, 2, 3, 4
"""

SPEND_UNION_SQL = """
SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM vk_ads GROUP BY ALL
UNION
SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM ya_ads GROUP BY ALL
"""

DAILY_CAMPAIGNS_SQL = f"""
WITH o AS ({DAILY_OUTCOMES_SQL}), sp AS ({SPEND_UNION_SQL})
SELECT o.visit_date, o.visitors_count, o.utm_source, o.utm_medium, o.utm_campaign,
       sp.total_cost, o.leads_count, o.purchases_count, o.revenue
FROM o LEFT JOIN sp
  ON sp.campaign_date = o.visit_date AND sp.utm_source = o.utm_source
 AND sp.utm_medium = o.utm_medium AND sp.utm_campaign = o.utm_campaign
"""

UNMATCHED_SPEND_SQL = f"""
WITH o AS ({DAILY_OUTCOMES_SQL}), sp AS ({SPEND_UNION_SQL})
SELECT sp.* FROM sp
WHERE NOT EXISTS (
  SELECT 1 FROM o
  WHERE o.visit_date = sp.campaign_date AND o.utm_source = sp.utm_source
    AND o.utm_medium = sp.utm_medium AND o.utm_campaign = sp.utm_campaign)
"""
