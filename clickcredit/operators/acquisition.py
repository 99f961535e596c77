"""What each lead cost: ad spend is shared among the visits it bought and charged to the leads that followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.operators.spend import total_spend
from clickcredit.operators.timelines import join_spread, join_visitor_values, running_totals
from clickcredit.schemas import SPEND_KEY


def _spend_key() -> list[Column]:
    """A visit's day and tags under the names of the spend key."""
    values = [F.to_date("visit_date"), F.col("source"), F.col("medium"), F.col("campaign")]
    return [value.alias(name) for value, name in zip(values, SPEND_KEY, strict=True)]


def spend_per_visit(sessions: DataFrame, *ad_tables: DataFrame) -> DataFrame:
    """Per day and UTM triple with ad rows: spend, visits_count and visit_cost, the equal share of each visit.

    Repeated visits count. Keys without a visit, or with a NULL part, have no visit_cost.
    """
    visits = sessions.groupBy(*_spend_key()).agg(F.count(F.lit(1)).alias("visits"))
    spend, visited = F.coalesce("total_cost", F.lit(0)), F.coalesce("visits", F.lit(0))
    return (
        total_spend(*ad_tables)
        .join(visits, SPEND_KEY, "left")
        .select(*SPEND_KEY, spend.alias("spend"), visited.alias("visits_count"), (spend / F.col("visits")).alias("visit_cost"))
    )


def bought_visits(sessions: DataFrame, leads: DataFrame, costs: DataFrame) -> DataFrame:
    """Every visit with a share of the spend in ``costs``, and whether its visitor leaves a lead at or after it.

    Columns: visitor_id, at, the spend key, visit_cost and followed.
    """
    visits = sessions.select("visitor_id", F.col("visit_date").alias("at"), *_spend_key())
    priced = join_spread(visits, costs.where("visits_count > 0").select(*SPEND_KEY, "visit_cost"), SPEND_KEY, "inner")
    last = leads.where("visitor_id IS NOT NULL").groupBy("visitor_id").agg(F.max("created_at").alias("last_lead"))
    followed = F.coalesce(F.col("at") <= F.col("last_lead"), F.lit(False))
    return join_visitor_values(priced, last, "left", counted=sessions).select(
        "visitor_id", "at", *SPEND_KEY, "visit_cost", followed.alias("followed")
    )


def acquisition_costs(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Per lead_id: clicks_count, the visits charged to it, and acquisition_cost, what they cost.

    Each of the :func:`bought_visits` is charged to its visitor's next lead. Leads
    created at one instant share its visits equally, and each counts them all.
    """
    once = leads.dropDuplicates(["lead_id"]).select("lead_id", "visitor_id", "created_at")
    clicks = visits.where("followed").groupBy("visitor_id", "at").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("visit_cost").alias("cost")
    )
    created = once.where("visitor_id IS NOT NULL").groupBy("visitor_id", F.col("created_at").alias("at")).agg(
        F.count(F.lit(1)).alias("leads")
    )
    timeline = clicks.unionByName(created, allowMissingColumns=True).fillna(0, ["clicks", "cost", "leads"])
    is_lead = F.col("leads") > 0
    # A lead and the visits since the one before it have the same number of lead instants ahead.
    charged = (
        running_totals(timeline, {"ahead": is_lead.cast("int")}, backwards=True)
        .groupBy("visitor_id", "ahead")
        .agg(
            F.max(F.when(is_lead, F.col("at"))).alias("created_at"),
            F.sum("clicks").alias("clicks"),
            (F.sum("cost") / F.max("leads")).alias("cost"),
        )
        .where("clicks > 0")
    )
    return once.join(charged, ["visitor_id", "created_at"], "left").select(
        "lead_id",
        F.coalesce("clicks", F.lit(0)).alias("clicks_count"),
        F.coalesce("cost", F.lit(0.0)).alias("acquisition_cost"),
    )


ACQUISITION_COSTS_SQL = """
WITH spend AS (
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, coalesce(sum(daily_spent), 0) AS total
  FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY ALL
), visits AS (
  SELECT row_number() OVER () AS visit, v.visitor_id, v.visit_date,
         total / count(*) OVER (PARTITION BY campaign_date, source, medium, campaign) AS share
  FROM sessions v JOIN spend s ON CAST(v.visit_date AS DATE) = campaign_date AND source = utm_source
    AND medium = utm_medium AND campaign = utm_campaign
), one AS (
  SELECT DISTINCT ON (lead_id) * FROM leads
), charged AS (
  SELECT v.visit, v.share, l.lead_id
  FROM visits v JOIN one l ON l.visitor_id = v.visitor_id AND l.created_at >= v.visit_date
  QUALIFY rank() OVER (PARTITION BY v.visit ORDER BY l.created_at) = 1
), split AS (
  SELECT lead_id, share / count(*) OVER (PARTITION BY visit) AS cost FROM charged
)
SELECT one.lead_id, count(cost) AS clicks_count, CAST(coalesce(sum(cost), 0) AS DOUBLE) AS acquisition_cost
FROM one LEFT JOIN split ON split.lead_id = one.lead_id GROUP BY one.lead_id
"""
