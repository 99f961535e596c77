"""Visitors that return faster than people do, and the ad clicks that they waste."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, is_paid
from clickcredit.operators.spend import total_spend
from clickcredit.operators.timelines import join_visitor_values
from clickcredit.schemas import SPEND_KEY, UTM

# Different visit times within less than 24 hours that a person may reach.
MOST_DAILY_VISITS = 10


def bots(sessions: DataFrame, most: int = MOST_DAILY_VISITS) -> DataFrame:
    """The visitor_id of visitors with more than ``most`` different visit times within less than 24 hours.

    The first ``most`` + 1 times of a calendar day tell whether the day alone
    suffices, so no more are compared across days. A visitor with very many
    visits therefore reaches the last window with a few rows for each day.
    """
    times = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select("visitor_id", "visit_date").distinct()
    day = Window.partitionBy("visitor_id", F.to_date("visit_date")).orderBy("visit_date")
    few = times.withColumn("place", F.row_number().over(day)).where(F.col("place") <= most + 1)
    last = F.lead("visit_date", most).over(Window.partitionBy("visitor_id").orderBy("visit_date"))
    return (
        few.withColumn("last", last)
        .where(F.col("last") < F.col("visit_date") + F.expr("INTERVAL 24 HOURS"))
        .select("visitor_id")
        .distinct()
    )


def visits_of(sessions: DataFrame, visitors: DataFrame, others: bool = False) -> DataFrame:
    """Visits of ``visitors`` (one row per visitor_id), or of all ``others``, those without a visitor included."""
    return join_visitor_values(sessions, visitors, "left_anti" if others else "left_semi").select(*sessions.columns)


def invalid_clicks(valid: DataFrame, invalid: DataFrame, *ad_tables: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Paid clicks, ``invalid`` ones among them and the spend these wasted, per day and UTM triple with any.

    Spend is divided equally among all clicks of its day and triple. It is NULL where
    no ad row matches; NULL parts form groups but match none.
    """
    clicks = valid.withColumn("_bad", F.lit(0)).unionByName(invalid.withColumn("_bad", F.lit(1))).where(is_paid("medium", organic))
    utm = [F.col(c).alias(u) for c, u in zip(["source", "medium", "campaign"], UTM, strict=True)]
    groups = (
        clicks.groupBy(F.to_date("visit_date").alias("visit_date"), *utm)
        .agg(F.count(F.lit(1)).alias("clicks_count"), F.sum("_bad").alias("invalid_clicks"))
        .where("invalid_clicks > 0")
    )
    spend = total_spend(*ad_tables).withColumnsRenamed({SPEND_KEY[0]: "visit_date", "total_cost": "spend"})
    return groups.join(spend, ["visit_date", *UTM], "left").select(
        "visit_date", *UTM, "clicks_count", "invalid_clicks", "spend",
        (F.col("spend").cast("double") * F.col("invalid_clicks") / F.col("clicks_count")).alias("wasted_spend"),
    )


INVALID_CLICKS_SQL = """
WITH times AS (
  SELECT DISTINCT visitor_id, visit_date FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
), bots AS (
  SELECT DISTINCT visitor_id FROM (
    SELECT *, lead(visit_date, 10) OVER (PARTITION BY visitor_id ORDER BY visit_date) AS tenth_after FROM times)
  WHERE tenth_after < visit_date + INTERVAL 24 HOURS
), groups AS (
  SELECT CAST(visit_date AS DATE) AS visit_date, source, medium, campaign, count(*) AS clicks_count,
         count(CASE WHEN visitor_id IN (SELECT visitor_id FROM bots) THEN 1 END) AS invalid_clicks
  FROM sessions WHERE medium IS NOT NULL AND medium <> 'organic' GROUP BY ALL
), spend AS (
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS spend
  FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY ALL
)
SELECT visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, clicks_count, invalid_clicks,
       spend, spend * invalid_clicks / clicks_count AS wasted_spend
FROM groups LEFT JOIN spend ON visit_date = campaign_date AND source = utm_source AND medium = utm_medium
  AND campaign = utm_campaign
WHERE invalid_clicks > 0
"""
