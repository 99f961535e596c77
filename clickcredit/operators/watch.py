"""Reports that watch over paid campaigns: shared audiences and unusual traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, is_paid
from clickcredit.schemas import UTM

# Days that tell what is usual, and how far from it a day must lie to raise an alert.
USUAL_DAYS = 28
ALERT_DEVIATIONS = 5
ALERT_VISITS = 5


def _campaign() -> list[Column]:
    return [F.col(c).alias(u) for c, u in zip(["source", "medium", "campaign"], UTM, strict=True)]


def audience_overlap(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """For every two paid campaigns with a common visitor: both audiences, the visitors in both, and their share of the smaller.

    Visitors who know the same campaigns are counted together before campaigns are
    paired, so pairs grow with the different combinations and not with visitors.
    """
    known = is_paid("medium", organic) & F.col("source").isNotNull() & F.col("campaign").isNotNull()
    combinations = (
        sessions.where(known & F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.sort_array(F.collect_set(F.struct(*_campaign()))).alias("campaigns"))
        .groupBy("campaigns")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    # Each campaign is paired with itself too, which gives the size of its audience.
    pairs = (
        combinations.select("visitors", "campaigns", F.posexplode("campaigns").alias("place", "a"))
        .select("visitors", "a", F.explode(F.slice("campaigns", F.col("place") + 1, F.size("campaigns"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("visitors").alias("visitors_both"))
    )
    own = F.when(F.col("a") == F.col("b"), F.col("visitors_both"))
    sized = pairs.withColumn("visitors_a", F.max(own).over(Window.partitionBy("a"))).withColumn(
        "visitors_b", F.max(own).over(Window.partitionBy("b"))
    )
    return sized.where("a != b").select(
        *[F.col(f"{side}.{u}").alias(f"{u.removeprefix('utm_')}_{side}") for side in "ab" for u in UTM],
        "visitors_a", "visitors_b", "visitors_both",
        (F.col("visitors_both") / F.least("visitors_a", "visitors_b")).alias("overlap_share"),
    )


def _median(values: Column) -> Column:
    """Median of an array of ``USUAL_DAYS`` numbers, the mean of the two middle ones."""
    ordered = F.sort_array(values)
    return (ordered[(USUAL_DAYS - 1) // 2] + ordered[USUAL_DAYS // 2]) / F.lit(2.0)


def campaign_traffic_alerts(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Visits of each paid campaign per day, beside what was usual in the ``USUAL_DAYS`` days before.

    Days are those with any visit at all, so a day on which nothing was recorded is
    no fall of every campaign. A campaign's days start with its first visit; its
    first ``USUAL_DAYS`` are left out. ``usual_visits`` is a median and
    ``usual_deviation`` the median distance from it, so single odd days hardly count.
    """
    timed = sessions.where("visit_date IS NOT NULL").withColumn("day", F.to_date("visit_date"))
    # One row for each day: few enough to be numbered in one task.
    every = Window.partitionBy(F.lit(0))
    calendar = timed.select("day").distinct().select(
        "day", F.row_number().over(every.orderBy("day")).alias("number"), F.count(F.lit(1)).over(every).alias("days")
    )
    counts = timed.where(is_paid("medium", organic)).groupBy("day", *_campaign()).agg(F.count(F.lit(1)).alias("visits"))
    campaign = Window.partitionBy(*UTM).orderBy("number")
    following = F.coalesce(F.lead("number").over(campaign), F.col("days") + 1)
    # Each counted day is followed by the days without a visit up to the next one.
    filled = (
        counts.join(calendar, "day")
        .withColumn("following", following)
        .select(*UTM, "visits", F.posexplode(F.sequence(F.col("number").cast("long"), F.col("following") - 1)).alias("gap", "number"))
        .withColumn("visits_count", F.when(F.col("gap") == 0, F.col("visits")).otherwise(0))
    )
    usual = (
        filled.withColumn("before", F.collect_list("visits_count").over(campaign.rowsBetween(-USUAL_DAYS, -1)))
        .where(F.size("before") == USUAL_DAYS)
        .withColumn("usual_visits", _median(F.col("before")))
        .withColumn("usual_deviation", _median(F.transform("before", lambda n: F.abs(n - F.col("usual_visits")))))
    )
    distance = F.abs(F.col("visits_count") - F.col("usual_visits"))
    alert = (distance > ALERT_DEVIATIONS * F.col("usual_deviation")) & (distance > ALERT_VISITS)
    return usual.join(calendar, "number").select(
        F.col("day").alias("visit_date"), *UTM, "visits_count", "usual_visits", "usual_deviation", alert.alias("is_alert")
    )


AUDIENCE_OVERLAP_SQL = """
WITH audience AS (
  SELECT DISTINCT visitor_id, source, medium, campaign FROM sessions
  WHERE medium <> 'organic' AND source IS NOT NULL AND campaign IS NOT NULL AND visitor_id IS NOT NULL
), size AS (
  SELECT source, medium, campaign, count(*) AS n FROM audience GROUP BY ALL
), shared AS (
  SELECT a.source AS source_a, a.medium AS medium_a, a.campaign AS campaign_a,
         b.source AS source_b, b.medium AS medium_b, b.campaign AS campaign_b, count(*) AS visitors_both
  FROM audience a JOIN audience b ON a.visitor_id = b.visitor_id
    AND (a.source, a.medium, a.campaign) < (b.source, b.medium, b.campaign)
  GROUP BY ALL
)
SELECT s.* EXCLUDE (visitors_both), a.n AS visitors_a, b.n AS visitors_b, visitors_both,
       visitors_both / least(a.n, b.n) AS overlap_share
FROM shared s JOIN size a ON (source_a, medium_a, campaign_a) = (a.source, a.medium, a.campaign)
JOIN size b ON (source_b, medium_b, campaign_b) = (b.source, b.medium, b.campaign)
"""

CAMPAIGN_TRAFFIC_ALERTS_SQL = """
WITH calendar AS (
  SELECT DISTINCT CAST(visit_date AS DATE) AS day FROM sessions WHERE visit_date IS NOT NULL
), counts AS (
  SELECT CAST(visit_date AS DATE) AS day, source, medium, campaign, count(*) AS n FROM sessions
  WHERE medium <> 'organic' AND visit_date IS NOT NULL GROUP BY ALL
), campaigns AS (
  SELECT source, medium, campaign, min(day) AS first FROM counts GROUP BY ALL
), filled AS (
  SELECT d.day, c.source, c.medium, c.campaign, coalesce(n, 0) AS n
  FROM campaigns c JOIN calendar d ON d.day >= c.first
  LEFT JOIN counts k ON k.day = d.day AND k.medium = c.medium AND k.source IS NOT DISTINCT FROM c.source
    AND k.campaign IS NOT DISTINCT FROM c.campaign
), usual AS (
  SELECT *, list(n) OVER w AS before FROM filled
  WINDOW w AS (PARTITION BY source, medium, campaign ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), middle AS (
  SELECT *, list_median(before) AS usual_visits FROM usual WHERE len(before) = 28
), spread AS (
  SELECT *, list_median([abs(x - usual_visits) FOR x IN before]) AS usual_deviation FROM middle
)
SELECT day AS visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, n AS visits_count,
       usual_visits, usual_deviation, abs(n - usual_visits) > greatest(5 * usual_deviation, 5) AS is_alert
FROM spread
"""
