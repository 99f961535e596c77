"""Reports that follow clicks and visitors over time: days to payback, conversion curves, weekly cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS, is_paid
from clickcredit.operators.campaigns import DAILY_CAMPAIGNS_SQL
from clickcredit.operators.clicks import click_instants, credit_leads, last_paid_sessions_any_medium
from clickcredit.operators.spend import combined_spend
from clickcredit.operators.timelines import join_visitor_values
from clickcredit.schemas import UTM


def payback_days(sessions: DataFrame, leads: DataFrame, *ad_tables: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Days from a click day until its leads' revenue covers its ad spend, per campaign and spend total.

    Columns: visit_date, the UTM triple, total_cost (positive), revenue and
    payback_days, which is 0 if leads of the click day itself suffice and NULL if
    the spend is never covered. Amounts count on the day their lead was created,
    as often as the daily campaign table counts them. With negative amounts the
    first day that covers the spend counts, even if later ones undo it.
    """
    clicks = last_paid_sessions_any_medium(sessions, organic)
    credited = credit_leads(clicks, leads, click_instants(sessions, organic))
    day = F.to_date("visit_date")
    utm = [F.col(c).alias(u) for c, u in zip(["source", "medium", "campaign"], UTM, strict=True)]
    # At most one row for each day after the click, which bounds the window below.
    due = credited.groupBy(day.alias("visit_date"), *utm, F.datediff(F.to_date("created_at"), day).alias("days")).agg(
        F.sum("amount").alias("amount")
    )
    spend = combined_spend(*ad_tables).where("total_cost > 0").withColumnRenamed("campaign_date", "visit_date")
    key = ["visit_date", *UTM, "total_cost"]
    so_far = F.sum("amount").over(Window.partitionBy(*key).orderBy("days"))
    return (
        due.join(spend, ["visit_date", *UTM])
        .withColumn("covered", so_far >= F.col("total_cost"))
        .groupBy(*key)
        .agg(F.sum("amount").alias("revenue"), F.min(F.when(F.col("covered"), F.col("days"))).alias("payback_days"))
    )


def lead_conversion_curves(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Share of last paid clicks followed by a lead within each number of days, per utm_source.

    The Kaplan-Meier estimate: a click without a lead counts for as many days as
    lie between it and the latest lead of all, so recent clicks do not pull the
    curve down. One row for each day on which some click converts. Repeated
    visits and leads change nothing.
    """
    latest = leads.agg(F.max("created_at").cast("date")).first()[0]
    # Visits shrink to one row for each source of a visitor, and leads to one for each day, before they meet.
    clicks = (
        sessions.where(is_paid("medium", organic) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", F.col("source").alias("utm_source"))
        .agg(F.max("visit_date").alias("visit_date"))
        .withColumn("last_click", F.max("visit_date").over(Window.partitionBy("visitor_id")))
        .where("visit_date = last_click")
    )
    lead_days = (
        leads.where("visitor_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("visitor_id", F.to_date("created_at").alias("day"))
        .agg(F.max("created_at").alias("latest"))
        .groupBy("visitor_id")
        .agg(F.collect_list(F.struct("day", "latest")).alias("lead_days"))
    )
    followed = F.filter("lead_days", lambda d: d["latest"] >= F.col("visit_date"))
    watched = clicks.join(lead_days.hint("merge"), "visitor_id", "left").withColumn("lead_day", F.array_min(followed)["day"])
    until = F.coalesce("lead_day", F.lit(latest).cast("date"))
    # Days bound the rows of a source that the windows below bring together.
    by_days = (
        watched.groupBy("utm_source", F.datediff(until, F.to_date("visit_date")).alias("days"))
        .agg(F.count(F.lit(1)).alias("clicks"), F.count("lead_day").alias("clicks_converted"))
    )
    source = Window.partitionBy("utm_source")
    at_risk = by_days.withColumn("clicks_at_risk", F.sum("clicks").over(source.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("clicks_converted") / F.col("clicks_at_risk")).over(source.orderBy("days"))
    return at_risk.where("clicks_converted > 0").select(
        "utm_source", "days", "clicks_at_risk", "clicks_converted", (1 - left).alias("lead_share")
    )


def _weeks_between(first: str, time: str | Column) -> Column:
    return (F.datediff(F.trunc(F.to_date(time), "week"), first) / 7).cast("int")


def visitor_cohorts(sessions: DataFrame, leads: DataFrame, purchase_status: int = PURCHASE_STATUS) -> DataFrame:
    """Visitors by the Monday of their first visit's week, followed over later weeks.

    One row per (cohort_week, weeks_since) with a visit or lead. Leads count once,
    from their visitor's first visit on; repeated rows change nothing.
    """
    known = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    # A visitor's visits shrink to one row for each of its weeks before anything is brought together.
    weeks = (
        known.groupBy("visitor_id", F.trunc(F.to_date("visit_date"), "week").alias("week"))
        .agg(F.min("visit_date").alias("first"))
        .select("visitor_id", "first")
        .withColumn("first_visit", F.min("first").over(Window.partitionBy("visitor_id")))
        .withColumn("cohort_week", F.trunc(F.to_date("first_visit"), "week"))
    )
    visits = weeks.select(
        "cohort_week", _weeks_between("cohort_week", "first").alias("weeks_since"), F.lit(1).alias("visitor"),
        *[F.lit(0).alias(c) for c in ("lead", "purchase", "amount")],
    )
    first = weeks.where("first = first_visit").select("visitor_id", "first_visit", "cohort_week")
    one_per_lead = leads.where("visitor_id IS NOT NULL AND created_at IS NOT NULL").dropDuplicates(["lead_id"])
    followed = (
        join_visitor_values(one_per_lead.select("visitor_id", "lead_id", "created_at", "status_id", "amount"), first, "inner")
        .where("created_at >= first_visit")
        .select(
            "cohort_week", _weeks_between("cohort_week", "created_at").alias("weeks_since"), F.lit(0), F.lit(1),
            F.coalesce((F.col("status_id") == purchase_status).cast("int"), F.lit(0)), F.coalesce("amount", F.lit(0)),
        )
    )
    # All visitors of a cohort are active in its first week.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_visitors"))).over(Window.partitionBy("cohort_week"))
    return (
        visits.union(followed)
        .groupBy("cohort_week", "weeks_since")
        .agg(
            F.sum("visitor").alias("active_visitors"), F.sum("lead").alias("leads_count"),
            F.sum("purchase").alias("purchases_count"), F.sum("amount").alias("revenue"),
        )
        .select("cohort_week", "weeks_since", size.alias("cohort_size"), "active_visitors", "leads_count", "purchases_count", "revenue")
    )


PAYBACK_DAYS_SQL = f"""
WITH daily AS (SELECT * FROM ({DAILY_CAMPAIGNS_SQL}) WHERE total_cost > 0), last AS (
  SELECT visitor_id, max(visit_date) AS t FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL GROUP BY visitor_id
), due AS (
  SELECT CAST(s.visit_date AS DATE) AS visit_date, s.source, s.medium, s.campaign,
         CAST(l.created_at AS DATE) - CAST(s.visit_date AS DATE) AS days, l.amount
  FROM sessions s JOIN last ON last.visitor_id = s.visitor_id AND last.t = s.visit_date
  JOIN leads l ON l.visitor_id = s.visitor_id AND l.created_at >= s.visit_date
)
SELECT d.visit_date, d.utm_source, d.utm_medium, d.utm_campaign, d.total_cost, d.revenue,
       CAST((SELECT min(k) FROM range(0, 400) r(k)
             WHERE (SELECT sum(amount) FROM due WHERE due.visit_date = d.visit_date AND due.source = d.utm_source
                      AND due.medium = d.utm_medium AND due.campaign = d.utm_campaign AND due.days <= k) >= d.total_cost
            ) AS INTEGER) AS payback_days
FROM daily d
"""

LEAD_CONVERSION_CURVES_SQL = """
WITH t AS (
  SELECT visitor_id, max(visit_date) AS t FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL GROUP BY visitor_id
), clicks AS (
  SELECT DISTINCT s.visitor_id, s.source, t.t FROM sessions s JOIN t ON t.visitor_id = s.visitor_id AND t.t = s.visit_date
  WHERE s.medium IS NOT NULL AND s.medium <> 'organic'
), watched AS (
  SELECT c.source, CAST(c.t AS DATE) AS day, CAST(min(l.created_at) AS DATE) AS lead_day,
         (SELECT CAST(max(created_at) AS DATE) FROM leads) AS last_day
  FROM clicks c LEFT JOIN leads l ON l.visitor_id = c.visitor_id AND l.created_at >= c.t
  GROUP BY c.visitor_id, c.source, c.t
), counted AS (
  SELECT source, CAST(lead_day - day AS INTEGER) AS days, count(*) AS clicks_converted
  FROM watched WHERE lead_day IS NOT NULL GROUP BY ALL
), rated AS (
  SELECT k.source AS utm_source, k.days, (
           SELECT count(*) FROM watched w WHERE w.source IS NOT DISTINCT FROM k.source
             AND coalesce(w.lead_day, w.last_day) - w.day >= k.days) AS clicks_at_risk, k.clicks_converted
  FROM counted k
)
SELECT *, 1 - product(1 - clicks_converted / clicks_at_risk) OVER (PARTITION BY utm_source ORDER BY days) AS lead_share
FROM rated
"""

VISITOR_COHORTS_SQL = """
WITH first AS (
  SELECT visitor_id, min(visit_date) AS t, CAST(date_trunc('week', min(visit_date)) AS DATE) AS cohort_week
  FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY visitor_id
), events AS (
  SELECT DISTINCT f.cohort_week, CAST(date_trunc('week', s.visit_date) AS DATE) AS week, s.visitor_id, NULL AS lead_id,
         NULL AS status_id, NULL AS amount
  FROM sessions s JOIN first f USING (visitor_id) WHERE s.visit_date IS NOT NULL
  UNION ALL
  SELECT DISTINCT f.cohort_week, CAST(date_trunc('week', l.created_at) AS DATE), NULL, l.lead_id, l.status_id, l.amount
  FROM leads l JOIN first f USING (visitor_id) WHERE l.created_at >= f.t
)
SELECT e.cohort_week, CAST((e.week - e.cohort_week) // 7 AS INTEGER) AS weeks_since,
       (SELECT count(*) FROM first f WHERE f.cohort_week = e.cohort_week) AS cohort_size,
       count(e.visitor_id) AS active_visitors, count(e.lead_id) AS leads_count,
       count(CASE WHEN e.status_id = 142 THEN 1 END) AS purchases_count, CAST(coalesce(sum(e.amount), 0) AS BIGINT) AS revenue
FROM events e GROUP BY e.cohort_week, e.week
"""
