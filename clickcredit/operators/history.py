"""The daily campaign table as it stood at the end of each week.

A visitor's click counts from its own week until the week of the next one, so
visits are read once for all weeks. Clicks and credited leads are turned into
changes, +1 in the week they appear and -1 in the week they go, and running sums
of these changes give every week's table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS, is_paid
from clickcredit.operators.clicks import HOT_VISITOR_LEAD_ROWS, copy_per_split, hot_visitor_splits, split_of
from clickcredit.operators.spend import combined_spend
from clickcredit.schemas import DAILY_CAMPAIGN_COLUMNS, UTM

_KEY = ["visit_date", *UTM]
_COUNTS = ["visitors_count", "leads_count", "purchases_count", "revenue", "amounts"]


def week_end(time: str | Column) -> Column:
    """The Sunday of a time's week, which starts on Monday."""
    return F.date_add(F.trunc(F.to_date(time), "week"), 6)


def _weekly_clicks(sessions: DataFrame, organic: str) -> DataFrame:
    """Every visit that was its visitor's last paid click, with its first week and the week that ended it (or NULL)."""
    known = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    weeks = (
        known.where(is_paid("medium", organic))
        .groupBy("visitor_id", week_end("visit_date").alias("since"))
        .agg(F.max("visit_date").alias("visit_date"))
        .withColumn("until", F.lead("since").over(Window.partitionBy("visitor_id").orderBy("since")))
    )
    return known.select("visitor_id", "visit_date", "source", "medium", "campaign").join(weeks, ["visitor_id", "visit_date"])


def _changes(rows: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Two changes for every row: its counts in the week ``since``, and their opposite in the week ``until``."""
    change = lambda week, sign: F.struct(
        F.col(week).alias("week"), *[(counts.get(c, F.lit(0)).cast("long") * sign).alias(c) for c in _COUNTS]
    )
    return (
        rows.select(*_KEY, F.explode(F.array(change("since", 1), change("until", -1))).alias("change"))
        .select(*_KEY, "change.*")
        .where("week IS NOT NULL")
    )


def campaign_history(
    sessions: DataFrame,
    leads: DataFrame,
    *ad_tables: DataFrame,
    purchase_status: int = PURCHASE_STATUS,
    organic: str = ORGANIC,
    hot_lead_rows: int = HOT_VISITOR_LEAD_ROWS,
) -> DataFrame:
    """Rows of the daily campaign table for each week with a visit or lead, led by ``snapshot_date``, its Sunday.

    Each snapshot knows the visits and leads dated up to that Sunday, and all
    spend. A visitor with more than ``hot_lead_rows`` lead rows is split over
    several join tasks.
    """
    utm = [F.col(c).alias(u) for c, u in zip(["source", "medium", "campaign"], UTM, strict=True)]
    clicks = _weekly_clicks(sessions, organic).select("visitor_id", F.col("visit_date").alias("clicked_at"), *utm, "since", "until")
    day = F.to_date("clicked_at").alias("visit_date")

    known_leads = leads.where("visitor_id IS NOT NULL AND created_at IS NOT NULL")
    per_visitor = known_leads.groupBy(F.col("visitor_id").alias("_lead_visitor")).agg(F.count(F.lit(1)).alias("_lead_rows"))
    hot = hot_visitor_splits(per_visitor, "_lead_visitor", "_lead_rows", hot_lead_rows)
    split_leads = known_leads.join(hot, F.col("visitor_id") == F.col("_hot_visitor"), "left").select(
        F.col("visitor_id").alias("_lead_visitor"), "lead_id", "created_at", "amount", "status_id",
        week_end("created_at").alias("created_week"),
        split_of(F.xxhash64("lead_id", "created_at", F.spark_partition_id())).alias("_lead_split"),
    )
    credited = (
        split_leads.join(
            copy_per_split(clicks, hot, "visitor_id"),
            (F.col("_lead_visitor") == F.col("visitor_id"))
            & (F.col("_lead_split") == F.col("_click_split"))
            & (F.col("created_at") >= F.col("clicked_at"))
            & (F.col("until").isNull() | (F.col("created_week") < F.col("until"))),
        )
        .select("lead_id", "status_id", "amount", day, *UTM, F.greatest("since", "created_week").alias("since"), "until")
    )
    one = F.lit(1)
    changes = (
        _changes(clicks.select("visitor_id", day, *UTM, "since", "until").distinct(), {"visitors_count": one})
        .union(_changes(credited.select("lead_id", *_KEY, "since", "until").distinct(), {"leads_count": one}))
        .union(
            _changes(
                credited,
                {
                    "purchases_count": F.coalesce((F.col("status_id") == purchase_status).cast("long"), F.lit(0)),
                    "revenue": F.coalesce("amount", F.lit(0)),
                    "amounts": F.col("amount").isNotNull().cast("long"),
                },
            )
        )
        .groupBy(*_KEY, "week")
        .agg(*[F.sum(c).alias(c) for c in _COUNTS])
    )
    by_week = Window.partitionBy(*_KEY).orderBy("week")
    states = changes.select(*_KEY, "week", F.lead("week").over(by_week).alias("changed"), *[F.sum(c).over(by_week).alias(c) for c in _COUNTS])
    # One value for each week of the data reaches the driver, however many visits it has.
    active = sessions.select(week_end("visit_date").alias("week")).union(leads.select(week_end("created_at"))).distinct()
    weeks = F.array(*[F.lit(r.week) for r in active.where("week IS NOT NULL").collect()]).cast("array<date>")
    lasting = F.filter(weeks, lambda w: (w >= F.col("week")) & (F.col("changed").isNull() | (w < F.col("changed"))))
    outcomes = (
        states.where("visitors_count > 0")
        .select(F.explode(lasting).alias("snapshot_date"), *_KEY, *_COUNTS)
        .withColumn("revenue", F.when(F.col("amounts") > 0, F.col("revenue")))
    )
    spend = combined_spend(*ad_tables).withColumnRenamed("campaign_date", "visit_date")
    return outcomes.join(spend, _KEY, "left").select("snapshot_date", *DAILY_CAMPAIGN_COLUMNS)


CAMPAIGN_HISTORY_SQL = """
WITH weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', t) AS DATE) + 6 AS snapshot_date
  FROM (SELECT visit_date AS t FROM sessions UNION ALL SELECT created_at FROM leads) WHERE t IS NOT NULL
), known AS (
  SELECT w.snapshot_date, s.* FROM weeks w JOIN sessions s ON CAST(s.visit_date AS DATE) <= w.snapshot_date
), last AS (
  SELECT snapshot_date, visitor_id, max(visit_date) AS t FROM known
  WHERE medium IS NOT NULL AND medium <> 'organic' AND visitor_id IS NOT NULL GROUP BY ALL
), outcomes AS (
  SELECT k.snapshot_date, CAST(k.visit_date AS DATE) AS visit_date, k.source AS utm_source, k.medium AS utm_medium,
         k.campaign AS utm_campaign, count(DISTINCT k.visitor_id) AS visitors_count,
         count(DISTINCT l.lead_id) AS leads_count, count(CASE WHEN l.status_id = 142 THEN 1 END) AS purchases_count,
         CAST(sum(l.amount) AS BIGINT) AS revenue
  FROM known k JOIN last ON last.snapshot_date = k.snapshot_date AND last.visitor_id = k.visitor_id AND last.t = k.visit_date
  LEFT JOIN leads l ON l.visitor_id = k.visitor_id AND l.created_at >= k.visit_date
   AND CAST(l.created_at AS DATE) <= k.snapshot_date
  GROUP BY 1, 2, 3, 4, 5
), spend AS (
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
  FROM vk_ads GROUP BY ALL
  UNION
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) FROM ya_ads GROUP BY ALL
)
SELECT o.snapshot_date, o.visit_date, o.visitors_count, o.utm_source, o.utm_medium, o.utm_campaign, sp.total_cost,
       o.leads_count, o.purchases_count, o.revenue
FROM outcomes o LEFT JOIN spend sp
  ON sp.campaign_date = o.visit_date AND sp.utm_source = o.utm_source
 AND sp.utm_medium = o.utm_medium AND sp.utm_campaign = o.utm_campaign
"""
