"""Credit for leads under four attribution models, compared per source.

A lead's touches are its visitor's different visits up to its creation. Pairing
every lead with every touch would grow with the square of a busy visitor, so no
pairs are made: touches and leads share one timeline, and a touch's credit is a
running total over the leads that follow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, PURCHASE_STATUS, is_paid
from clickcredit.operators.timelines import join_visitor_values, running_totals

_OUTCOMES = ["leads", "purchases", "revenue"]


def _timeline(sessions: DataFrame, leads: DataFrame, purchase_status: int, touch: list[str]) -> DataFrame:
    """One row per visit instant, with its different ``touch`` columns, and one per lead instant, with its outcomes."""
    outcomes = (
        leads.where("visitor_id IS NOT NULL AND created_at IS NOT NULL")
        .dropDuplicates(["lead_id"])
        .groupBy("visitor_id", F.col("created_at").alias("at"))
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(F.col("status_id") == purchase_status).alias("purchases"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"),
        )
    )
    visits = sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select(
        "visitor_id", F.col("visit_date").alias("at"), *touch
    )
    touches = (
        join_visitor_values(visits, outcomes.select("visitor_id").distinct(), "left_semi", counted=sessions)
        .groupBy("visitor_id", "at")
        .agg(F.collect_set(F.struct(*touch)).alias("touches"))
    )
    return touches.unionByName(outcomes, allowMissingColumns=True).fillna(0, _OUTCOMES)


def attribution_models(
    sessions: DataFrame, leads: DataFrame, purchase_status: int = PURCHASE_STATUS, organic: str = ORGANIC
) -> DataFrame:
    """Leads, purchases and revenue credited to each utm_source under each model.

    ``first_click`` and ``last_click`` credit the touches at the earliest and
    latest time before a lead, ``linear`` all of them, and ``last_paid_click`` the
    paid ones at the visitor's latest paid visit over all history, if the lead
    came after it. Touches that a model picks share the lead equally. Leads count
    once per lead_id; revenue sums amounts of every status.
    """
    paid = F.filter("touches", lambda t: is_paid(t["medium"], organic))
    counted = _timeline(sessions, leads, purchase_status, ["source", "medium", "campaign"]).withColumns(
        {"here": F.greatest(F.size("touches"), F.lit(0)), "paid_here": F.greatest(F.size(paid), F.lit(0))}
    ).fillna(0, ["here", "paid_here"])
    known = running_totals(counted, {"so_far": F.col("here")})
    later = running_totals(
        known,
        {f"later_{c}": F.col(c) for c in _OUTCOMES}
        | {f"shared_{c}": F.when(F.col("so_far") > 0, F.col(c) / F.col("so_far")).otherwise(F.lit(0.0)) for c in _OUTCOMES}
        | {"paid_from_here": F.col("paid_here")},
        backwards=True,
    )
    # A touch and the leads up to the next one have the same number of touches so far.
    instant = F.struct("here", "paid_here", "paid_from_here", "touches", *[f"{kind}_{c}" for kind in ("later", "shared") for c in _OUTCOMES])
    picked = (
        later.where("so_far > 0")
        .groupBy("visitor_id", "so_far")
        .agg(F.first(F.when(F.col("here") > 0, instant), ignorenulls=True).alias("touch"), *[F.sum(c).alias(f"next_{c}") for c in _OUTCOMES])
        .select("so_far", "touch.*", *[f"next_{c}" for c in _OUTCOMES])
        .where("later_leads > 0")
    )

    def credit(model: str, picks: Column, touches: Column, kind: str, among: Column) -> Column:
        shares = [(F.col(f"{kind}_{c}") / among).cast("double").alias(c) for c in _OUTCOMES]
        return F.when(picks, F.struct(F.lit(model).alias("model"), touches.alias("touches"), *shares))

    every, here = F.col("touches"), F.col("here")
    credits = (
        picked.select(
            F.explode(
                F.array_compact(
                    F.array(
                        credit("first_click", F.col("so_far") == here, every, "later", here),
                        credit("last_click", F.col("next_leads") > 0, every, "next", here),
                        credit("linear", F.lit(True), every, "shared", F.lit(1)),
                        credit(
                            "last_paid_click", (F.col("paid_here") > 0) & (F.col("paid_from_here") == F.col("paid_here")),
                            F.filter("touches", lambda t: is_paid(t["medium"], organic)), "later", F.greatest("paid_here", F.lit(1)),
                        ),
                    )
                )
            ).alias("credit")
        )
        .select("credit.*")
        .select("model", F.explode("touches").alias("touch"), *_OUTCOMES)
    )
    return credits.groupBy("model", F.col("touch.source").alias("utm_source")).agg(
        *[F.sum(c).alias(f"{c}_credit") for c in _OUTCOMES]
    )


def page_of(landing_page: str | Column = "landing_page") -> Column:
    """The landing page without its parameters, fragment and appended click ids."""
    return F.regexp_extract(landing_page, r"\A[^?#&]*", 0)


def landing_page_leads(sessions: DataFrame, leads: DataFrame, purchase_status: int = PURCHASE_STATUS) -> DataFrame:
    """Visitors of each landing page, and the leads, purchases and revenue that followed an arrival on it.

    A lead belongs to the page of its visitor's latest visit before it, of any
    medium; pages tied at that instant each get it whole. Leads count once per
    lead_id, and pages without any have zeros.
    """
    pages = sessions.withColumn("page", page_of())
    timeline = _timeline(pages, leads, purchase_status, ["page"])
    followed = (
        running_totals(timeline, {"so_far": F.col("touches").isNotNull().cast("int")})
        .where("so_far > 0")
        .groupBy("visitor_id", "so_far")
        .agg(F.first("touches", ignorenulls=True).alias("touches"), *[F.sum(c).alias(c) for c in _OUTCOMES])
        .where("leads > 0")
        .select(F.explode("touches").alias("touch"), *_OUTCOMES)
        .groupBy(F.col("touch.page").alias("page"))
        .agg(*[F.sum(c).alias(c) for c in _OUTCOMES])
    )
    names = {"leads": "leads_count", "purchases": "purchases_count", "revenue": "revenue"}
    return (
        pages.groupBy("page")
        .agg(F.countDistinct("visitor_id").alias("visitors_count"))
        .join(followed, "page", "left")
        .select("page", "visitors_count", *[F.coalesce(c, F.lit(0)).alias(name) for c, name in names.items()])
    )


LANDING_PAGE_LEADS_SQL = """
WITH visits AS (SELECT *, regexp_extract(landing_page, '^[^?#&]*') AS page FROM sessions
), credited AS (
  SELECT DISTINCT l.lead_id, l.status_id, l.amount, v.page, v.visit_date
  FROM leads l JOIN visits v ON v.visitor_id = l.visitor_id AND v.visit_date <= l.created_at
  QUALIFY v.visit_date = max(v.visit_date) OVER (PARTITION BY l.lead_id)
), totals AS (
  SELECT page, count(*) AS leads_count, count(CASE WHEN status_id = 142 THEN 1 END) AS purchases_count,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
  FROM credited GROUP BY page
)
SELECT page, count(DISTINCT visitor_id) AS visitors_count, coalesce(any_value(leads_count), 0) AS leads_count,
       coalesce(any_value(purchases_count), 0) AS purchases_count, coalesce(any_value(t.revenue), 0) AS revenue
FROM visits LEFT JOIN totals t USING (page) GROUP BY page
"""

ATTRIBUTION_MODELS_SQL = """
WITH one AS (
  SELECT DISTINCT ON (lead_id) * FROM leads
), touch AS (
  SELECT DISTINCT l.lead_id, l.status_id, coalesce(l.amount, 0) AS amount, s.visitor_id, s.visit_date,
         s.source, s.medium, s.campaign
  FROM one l JOIN sessions s ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
), paid AS (
  SELECT visitor_id, max(visit_date) AS t FROM sessions
  WHERE medium IS NOT NULL AND medium <> 'organic' GROUP BY visitor_id
), picked AS (
  SELECT 'first_click' AS model, * FROM touch
  QUALIFY visit_date = min(visit_date) OVER (PARTITION BY lead_id)
  UNION ALL
  SELECT 'last_click', * FROM touch QUALIFY visit_date = max(visit_date) OVER (PARTITION BY lead_id)
  UNION ALL
  SELECT 'linear', * FROM touch
  UNION ALL
  SELECT 'last_paid_click', t.* FROM touch t JOIN paid p ON p.visitor_id = t.visitor_id AND p.t = t.visit_date
  WHERE t.medium IS NOT NULL AND t.medium <> 'organic'
), shared AS (
  SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY model, lead_id) AS share FROM picked
)
SELECT model, source AS utm_source, sum(share) AS leads_credit,
       sum(CASE WHEN status_id = 142 THEN share ELSE 0 END) AS purchases_credit,
       sum(share * amount) AS revenue_credit
FROM shared GROUP BY model, source
"""
