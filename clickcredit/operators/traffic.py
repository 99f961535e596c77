"""Traffic and lead series over all visits and leads, attributed or not.

All of these are single aggregates keyed by day (and UTM), so partial
aggregation keeps the shuffle at one row per key per map task. The distinct
visitor count of :func:`daily_traffic` is planned by Catalyst as an aggregate
on (group, visitor) followed by one on the group: its first shuffle is keyed
on the visitor too, which spreads a busy day and campaign over all reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC, is_organic, is_paid, source_type

TRAFFIC_KEYS = ["visit_date", "source", "medium", "campaign", "source_type"]


def traffic_groups(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Visits with their traffic group columns: day, UTM triple and source_type."""
    return sessions.select(
        F.to_date("visit_date").alias("visit_date"),
        "source",
        "medium",
        "campaign",
        source_type("medium", organic).alias("source_type"),
        "visitor_id",
    )


def daily_traffic(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Distinct visitors per day, UTM triple and organic/paid tag, over all visits."""
    return (
        traffic_groups(sessions, organic)
        .groupBy(*TRAFFIC_KEYS)
        .agg(F.countDistinct("visitor_id").alias("visitors_count"))
    )


def daily_leads(leads: DataFrame) -> DataFrame:
    """Distinct leads per creation day, attributed or not."""
    return leads.groupBy(F.to_date("created_at").alias("created_at")).agg(
        F.countDistinct("lead_id").alias("leads_count")
    )


def organic_vs_paid(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Daily organic and paid visit counts, for days with at least one paid visit.

    ``organic_count`` is NULL on days without organic visits and on the NULL
    date, which never matches a day.
    """
    day = F.to_date("visit_date")
    counts = sessions.groupBy(day.alias("visit_date")).agg(
        F.count(F.when(is_organic("medium", organic), F.lit(1))).alias("_organic"),
        F.count(F.when(is_paid("medium", organic), F.lit(1))).alias("not_organic_count"),
    )
    return counts.where(F.col("not_organic_count") > 0).select(
        "visit_date",
        F.when(F.col("visit_date").isNotNull() & (F.col("_organic") > 0), F.col("_organic")).alias(
            "organic_count"
        ),
        "not_organic_count",
    )


def organic_vs_paid_as_written(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """The dashboard's organic-versus-paid statement in its original join form.

    The dashboard computes organic counts per day in a subquery, left-joins
    them to paid visits on the day, and groups by the day and the organic
    count. (Its text names the paid count as the second grouping ordinal,
    which every SQL engine rejects; grouping by the joined organic count is
    the only reading that runs.) Because the organic count is a function of
    the day, the rows equal :func:`organic_vs_paid`; this form is kept to
    show the statement as it is used, with its extra join.
    """
    day = F.to_date("visit_date")
    organic_days = (
        sessions.where(is_organic("medium", organic))
        .groupBy(day.alias("_day"))
        .agg(F.count("medium").alias("organic_count"))
    )
    # Counted before the join: the organic count depends on the day alone, so only daily rows are joined.
    paid_days = (
        sessions.where(is_paid("medium", organic))
        .groupBy(day.alias("visit_date"))
        .agg(F.count("medium").alias("not_organic_count"))
    )
    joined = paid_days.join(organic_days, paid_days["visit_date"] == organic_days["_day"], "left")
    return joined.select("visit_date", "organic_count", "not_organic_count")


def organic_paid_correlation(series: DataFrame) -> DataFrame:
    """Pearson correlation of daily organic and paid counts over complete days.

    One row: ``correlation`` (NULL with fewer than two days or a constant
    series) and ``pairs_count``.
    """
    pairs = series.where(
        F.col("visit_date").isNotNull()
        & F.col("organic_count").isNotNull()
        & F.col("not_organic_count").isNotNull()
    ).select(
        F.col("organic_count").cast("double").alias("x"),
        F.col("not_organic_count").cast("double").alias("y"),
    )
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pairs_count"),
        F.covar_pop("x", "y").alias("_cov"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
    )
    usable = (F.col("pairs_count") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return stats.select(
        F.when(usable, F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("correlation"),
        "pairs_count",
    )


DAILY_TRAFFIC_SQL = """
SELECT CAST(visit_date AS DATE) AS visit_date, source, medium, campaign,
       CASE WHEN medium = 'organic' THEN 'organic' ELSE 'paid' END AS source_type,
       count(DISTINCT visitor_id) AS visitors_count
FROM sessions GROUP BY 1, 2, 3, 4, 5
"""

DAILY_LEADS_SQL = """
SELECT CAST(created_at AS DATE) AS created_at, count(DISTINCT lead_id) AS leads_count
FROM leads GROUP BY 1
"""

ORGANIC_VS_PAID_SQL = """
WITH org AS (
  SELECT CAST(visit_date AS DATE) AS d, count(*) AS organic_count
  FROM sessions WHERE medium = 'organic' GROUP BY 1
), paid AS (
  SELECT CAST(visit_date AS DATE) AS d, count(*) AS not_organic_count
  FROM sessions WHERE medium <> 'organic' GROUP BY 1
)
SELECT paid.d AS visit_date, org.organic_count, paid.not_organic_count
FROM paid LEFT JOIN org ON org.d = paid.d
"""

ORGANIC_PAID_CORRELATION_SQL = f"""
WITH p AS (
  SELECT CAST(organic_count AS DOUBLE) AS x, CAST(not_organic_count AS DOUBLE) AS y
  FROM ({ORGANIC_VS_PAID_SQL}) s
  WHERE visit_date IS NOT NULL AND organic_count IS NOT NULL
)
SELECT CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation,
       count(*) AS pairs_count
FROM p
"""
