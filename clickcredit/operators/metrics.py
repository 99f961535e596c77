"""Unit economics, funnels and matched spend, all computed from the daily campaign table.

Ratios are recomputed from group sums (never averaged from daily ratios) and
rounded exactly once; see :func:`clickcredit.functions.ratios.rounded_ratio`.
The positive-cost filter of the economics reports runs on the daily rows
before grouping, so a campaign's visitors and revenue on days without
matched spend are left out too. A daily row doubled by two different
platform totals counts twice everywhere.

Every report here is a partial aggregate over the (already small) daily
table followed by a projection; none shuffles raw visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.ratios import rounded_ratio
from clickcredit.schemas import UTM

# Funnel stages in order: label and the daily-table column summed for it.
FUNNEL_STAGES = [("clicks", "visitors_count"), ("leads", "leads_count"), ("purchases", "purchases_count")]

# Sources that own a spend table.
AD_SOURCES = ("vk", "yandex")


def unit_economics(daily: DataFrame, by: Sequence[str] = tuple(UTM)) -> DataFrame:
    """Cost, revenue, conversions, cost per step, ROI and average purchase per group.

    ``by`` may be empty for one overall row. Columns: the ``by`` columns, then
    total_cost, revenue, visitors_count, conv_to_leads, leads_count,
    conv_to_purchases, purchases_count, cpu, cpl, cppu, roi, avg_amount.
    """
    with_cost = daily.where(F.col("total_cost") > 0)
    grouped = with_cost.groupBy(*by) if by else with_cost.groupBy()
    sums = grouped.agg(
        F.sum("total_cost").alias("c"),
        F.sum("revenue").alias("r"),
        F.sum("visitors_count").alias("v"),
        F.sum("leads_count").alias("l"),
        F.sum("purchases_count").alias("b"),
    )
    c, r, v, l, b = (F.col(x) for x in ("c", "r", "v", "l", "b"))
    r0 = F.coalesce(r, F.lit(0))
    return sums.select(
        *by,
        c.alias("total_cost"),
        r0.alias("revenue"),
        v.alias("visitors_count"),
        rounded_ratio(l * 100, v).alias("conv_to_leads"),
        l.alias("leads_count"),
        F.when(l > 0, rounded_ratio(b * 100, l)).alias("conv_to_purchases"),
        b.alias("purchases_count"),
        rounded_ratio(c, v).alias("cpu"),
        F.when(l > 0, rounded_ratio(c, l)).alias("cpl"),
        F.when(b > 0, rounded_ratio(c, b)).alias("cppu"),
        rounded_ratio((r0 - c) * 100, c).alias("roi"),
        F.when(b > 0, rounded_ratio(r, b, 0)).alias("avg_amount"),
    )


def campaign_metrics(daily: DataFrame) -> DataFrame:
    """Unit economics per UTM triple."""
    return unit_economics(daily, UTM)


def source_metrics(daily: DataFrame) -> DataFrame:
    """Unit economics per paid source."""
    return unit_economics(daily, ["utm_source"])


def payback(daily: DataFrame) -> DataFrame:
    """Unit economics of all matched spend in one row."""
    return unit_economics(daily, [])


def daily_payback(daily: DataFrame) -> DataFrame:
    """Unit economics per click day, for the payback-over-time chart."""
    return unit_economics(daily, ["visit_date"])


def source_daily_payback(daily: DataFrame) -> DataFrame:
    """Unit economics per click day and paid source, to compare platforms over time."""
    return unit_economics(daily, ["visit_date", "utm_source"])


def _stage_rows(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot stage totals into (counting, group_names) rows.

    The label is NULL when its total is, and equal rows collapse, so a group
    without any daily rows yields a single (NULL, NULL) row.
    """
    stacked = totals.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.col(f"_{label}").alias("counting"),
                        F.when(F.col(f"_{label}").isNotNull(), F.lit(label)).alias("group_names"),
                    )
                    for label, _ in FUNNEL_STAGES
                ]
            )
        ).alias("_stage"),
    )
    return stacked.select(*keys, "_stage.counting", "_stage.group_names").distinct()


def _stage_sums() -> list:
    return [F.sum(col).alias(f"_{label}") for label, col in FUNNEL_STAGES]


def funnel(daily: DataFrame) -> DataFrame:
    """Click, lead and purchase totals of attributed traffic, largest first."""
    totals = daily.agg(*_stage_sums())
    return _stage_rows(totals, []).orderBy(F.desc_nulls_last("counting"))


def source_funnel(daily: DataFrame, sources: Sequence[str] = AD_SOURCES) -> DataFrame:
    """The funnel of each source in ``sources``; a source without rows gives (s, NULL, NULL).

    The source list is a parameter; the sums are one partial aggregate.
    """
    spark = daily.sparkSession
    wanted = spark.createDataFrame([(s,) for s in sources], "utm_source string")
    totals = daily.where(F.col("utm_source").isin(list(sources))).groupBy("utm_source").agg(*_stage_sums())
    per_source = wanted.join(F.broadcast(totals), "utm_source", "left")
    return _stage_rows(per_source, ["utm_source"])


def spend_by_campaign(daily: DataFrame) -> DataFrame:
    """Positive matched spend per UTM triple over all days."""
    return daily.where(F.col("total_cost") > 0).groupBy(*UTM).agg(F.sum("total_cost").alias("total_cost"))


def spend_by_source(daily: DataFrame, sources: Sequence[str] = AD_SOURCES) -> DataFrame:
    """Matched spend per ad-platform source over all days."""
    return (
        daily.where(F.col("utm_source").isin(list(sources)))
        .groupBy("utm_source")
        .agg(F.sum("total_cost").alias("total_cost"))
    )


def daily_spend_by_source(daily: DataFrame, sources: Sequence[str] = AD_SOURCES) -> DataFrame:
    """Matched spend per day and ad-platform source; days are not filled in."""
    return (
        daily.where(F.col("utm_source").isin(list(sources)))
        .groupBy("visit_date", "utm_source")
        .agg(F.sum("total_cost").alias("total_cost"))
    )


def spend_reconciliation(daily: DataFrame, *ad_tables: DataFrame) -> DataFrame:
    """Platform spend per day and source next to the spend the daily table attributes."""
    rows = None
    for ads in ad_tables:
        part = ads.select("campaign_date", "utm_source", "daily_spent")
        rows = part if rows is None else rows.unionByName(part)
    platform = rows.groupBy("campaign_date", "utm_source").agg(F.sum("daily_spent").alias("platform_spend"))
    matched = daily.groupBy(
        F.col("visit_date").alias("campaign_date"), "utm_source"
    ).agg(F.sum("total_cost").alias("matched_spend"))
    return platform.join(matched, ["campaign_date", "utm_source"], "left").select(
        "campaign_date", "utm_source", "platform_spend", "matched_spend"
    )


def _economics_sql(by: Sequence[str], daily_sql: str) -> str:
    """DuckDB statement for unit economics with exact integer rounding."""
    keys = ", ".join(by)
    select_keys = f"{keys}, " if by else ""
    group = f"GROUP BY {keys}" if by else ""

    def ratio(n: str, d: str, places: int = 2) -> str:
        f = 2 * 10**places
        return (
            f"CAST(sign({n}) * sign({d}) * ((({f} * abs({n}) + abs({d})) // (2 * abs({d})))) "
            f"/ {10**places}.0 AS DOUBLE)"
        )

    return f"""
WITH daily AS ({daily_sql}),
s AS (
  SELECT {select_keys}
         CAST(sum(total_cost) AS HUGEINT) AS c, CAST(sum(revenue) AS HUGEINT) AS r,
         CAST(sum(visitors_count) AS HUGEINT) AS v, CAST(sum(leads_count) AS HUGEINT) AS l,
         CAST(sum(purchases_count) AS HUGEINT) AS b
  FROM daily WHERE total_cost > 0 {group}
)
SELECT {select_keys}
       CAST(c AS BIGINT) AS total_cost, CAST(coalesce(r, 0) AS BIGINT) AS revenue,
       CAST(v AS BIGINT) AS visitors_count,
       CASE WHEN v <> 0 THEN {ratio('100 * l', 'v')} END AS conv_to_leads,
       CAST(l AS BIGINT) AS leads_count,
       CASE WHEN l > 0 THEN {ratio('100 * b', 'l')} END AS conv_to_purchases,
       CAST(b AS BIGINT) AS purchases_count,
       CASE WHEN v <> 0 THEN {ratio('c', 'v')} END AS cpu,
       CASE WHEN l > 0 THEN {ratio('c', 'l')} END AS cpl,
       CASE WHEN b > 0 THEN {ratio('c', 'b')} END AS cppu,
       CASE WHEN c <> 0 THEN {ratio('100 * (coalesce(r, 0) - c)', 'c')} END AS roi,
       CASE WHEN b > 0 THEN {ratio('r', 'b', 0)} END AS avg_amount
FROM s
"""


def _campaigns_sql() -> str:
    from clickcredit.operators.campaigns import DAILY_CAMPAIGNS_SQL

    return DAILY_CAMPAIGNS_SQL


CAMPAIGN_METRICS_SQL = _economics_sql(UTM, _campaigns_sql())
SOURCE_METRICS_SQL = _economics_sql(["utm_source"], _campaigns_sql())
PAYBACK_SQL = _economics_sql([], _campaigns_sql())
DAILY_PAYBACK_SQL = _economics_sql(["visit_date"], _campaigns_sql())
SOURCE_DAILY_PAYBACK_SQL = _economics_sql(["visit_date", "utm_source"], _campaigns_sql())

FUNNEL_SQL = f"""
WITH daily AS ({_campaigns_sql()}),
s AS (SELECT CAST(sum(visitors_count) AS BIGINT) AS v, CAST(sum(leads_count) AS BIGINT) AS l,
             CAST(sum(purchases_count) AS BIGINT) AS b FROM daily)
SELECT v AS counting, CASE WHEN v IS NOT NULL THEN 'clicks' END AS group_names FROM s
UNION
SELECT l, CASE WHEN l IS NOT NULL THEN 'leads' END FROM s
UNION
SELECT b, CASE WHEN b IS NOT NULL THEN 'purchases' END FROM s
"""

SOURCE_FUNNEL_SQL = f"""
WITH daily AS ({_campaigns_sql()}),
src AS (SELECT 'vk' AS utm_source UNION ALL SELECT 'yandex'),
s AS (
  SELECT src.utm_source, CAST(sum(visitors_count) AS BIGINT) AS v, CAST(sum(leads_count) AS BIGINT) AS l,
         CAST(sum(purchases_count) AS BIGINT) AS b
  FROM src LEFT JOIN daily d ON d.utm_source = src.utm_source GROUP BY src.utm_source
)
SELECT utm_source, v AS counting, CASE WHEN v IS NOT NULL THEN 'clicks' END AS group_names FROM s
UNION
SELECT utm_source, l, CASE WHEN l IS NOT NULL THEN 'leads' END FROM s
UNION
SELECT utm_source, b, CASE WHEN b IS NOT NULL THEN 'purchases' END FROM s
"""

SPEND_BY_CAMPAIGN_SQL = f"""
WITH daily AS ({_campaigns_sql()})
SELECT utm_source, utm_medium, utm_campaign, CAST(sum(total_cost) AS BIGINT) AS total_cost
FROM daily WHERE total_cost > 0 GROUP BY ALL
"""

SPEND_BY_SOURCE_SQL = f"""
WITH daily AS ({_campaigns_sql()})
SELECT utm_source, CAST(sum(total_cost) AS BIGINT) AS total_cost
FROM daily WHERE utm_source IN ('vk', 'yandex') GROUP BY ALL
"""

DAILY_SPEND_BY_SOURCE_SQL = f"""
WITH daily AS ({_campaigns_sql()})
SELECT visit_date, utm_source, CAST(sum(total_cost) AS BIGINT) AS total_cost
FROM daily WHERE utm_source IN ('vk', 'yandex') GROUP BY ALL
"""

SPEND_RECONCILIATION_SQL = f"""
WITH daily AS ({_campaigns_sql()}),
p AS (
  SELECT campaign_date, utm_source, CAST(sum(daily_spent) AS BIGINT) AS platform_spend
  FROM (SELECT campaign_date, utm_source, daily_spent FROM vk_ads
        UNION ALL SELECT campaign_date, utm_source, daily_spent FROM ya_ads)
  GROUP BY ALL
),
m AS (
  SELECT visit_date, utm_source, CAST(sum(total_cost) AS BIGINT) AS matched_spend
  FROM daily GROUP BY ALL
)
SELECT p.campaign_date, p.utm_source, p.platform_spend, m.matched_spend
FROM p LEFT JOIN m ON m.visit_date = p.campaign_date AND m.utm_source = p.utm_source
"""
