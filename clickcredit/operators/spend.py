"""Advertising spend per day and UTM triple.

Each platform's rows are summed per (campaign_date, utm_source, utm_medium,
utm_campaign) on their own; the platforms are then merged with a set union.
Totals are never added across platforms: a key with equal totals on both
appears once, a key whose totals differ appears twice (and doubles the
matching daily campaign row downstream). Keys are compared exactly, NULL
parts included, without trimming or case folding.

Spend tables are small next to visits (one row per ad and day), and every
step here is a partial aggregate, so the shuffles carry at most one row per
key per map task.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.schemas import SPEND_KEY


def platform_spend(ads: DataFrame) -> DataFrame:
    """One platform's spend: ``campaign_date, utm_source, utm_medium, utm_campaign, total_cost``."""
    return ads.groupBy(*SPEND_KEY).agg(F.sum("daily_spent").alias("total_cost"))


def combined_spend(*ad_tables: DataFrame) -> DataFrame:
    """Distinct per-platform totals of all platforms (set union, NULL equal to NULL)."""
    if not ad_tables:
        raise ValueError("combined_spend needs at least one spend table")
    totals = [platform_spend(ads) for ads in ad_tables]
    merged = totals[0]
    for other in totals[1:]:
        merged = merged.unionByName(other)
    return merged.distinct()


def total_spend(*ad_tables: DataFrame) -> DataFrame:
    """Spend of all platforms added up, in the columns of :func:`platform_spend`."""
    return platform_spend(functools.reduce(DataFrame.unionByName, ad_tables))


def cross_platform_spend_keys(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Keys (all parts non-NULL) with spend on both platforms, and both totals.

    ``same_total`` is true for equal totals, false for different ones and NULL
    when either total is NULL.
    """
    complete = F.col("utm_source").isNotNull() & F.col("utm_medium").isNotNull()
    complete = complete & F.col("utm_campaign").isNotNull() & F.col("campaign_date").isNotNull()
    vk = platform_spend(vk_ads.where(complete)).withColumnRenamed("total_cost", "vk_total_cost")
    ya = platform_spend(ya_ads.where(complete)).withColumnRenamed("total_cost", "ya_total_cost")
    return vk.join(ya, SPEND_KEY, "inner").select(
        *SPEND_KEY,
        "vk_total_cost",
        "ya_total_cost",
        (F.col("vk_total_cost") == F.col("ya_total_cost")).alias("same_total"),
    )


VK_SPEND_SQL = """
SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM vk_ads GROUP BY ALL
"""

YA_SPEND_SQL = """
SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM ya_ads GROUP BY ALL
"""

COMBINED_SPEND_SQL = f"""
{VK_SPEND_SQL}
UNION
{YA_SPEND_SQL}
"""

CROSS_PLATFORM_SPEND_KEYS_SQL = """
WITH vk AS (
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS t
  FROM vk_ads
  WHERE campaign_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
  GROUP BY ALL
), ya AS (
  SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS t
  FROM ya_ads
  WHERE campaign_date IS NOT NULL AND utm_source IS NOT NULL AND utm_medium IS NOT NULL AND utm_campaign IS NOT NULL
  GROUP BY ALL
)
SELECT vk.campaign_date, vk.utm_source, vk.utm_medium, vk.utm_campaign,
       vk.t AS vk_total_cost, ya.t AS ya_total_cost, vk.t = ya.t AS same_total
FROM vk JOIN ya USING (campaign_date, utm_source, utm_medium, utm_campaign)
"""
