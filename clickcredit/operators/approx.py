"""Estimated counts and percentiles for fast dashboards.

Exact distinct counts need a shuffle keyed on the counted value; sketches do
not. ``approx_count_distinct`` keeps a fixed-size HyperLogLog++ buffer per
group (a few KB at 1% relative error), merged on the map side, so the
shuffle carries one sketch per group per task whatever the number of
visitors. ``percentile_approx`` keeps a bounded quantile summary and always
returns a value that occurs in the data.

Group keys are exact; only the measures are estimated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.channels import ORGANIC
from clickcredit.operators.reports import LEAD_LAG_SHARE, lagged_leads
from clickcredit.operators.traffic import TRAFFIC_KEYS, traffic_groups

# Relative standard deviation of the distinct-count sketches: about 95% of
# estimates fall within 4% of the exact count.
DISTINCT_RSD = 0.02

# Quantile summary accuracy: rank error at most 1/ACCURACY of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_daily_traffic(sessions: DataFrame, organic: str = ORGANIC, rsd: float = DISTINCT_RSD) -> DataFrame:
    """:func:`clickcredit.operators.traffic.daily_traffic` with estimated visitor counts."""
    return (
        traffic_groups(sessions, organic)
        .groupBy(*TRAFFIC_KEYS)
        .agg(F.approx_count_distinct("visitor_id", rsd).alias("visitors_count"))
    )


def approx_daily_leads(leads: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct leads per creation day."""
    return leads.groupBy(F.to_date("created_at").alias("created_at")).agg(
        F.approx_count_distinct("lead_id", rsd).alias("leads_count")
    )


def approx_visitors_by_channel(attributed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct attributed visitors per utm_source (never below 1)."""
    return attributed.groupBy("utm_source").agg(
        F.greatest(F.approx_count_distinct("visitor_id", rsd), F.lit(1)).alias("visitors_count")
    )


def approx_lead_lag_percentile(
    lagged: DataFrame, share: float = LEAD_LAG_SHARE, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimated lag percentile of attributed lead rows (one row, NULL without leads)."""
    return lagged_leads(lagged).agg(
        F.percentile_approx("intervals", share, accuracy).cast("int").alias("leads_close_interval")
    )
