"""Whole queries over a folder holding the four input tables.

Each function takes a SparkSession and the folder with ``sessions.parquet``,
``leads.parquet``, ``vk_ads.parquet`` and ``ya_ads.parquet`` and returns a
lazy DataFrame. They read all history (no date filter: a later paid click
changes earlier attribution) and leave ordering to the presentation helpers,
except for the extracts whose order is part of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit import operators as ops
from clickcredit.sources.tables import read_ad_tables, read_leads, read_sessions


def _attributed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.attribute_leads(read_sessions(spark, folder), read_leads(spark, folder))


def _lagged(spark: SparkSession, folder: str) -> DataFrame:
    return ops.with_lead_lag(_attributed(spark, folder))


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_outcomes(read_sessions(spark, folder), read_leads(spark, folder))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_campaigns(read_sessions(spark, folder), read_leads(spark, folder), *read_ad_tables(spark, folder))


# Attribution ---------------------------------------------------------------


def last_paid_time(spark: SparkSession, folder: str) -> DataFrame:
    return ops.last_paid_time(read_sessions(spark, folder))


def last_paid_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.last_paid_sessions(read_sessions(spark, folder))


def last_paid_sessions_any_medium(spark: SparkSession, folder: str) -> DataFrame:
    return ops.last_paid_sessions_any_medium(read_sessions(spark, folder))


def attribute_leads(spark: SparkSession, folder: str) -> DataFrame:
    return _attributed(spark, folder)


def with_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    return _lagged(spark, folder)


def lead_lag_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lead_lag_percentile(_lagged(spark, folder))


def lead_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lead_lag_by_source(_lagged(spark, folder))


def lead_lag_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lead_lag_by_campaign(_lagged(spark, folder))


def lead_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lead_lag_histogram(_lagged(spark, folder))


def top_attributions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_attributions(_attributed(spark, folder))


def attributed_lead_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.attributed_lead_count(_attributed(spark, folder))


def leads_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return ops.leads_by_channel(_attributed(spark, folder))


def visitors_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return ops.visitors_by_channel(_attributed(spark, folder))


def top_campaigns_by_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_campaigns_by_visitors(ops.visitors_by_campaign(_attributed(spark, folder)))


def attribution_by_learning_format(spark: SparkSession, folder: str) -> DataFrame:
    return ops.attribution_by_learning_format(read_sessions(spark, folder), read_leads(spark, folder))


def closing_reasons_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return ops.closing_reasons_by_channel(_attributed(spark, folder))


def unattributed_leads(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unattributed_leads(read_sessions(spark, folder), read_leads(spark, folder))


def attribution_models(spark: SparkSession, folder: str) -> DataFrame:
    return ops.attribution_models(read_sessions(spark, folder), read_leads(spark, folder))


def channel_removal_effects(spark: SparkSession, folder: str) -> DataFrame:
    return ops.channel_removal_effects(read_sessions(spark, folder), read_leads(spark, folder))


def lead_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lead_purchase_scores(read_sessions(spark, folder), read_leads(spark, folder))


def landing_page_leads(spark: SparkSession, folder: str) -> DataFrame:
    return ops.landing_page_leads(read_sessions(spark, folder), read_leads(spark, folder))


def lead_conversion_curves(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lead_conversion_curves(read_sessions(spark, folder), read_leads(spark, folder))


def visitor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.visitor_cohorts(read_sessions(spark, folder), read_leads(spark, folder))


# Spend ---------------------------------------------------------------------


def vk_spend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.platform_spend(read_ad_tables(spark, folder)[0])


def ya_spend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.platform_spend(read_ad_tables(spark, folder)[1])


def combined_spend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.combined_spend(*read_ad_tables(spark, folder))


def cross_platform_spend_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cross_platform_spend_keys(*read_ad_tables(spark, folder))


# Daily campaign table and its reports --------------------------------------


def daily_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _outcomes(spark, folder)


def daily_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder)


def top_daily_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_daily_campaigns(_daily(spark, folder))


def unmatched_spend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unmatched_spend(_outcomes(spark, folder), ops.combined_spend(*read_ad_tables(spark, folder)))


def campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.campaign_metrics(_daily(spark, folder))


def source_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ops.source_metrics(_daily(spark, folder))


def payback(spark: SparkSession, folder: str) -> DataFrame:
    return ops.payback(_daily(spark, folder))


def daily_payback(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_payback(_daily(spark, folder))


def source_daily_payback(spark: SparkSession, folder: str) -> DataFrame:
    return ops.source_daily_payback(_daily(spark, folder))


def payback_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.payback_days(read_sessions(spark, folder), read_leads(spark, folder), *read_ad_tables(spark, folder))


def funnel(spark: SparkSession, folder: str) -> DataFrame:
    return ops.funnel(_daily(spark, folder))


def source_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return ops.source_funnel(_daily(spark, folder))


def spend_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return ops.spend_by_campaign(_daily(spark, folder))


def spend_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return ops.spend_by_source(_daily(spark, folder))


def daily_spend_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_spend_by_source(_daily(spark, folder))


def spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.spend_reconciliation(_daily(spark, folder), *read_ad_tables(spark, folder))


# Traffic -------------------------------------------------------------------


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_traffic(read_sessions(spark, folder))


def daily_leads(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_leads(read_leads(spark, folder))


def organic_vs_paid(spark: SparkSession, folder: str) -> DataFrame:
    return ops.organic_vs_paid(read_sessions(spark, folder))


def organic_vs_paid_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return ops.organic_vs_paid_as_written(read_sessions(spark, folder))


def organic_paid_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.organic_paid_correlation(ops.organic_vs_paid(read_sessions(spark, folder)))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return ops.audience_overlap(read_sessions(spark, folder))


def campaign_traffic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.campaign_traffic_alerts(read_sessions(spark, folder))


# Estimates -----------------------------------------------------------------


def approx_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_daily_traffic(read_sessions(spark, folder))


def approx_daily_leads(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_daily_leads(read_leads(spark, folder))


def approx_visitors_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_visitors_by_channel(_attributed(spark, folder))


def approx_lead_lag_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_lead_lag_percentile(_lagged(spark, folder))
