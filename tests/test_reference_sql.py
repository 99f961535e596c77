"""Every query with reference SQL matches DuckDB on the shared tables and on the odd copy."""

from __future__ import annotations

import pytest

from clickcredit.operators import (
    acquisition,
    campaigns,
    clicks,
    cohorts,
    metrics,
    models,
    ordering,
    reports,
    screening,
    spend,
    traffic,
    watch,
)
from clickcredit.plans import jobs
from clickcredit.plans import queries as q
from oracle import assert_same_rows, duckdb_rows

REFERENCE_SQL = {
    "last_paid_time": clicks.LAST_PAID_TIME_SQL,
    "last_paid_sessions": clicks.LAST_PAID_SESSIONS_SQL,
    "last_paid_sessions_any_medium": clicks.LAST_PAID_SESSIONS_ANY_MEDIUM_SQL,
    "attribute_leads": clicks.ATTRIBUTE_LEADS_SQL,
    "with_lead_lag": clicks.WITH_LEAD_LAG_SQL,
    "lead_lag_percentile": reports.LEAD_LAG_PERCENTILE_SQL,
    "lead_lag_by_source": reports.LEAD_LAG_BY_SOURCE_SQL,
    "lead_lag_histogram": reports.LEAD_LAG_HISTOGRAM_SQL,
    "attributed_lead_count": reports.ATTRIBUTED_LEAD_COUNT_SQL,
    "leads_by_channel": reports.LEADS_BY_CHANNEL_SQL,
    "visitors_by_channel": reports.VISITORS_BY_CHANNEL_SQL,
    "unattributed_leads": reports.UNATTRIBUTED_LEADS_SQL,
    "top_attributions": ordering.TOP_ATTRIBUTIONS_SQL,
    "top_campaigns_by_visitors": ordering.TOP_CAMPAIGNS_BY_VISITORS_SQL,
    "top_daily_campaigns": ordering.TOP_DAILY_CAMPAIGNS_SQL,
    "vk_spend": spend.VK_SPEND_SQL,
    "ya_spend": spend.YA_SPEND_SQL,
    "combined_spend": spend.COMBINED_SPEND_SQL,
    "cross_platform_spend_keys": spend.CROSS_PLATFORM_SPEND_KEYS_SQL,
    "daily_outcomes": campaigns.DAILY_OUTCOMES_SQL,
    "daily_campaigns": campaigns.DAILY_CAMPAIGNS_SQL,
    "unmatched_spend": campaigns.UNMATCHED_SPEND_SQL,
    "campaign_metrics": metrics.CAMPAIGN_METRICS_SQL,
    "source_metrics": metrics.SOURCE_METRICS_SQL,
    "payback": metrics.PAYBACK_SQL,
    "daily_payback": metrics.DAILY_PAYBACK_SQL,
    "source_daily_payback": metrics.SOURCE_DAILY_PAYBACK_SQL,
    "lead_lag_by_campaign": reports.LEAD_LAG_BY_CAMPAIGN_SQL,
    "attribution_by_learning_format": reports.ATTRIBUTION_BY_LEARNING_FORMAT_SQL,
    "closing_reasons_by_channel": reports.CLOSING_REASONS_BY_CHANNEL_SQL,
    "funnel": metrics.FUNNEL_SQL,
    "source_funnel": metrics.SOURCE_FUNNEL_SQL,
    "spend_by_campaign": metrics.SPEND_BY_CAMPAIGN_SQL,
    "spend_by_source": metrics.SPEND_BY_SOURCE_SQL,
    "daily_spend_by_source": metrics.DAILY_SPEND_BY_SOURCE_SQL,
    "spend_reconciliation": metrics.SPEND_RECONCILIATION_SQL,
    "attribution_models": models.ATTRIBUTION_MODELS_SQL,
    "landing_page_leads": models.LANDING_PAGE_LEADS_SQL,
    "lead_conversion_curves": cohorts.LEAD_CONVERSION_CURVES_SQL,
    "payback_days": cohorts.PAYBACK_DAYS_SQL,
    "visitor_cohorts": cohorts.VISITOR_COHORTS_SQL,
    "audience_overlap": watch.AUDIENCE_OVERLAP_SQL,
    "campaign_traffic_alerts": watch.CAMPAIGN_TRAFFIC_ALERTS_SQL,
    "daily_traffic": traffic.DAILY_TRAFFIC_SQL,
    "daily_leads": traffic.DAILY_LEADS_SQL,
    "organic_vs_paid": traffic.ORGANIC_VS_PAID_SQL,
    "organic_paid_correlation": traffic.ORGANIC_PAID_CORRELATION_SQL,
}

JOBS_SQL = {
    "acquisition_cost_job": acquisition.ACQUISITION_COSTS_SQL,
    "invalid_clicks_job": screening.INVALID_CLICKS_SQL,
}

ORDERED = ("top_attributions", "top_campaigns_by_visitors", "top_daily_campaigns", "funnel")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, name):
    assert_same_rows(getattr(q, name)(spark, folder), folder, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(JOBS_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, JOBS_SQL[name])


@pytest.mark.parametrize("name", ORDERED)
def test_extract_row_order(spark, folder, name):
    sql = REFERENCE_SQL[name]
    if name == "funnel":
        sql = f"SELECT * FROM ({sql}) f ORDER BY counting DESC NULLS LAST"
    _, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in getattr(q, name)(spark, folder).collect()]
    if name == "funnel":
        # Equal counts may come in either order; compare the counts' order only.
        assert [r[0] for r in got] == [r[0] for r in expected]
    else:
        assert got == [tuple(r) for r in expected]
