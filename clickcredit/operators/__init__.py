"""DataFrame-to-DataFrame operators of last-paid-click attribution.

Operators build a logical plan and never cache or change session settings;
callers decide what to persist. A few run Spark jobs while they build it:
``channel_removal_effects``, ``lead_purchase_scores``, ``campaign_history``,
``lead_conversion_curves`` and ``budget_plan`` collect counts or dates of bounded
number, and those that follow visitors' timelines write these to the work folder.
"""

from clickcredit.operators.acquisition import acquisition_costs, bought_visits, spend_per_visit
from clickcredit.operators.approx import (
    approx_daily_leads,
    approx_daily_traffic,
    approx_lead_lag_percentile,
    approx_visitors_by_channel,
)
from clickcredit.operators.budget import budget_plan, spend_days
from clickcredit.operators.campaigns import attach_spend, daily_campaigns, daily_outcomes, unmatched_spend
from clickcredit.operators.cleaning import clean_visits, unusable_visits
from clickcredit.operators.clicks import (
    attribute_leads,
    credit_leads,
    last_paid_sessions,
    last_paid_sessions_any_medium,
    last_paid_time,
    with_lead_lag,
)
from clickcredit.operators.cohorts import lead_conversion_curves, payback_days, visitor_cohorts
from clickcredit.operators.history import campaign_history
from clickcredit.operators.metrics import (
    campaign_metrics,
    daily_payback,
    daily_spend_by_source,
    funnel,
    payback,
    source_funnel,
    source_daily_payback,
    source_metrics,
    spend_by_campaign,
    spend_by_source,
    spend_reconciliation,
    unit_economics,
)
from clickcredit.operators.models import attribution_models, landing_page_leads
from clickcredit.operators.ordering import top_attributions, top_campaigns_by_visitors, top_daily_campaigns
from clickcredit.operators.paths import channel_removal_effects
from clickcredit.operators.reports import (
    attributed_lead_count,
    attribution_by_learning_format,
    closing_reasons_by_channel,
    lead_lag_by_campaign,
    lead_lag_by_source,
    lead_lag_histogram,
    lead_lag_percentile,
    leads_by_channel,
    retargeting_audiences,
    unattributed_leads,
    visitors_by_campaign,
    visitors_by_channel,
)
from clickcredit.operators.scores import lead_purchase_scores
from clickcredit.operators.screening import bots, invalid_clicks, visits_of
from clickcredit.operators.spend import combined_spend, cross_platform_spend_keys, platform_spend, total_spend
from clickcredit.operators.traffic import (
    daily_leads,
    daily_traffic,
    organic_paid_correlation,
    organic_vs_paid,
    organic_vs_paid_as_written,
)
from clickcredit.operators.watch import audience_overlap, campaign_traffic_alerts

__all__ = [
    "acquisition_costs",
    "approx_daily_leads",
    "approx_daily_traffic",
    "approx_lead_lag_percentile",
    "approx_visitors_by_channel",
    "attach_spend",
    "attribute_leads",
    "attributed_lead_count",
    "attribution_by_learning_format",
    "attribution_models",
    "audience_overlap",
    "bots",
    "bought_visits",
    "budget_plan",
    "campaign_history",
    "campaign_metrics",
    "campaign_traffic_alerts",
    "channel_removal_effects",
    "clean_visits",
    "closing_reasons_by_channel",
    "combined_spend",
    "credit_leads",
    "cross_platform_spend_keys",
    "daily_campaigns",
    "daily_leads",
    "daily_outcomes",
    "daily_payback",
    "daily_spend_by_source",
    "daily_traffic",
    "funnel",
    "invalid_clicks",
    "landing_page_leads",
    "last_paid_sessions",
    "last_paid_sessions_any_medium",
    "last_paid_time",
    "lead_conversion_curves",
    "lead_lag_by_campaign",
    "lead_lag_by_source",
    "lead_lag_histogram",
    "lead_lag_percentile",
    "lead_purchase_scores",
    "leads_by_channel",
    "organic_paid_correlation",
    "organic_vs_paid",
    "organic_vs_paid_as_written",
    "payback",
    "payback_days",
    "platform_spend",
    "retargeting_audiences",
    "source_daily_payback",
    "source_funnel",
    "source_metrics",
    "spend_by_campaign",
    "spend_by_source",
    "spend_days",
    "spend_per_visit",
    "spend_reconciliation",
    "top_attributions",
    "top_campaigns_by_visitors",
    "top_daily_campaigns",
    "total_spend",
    "unattributed_leads",
    "unit_economics",
    "unmatched_spend",
    "unusable_visits",
    "visitor_cohorts",
    "visitors_by_campaign",
    "visitors_by_channel",
    "visits_of",
    "with_lead_lag",
]
