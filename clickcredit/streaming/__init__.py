"""Incremental versions of the reports, fed by export files arriving in landing folders."""

from clickcredit.streaming.refresh import (
    current_result,
    refresh_attribution,
    refresh_daily_campaigns,
    refresh_daily_leads,
    refresh_daily_traffic,
    refresh_last_paid_time,
    refresh_organic_vs_paid,
)

__all__ = [
    "current_result",
    "refresh_attribution",
    "refresh_daily_campaigns",
    "refresh_daily_leads",
    "refresh_daily_traffic",
    "refresh_last_paid_time",
    "refresh_organic_vs_paid",
]
