"""Estimated counts stay within the promised error of the exact ones."""

from __future__ import annotations

import pytest

from clickcredit.plans import queries as q


def _pairs(spark, folder, approx, exact, keys, measure):
    a = {tuple(r[k] for k in keys): r[measure] for r in approx(spark, folder).collect()}
    e = {tuple(r[k] for k in keys): r[measure] for r in exact(spark, folder).collect()}
    assert a.keys() == e.keys()
    return [(a[k], e[k]) for k in e]


def _within(pairs, share=0.05):
    close = sum(1 for a, e in pairs if abs(a - e) <= share * e)
    return close / len(pairs)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_daily_traffic(spark, data_dir, sf):
    keys = ["visit_date", "source", "medium", "campaign", "source_type"]
    pairs = _pairs(spark, f"{data_dir}/{sf}", q.approx_daily_traffic, q.daily_traffic, keys, "visitors_count")
    assert all((a == 0) == (e == 0) for a, e in pairs)
    assert _within(pairs) >= 0.95


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_daily_leads(spark, data_dir, sf):
    pairs = _pairs(spark, f"{data_dir}/{sf}", q.approx_daily_leads, q.daily_leads, ["created_at"], "leads_count")
    assert all((a == 0) == (e == 0) for a, e in pairs)
    assert _within(pairs) >= 0.95


def test_approx_visitors_by_channel(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pairs = _pairs(spark, folder, q.approx_visitors_by_channel, q.visitors_by_channel, ["utm_source"], "visitors_count")
    assert all(a >= 1 for a, _ in pairs)
    assert _within(pairs) >= 0.95


def test_approx_lead_lag_percentile(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    value = q.approx_lead_lag_percentile(spark, folder).collect()[0][0]
    lags = [r["intervals"] for r in q.with_lead_lag(spark, folder).where("lead_id IS NOT NULL").collect()]
    n = len(lags)
    assert value in lags
    assert sum(1 for x in lags if x <= value) >= 0.89 * n
    assert sum(1 for x in lags if x < value) <= 0.91 * n
