"""Hand-worked cases: every rule of the attribution model on a dozen visits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickcredit import operators as ops
from fixture_tables import ads_df, day, inputs, leads_df, sessions_df, ts


@pytest.fixture(scope="module")
def tables(spark):
    return inputs(spark)


@pytest.fixture(scope="module")
def daily(tables):
    sessions, leads, ads = tables
    return ops.daily_campaigns(sessions, leads, *ads)


def null_last(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=null_last)


def test_click_counts(tables):
    sessions, _, _ = tables
    # NULL visitor is a group of its own in the click times.
    assert ops.last_paid_time(sessions).count() == 6
    assert ops.last_paid_sessions(sessions).count() == 6
    assert ops.last_paid_sessions_any_medium(sessions).count() == 7


def test_later_paid_click_wins_and_ties_survive(tables):
    sessions, _, _ = tables
    winners = rows(ops.last_paid_sessions(sessions), "visitor_id", "source")
    assert winners == [("a", "yandex"), ("b", "yandex"), ("b", "yandex"), ("c", "vk"), ("d", "vk"), ("g", "vk")]
    any_medium = rows(ops.last_paid_sessions_any_medium(sessions), "visitor_id", "medium")
    assert ("c", "organic") in any_medium


def test_attribution_rows_in_extract_order(tables):
    sessions, leads, _ = tables
    attributed = ops.attribute_leads(sessions, leads)
    ordered = [(r["visitor_id"], r["lead_id"]) for r in ops.top_attributions(attributed, 100).collect()]
    assert ordered == [("a", "L2"), ("d", "L6"), ("b", "L4"), ("b", "L4"), ("a", "L3"), ("c", "L5"), ("g", None)]


def test_lead_lag_counts_midnights(tables):
    sessions, leads, _ = tables
    lagged = ops.with_lead_lag(ops.attribute_leads(sessions, leads))
    ordered = [r["intervals"] for r in ops.top_attributions(lagged, 100).collect()]
    assert ordered == [3, 2, 10, 10, 0, 1, None]


def test_lead_lag_percentile_is_discrete(tables):
    sessions, leads, _ = tables
    lagged = ops.with_lead_lag(ops.attribute_leads(sessions, leads))
    assert ops.lead_lag_percentile(lagged).collect()[0][0] == 10
    assert ops.lead_lag_percentile(lagged, 0.5).collect()[0][0] == 2


def test_combined_spend_keeps_platform_totals(tables):
    _, _, ads = tables
    spend = ops.combined_spend(*ads)
    assert spend.count() == 6
    assert spend.agg(F.sum("total_cost")).collect()[0][0] == 471


def test_daily_campaigns(daily):
    got = rows(
        daily,
        "visit_date",
        "visitors_count",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "total_cost",
        "leads_count",
        "purchases_count",
        "revenue",
    )
    expected = sorted(
        [
            (day("01-02"), 2, "yandex", "cpc", "y", 201, 3, 3, 1650),
            (day("01-04"), 1, "vk", "social", None, None, 1, 1, 700),
            (day("01-02"), 1, "google", "organic", None, None, 1, 0, None),
            (day("01-02"), 1, "vk", "cpc", "x", 100, 1, 0, None),
            (day("01-05"), 1, "vk", "cpc", "z", 20, 0, 0, None),
            (day("01-05"), 1, "vk", "cpc", "z", 80, 0, 0, None),
        ],
        key=null_last,
    )
    assert got == expected
    assert daily.agg(F.sum("total_cost")).collect()[0][0] == 401


def test_campaign_metrics(daily):
    got = {
        (r["utm_source"], r["utm_campaign"]): r.asDict()
        for r in ops.campaign_metrics(daily).collect()
    }
    y = got[("yandex", "y")]
    assert (y["total_cost"], y["revenue"], y["visitors_count"]) == (201, 1650, 2)
    assert (y["conv_to_leads"], y["conv_to_purchases"], y["cpu"], y["cpl"], y["cppu"]) == (150.0, 100.0, 100.5, 67.0, 67.0)
    assert (y["roi"], y["avg_amount"]) == (720.9, 550.0)
    x = got[("vk", "x")]
    assert (x["revenue"], x["conv_to_purchases"], x["cppu"], x["roi"], x["avg_amount"]) == (0, 0.0, None, -100.0, None)
    z = got[("vk", "z")]
    assert (z["total_cost"], z["visitors_count"], z["cpu"], z["cpl"], z["conv_to_purchases"]) == (100, 2, 50.0, None, None)
    assert len(got) == 3


def test_positive_cost_filter_runs_before_grouping(spark, tables):
    sessions, leads, ads = tables
    extra = sessions.unionByName(
        sessions_df(spark, [("h", ts("01-06", "09:00"), "yandex", "cpc", "y")])
    )
    daily = ops.daily_campaigns(extra, leads, *ads)
    assert daily.count() == 7
    y = [r for r in ops.campaign_metrics(daily).collect() if r["utm_campaign"] == "y"][0]
    assert y["visitors_count"] == 2


def test_funnel(daily):
    assert [(r["counting"], r["group_names"]) for r in ops.funnel(daily).collect()] == [
        (7, "clicks"),
        (6, "leads"),
        (4, "purchases"),
    ]


def test_traffic_series(tables):
    sessions, leads, _ = tables
    traffic = ops.daily_traffic(sessions)
    assert traffic.count() == 10
    direct = [r for r in traffic.collect() if r["source"] == "direct"][0]
    assert direct["source_type"] == "paid"
    null_visitor = [
        r for r in traffic.collect() if r["visit_date"] == day("01-04") and r["source"] == "vk" and r["medium"] == "cpc"
    ][0]
    assert null_visitor["visitors_count"] == 0
    per_day = dict((r[0], r[1]) for r in ops.daily_leads(leads).collect())
    assert len(per_day) == 6 and per_day[day("01-05")] == 3
    series = rows(ops.organic_vs_paid(sessions), "visit_date", "organic_count", "not_organic_count")
    assert series == [(day("01-01"), None, 1), (day("01-02"), 1, 4), (day("01-04"), 1, 2), (day("01-05"), None, 1)]
    as_written = rows(ops.organic_vs_paid_as_written(sessions), "visit_date", "organic_count", "not_organic_count")
    assert as_written == series
    corr = ops.organic_paid_correlation(ops.organic_vs_paid(sessions)).collect()[0]
    assert corr["correlation"] is None and corr["pairs_count"] == 2


def test_empty_inputs(spark):
    sessions, leads = sessions_df(spark, []), leads_df(spark, [])
    ads = [ads_df(spark, []), ads_df(spark, [])]
    attributed = ops.attribute_leads(sessions, leads)
    assert attributed.count() == 0
    assert ops.lead_lag_percentile(ops.with_lead_lag(attributed)).collect()[0][0] is None
    daily = ops.daily_campaigns(sessions, leads, *ads)
    assert daily.count() == 0
    assert ops.campaign_metrics(daily).count() == 0
    assert [tuple(r) for r in ops.funnel(daily).collect()] == [(None, None)]
    payback = ops.payback(daily).collect()[0]
    assert payback["revenue"] == 0 and payback["total_cost"] is None and payback["roi"] is None
    assert ops.attributed_lead_count(attributed).collect()[0][0] == 0


def test_unattributed_reasons(tables):
    sessions, leads, _ = tables
    got = dict((r["lead_id"], r["reason"]) for r in ops.unattributed_leads(sessions, leads).collect())
    assert got == {"L1": "not_after_click", "L7": "no_paid_click", "L8": "not_after_click"}


def test_source_funnel_gives_a_row_for_missing_sources(daily):
    got = rows(ops.source_funnel(daily, ("vk", "yandex", "telegram")), "utm_source", "group_names", "counting")
    assert ("telegram", None, None) in got
    assert ("yandex", "clicks", 2) in got


@pytest.mark.parametrize(
    "n, d, scale, expected",
    [
        (2300, 160, 2, 14.38),
        (201, 200, 2, 1.01),
        (-201, 200, 2, -1.01),
        (49999, 9999801, 2, 0.0),
        (5, 2, 0, 3.0),
        (-5, 2, 0, -3.0),
        (1, 0, 2, None),
    ],
)
def test_rounding_is_exact_and_half_away_from_zero(spark, n, d, scale, expected):
    from clickcredit.functions.ratios import rounded_ratio

    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(rounded_ratio(F.col("n"), F.col("d"), scale)).collect()[0][0] == expected


def test_timestamps_keep_microseconds(spark):
    t = dt.datetime(2024, 1, 2, 10, 0, 0, 123456)
    sessions = sessions_df(spark, [("a", t, "vk", "cpc", "x")])
    leads = leads_df(spark, [("a", "L", dt.datetime(2024, 1, 2, 10, 0, 0, 123455), 1, 142)])
    row = ops.attribute_leads(sessions, leads).collect()[0]
    assert row["visit_date"] == t and row["lead_id"] is None
