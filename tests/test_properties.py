"""Properties of the attribution model on generated visits and leads (made-up rows)."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickcredit import operators as ops
from clickcredit.plans.upsert import build_daily_campaigns, upsert_daily_campaigns
from fixture_tables import ads_df, leads_df, sessions_df
from oracle import normalise

BASE = dt.datetime(2024, 1, 1)
visitors = st.sampled_from(["a", "b", "c", None])
media = st.sampled_from(["cpc", "organic", "Organic", "cpm ", None])
sources = st.sampled_from(["vk", "yandex", " vk", None])
instants = st.integers(min_value=0, max_value=72).map(lambda h: BASE + dt.timedelta(hours=h))
visit = st.tuples(visitors, instants, sources, media, st.sampled_from(["x", "y", None]))
lead_body = st.tuples(visitors, instants, st.sampled_from([None, 0, 100]), st.sampled_from([142, 143, None]))


@st.composite
def lead_rows(draw):
    """Leads where rows sharing a lead_id are copies, with some repeated rows."""
    bodies = draw(st.lists(lead_body, max_size=4))
    rows = [(v, f"L{i}", t, amount, status) for i, (v, t, amount, status) in enumerate(bodies)]
    repeats = draw(st.lists(st.sampled_from(rows), max_size=2)) if rows else []
    return rows + repeats


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@SETTINGS
@given(st.lists(visit, max_size=12), lead_rows())
def test_result_ignores_row_order_and_partitioning(spark, vs, ls):
    s1, l1 = sessions_df(spark, vs), leads_df(spark, ls)
    s2, l2 = sessions_df(spark, list(reversed(vs))).repartition(3), leads_df(spark, list(reversed(ls))).repartition(2)
    assert _rows(ops.attribute_leads(s1, l1)) == _rows(ops.attribute_leads(s2, l2))
    assert _rows(ops.daily_outcomes(s1, l1)) == _rows(ops.daily_outcomes(s2, l2))


@SETTINGS
@given(st.lists(visit, max_size=12), lead_rows(), st.lists(st.tuples(visitors, instants), max_size=4))
def test_organic_visits_never_change_attribution(spark, vs, ls, extra):
    organic = [(v, t, "google", "organic", None) for v, t in extra]
    before = ops.attribute_leads(sessions_df(spark, vs), leads_df(spark, ls))
    after = ops.attribute_leads(sessions_df(spark, vs + organic), leads_df(spark, ls))
    assert _rows(before) == _rows(after)


@SETTINGS
@given(st.lists(visit, max_size=12), lead_rows())
def test_lags_are_never_negative_and_leads_follow_clicks(spark, vs, ls):
    lagged = ops.with_lead_lag(ops.attribute_leads(sessions_df(spark, vs), leads_df(spark, ls))).collect()
    for r in lagged:
        if r["lead_id"] is not None:
            assert r["intervals"] >= 0 and r["created_at"] >= r["visit_date"]
        else:
            assert r["intervals"] is None


@SETTINGS
@given(st.lists(visit, max_size=12), lead_rows())
def test_every_lead_is_attributed_or_explained(spark, vs, ls):
    sessions, leads = sessions_df(spark, vs), leads_df(spark, ls)
    credited = {r["lead_id"] for r in ops.attribute_leads(sessions, leads).collect() if r["lead_id"] is not None}
    unexplained = {r["lead_id"] for r in ops.unattributed_leads(sessions, leads).collect()}
    assert credited.isdisjoint(unexplained)
    assert credited | unexplained == {r[1] for r in ls}


spend_row = st.tuples(
    st.integers(min_value=0, max_value=3).map(lambda d: (BASE + dt.timedelta(days=d)).date()),
    st.sampled_from(["vk", "yandex"]),
    st.sampled_from(["cpc", "cpm"]),
    st.sampled_from(["x", "y", None]),
    st.sampled_from([0, 10, -5, None]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(visit, max_size=14), lead_rows(), st.lists(spend_row, max_size=6), st.floats(0.0, 1.0))
def test_daily_campaign_update_equals_full_build(spark, vs, ls, spend, share):
    cut_v, cut_l, cut_s = int(len(vs) * share), int(len(ls) * share), int(len(spend) * share)
    old = (sessions_df(spark, vs[:cut_v]), leads_df(spark, ls[:cut_l]), [ads_df(spark, spend[:cut_s]), ads_df(spark, [])])
    new = (sessions_df(spark, vs[cut_v:]), leads_df(spark, ls[cut_l:]), [ads_df(spark, spend[cut_s:]), ads_df(spark, [])])
    every = (sessions_df(spark, vs), leads_df(spark, ls), [ads_df(spark, spend), ads_df(spark, [])])
    root = tempfile.mkdtemp(prefix="clickcredit-prop-")
    build_daily_campaigns(old[0], old[1], old[2], root)
    updated = upsert_daily_campaigns(every[0], every[1], every[2], new[0], new[1], new[2], root)
    assert _rows(updated) == _rows(ops.daily_campaigns(every[0], every[1], *every[2]))


@SETTINGS
@given(st.lists(visit, max_size=12), lead_rows(), st.integers(min_value=1, max_value=3))
def test_splitting_hot_visitors_changes_no_result(spark, vs, ls, hot_lead_rows):
    sessions, leads = sessions_df(spark, vs).repartition(3), leads_df(spark, ls).repartition(2)
    known = sessions.where(sessions.visitor_id.isNotNull() & sessions.visit_date.isNotNull())
    clicks = ops.last_paid_sessions_any_medium(sessions)
    whole = ops.credit_leads(clicks, leads, ops.last_paid_time(known))
    split = ops.credit_leads(clicks, leads, ops.last_paid_time(known), hot_lead_rows=hot_lead_rows)
    assert _rows(whole) == _rows(split)
    assert _rows(ops.unattributed_leads(sessions, leads)) == _rows(
        ops.unattributed_leads(sessions, leads, hot_lead_rows=hot_lead_rows)
    )
