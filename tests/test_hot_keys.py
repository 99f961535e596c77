"""Results stay exact when one visitor, lead or key holds a third of all rows.

The tables here are made up for the test: a hot visitor with a third of the
visits (many tied at one instant) and a third of the leads, repeated lead
rows, NULL visitors and spend keys shared by both platforms.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickcredit import operators as ops
from clickcredit import schemas
from clickcredit.operators import campaigns, clicks, reports
from clickcredit.sources.tables import read_leads, read_sessions
from clickcredit.plans import queries as q
from oracle import assert_same_rows
from test_reference_sql import REFERENCE_SQL

HOT = "hot"


def _sessions(rng):
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(1500):
        visitor = HOT if i % 3 == 0 else rng.choice([f"v{k}" for k in range(120)] + [None])
        when = base + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        if visitor == HOT and i % 2 == 0:
            when = base + dt.timedelta(days=19, hours=12)
        medium = rng.choice(["cpc", "cpm", "organic", "organic", None, "Organic"])
        rows.append(
            (visitor, when, "https://school.example/", rng.choice(["vk", "yandex", " vk"]), medium, rng.choice(["a", "b", None]), None)
        )
    return rows


def _leads(rng):
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(300):
        visitor = HOT if i % 3 == 0 else rng.choice([f"v{k}" for k in range(120)] + [None])
        when = base + dt.timedelta(hours=rng.randrange(0, 24 * 25))
        row = (str(1000 + i), visitor, when, rng.choice([None, 0, 500]), None, rng.choice([142, 143, 11]), "group")
        rows.append(row)
        if i % 10 == 0:
            rows.append(row)
    return rows


def _ads(rng, source):
    rows = []
    for i in range(80):
        day = dt.date(2026, 3, 2) + dt.timedelta(days=rng.randrange(0, 20))
        rows.append((i, 7, "c", rng.choice([source, "vk"]), rng.choice(["cpc", "cpm"]), rng.choice(["a", "b", None]), None, day, rng.choice([0, 10, -3, None, 25])))
    return rows


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    rng = random.Random(7)
    folder = str(tmp_path_factory.mktemp("hot"))
    tables = {
        "sessions": (_sessions(rng), schemas.SESSIONS),
        "leads": (_leads(rng), schemas.LEADS),
        "vk_ads": (_ads(rng, "vk"), schemas.AD_SPEND),
        "ya_ads": (_ads(rng, "yandex"), schemas.AD_SPEND),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_hot_keys_match_reference_sql(spark, hot_folder, name):
    assert_same_rows(getattr(q, name)(spark, hot_folder), hot_folder, REFERENCE_SQL[name])


@pytest.mark.parametrize("hot_lead_rows", [1, 5, 40])
def test_split_hot_visitor_gives_the_same_attribution(spark, hot_folder, hot_lead_rows):
    sessions, leads = read_sessions(spark, hot_folder), read_leads(spark, hot_folder)
    instants = ops.last_paid_time(sessions.where(sessions.visitor_id.isNotNull() & sessions.visit_date.isNotNull()))
    credited = ops.credit_leads(clicks.paid_clicks(sessions), leads, instants, hot_lead_rows=hot_lead_rows)
    assert_same_rows(credited.select(*schemas.ATTRIBUTION_COLUMNS), hot_folder, clicks.ATTRIBUTE_LEADS_SQL)


def test_split_hot_visitor_gives_the_same_daily_outcomes(spark, hot_folder):
    sessions, leads = read_sessions(spark, hot_folder), read_leads(spark, hot_folder)
    known = sessions.where(sessions.visitor_id.isNotNull() & sessions.visit_date.isNotNull())
    outcomes = campaigns.outcomes_of_clicks(
        ops.last_paid_sessions_any_medium(sessions), leads, instants=ops.last_paid_time(known), hot_lead_rows=3
    )
    assert_same_rows(outcomes, hot_folder, campaigns.DAILY_OUTCOMES_SQL)


def test_hot_visitor_leads_are_spread_over_tasks(spark, hot_folder):
    sessions, leads = read_sessions(spark, hot_folder), read_leads(spark, hot_folder)
    instants = ops.last_paid_time(sessions.where(sessions.visitor_id.isNotNull() & sessions.visit_date.isNotNull()))
    credited = ops.credit_leads(clicks.paid_clicks(sessions), leads, instants, hot_lead_rows=5)
    plan = credited._jdf.queryExecution().executedPlan().toString()
    assert "_lead_split" in plan and "_click_split" in plan


@pytest.mark.parametrize("hot_lead_rows", [1, 7])
def test_split_hot_visitor_gives_the_same_unattributed_leads(spark, hot_folder, hot_lead_rows):
    sessions, leads = read_sessions(spark, hot_folder), read_leads(spark, hot_folder)
    got = ops.unattributed_leads(sessions, leads, hot_lead_rows=hot_lead_rows)
    assert_same_rows(got, hot_folder, reports.UNATTRIBUTED_LEADS_SQL)


@pytest.mark.parametrize("hot_visits", [1, 30])
def test_hot_visitor_clicks_picked_without_the_window_match(spark, hot_folder, hot_visits):
    sessions = read_sessions(spark, hot_folder)
    got = ops.last_paid_sessions(sessions, hot_visits=hot_visits)
    assert_same_rows(got, hot_folder, clicks.LAST_PAID_SESSIONS_SQL)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_every_hot_path_forced_on_shared_tables(spark, data_dir, table_set):
    folder = f"{data_dir}/{table_set}"
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    instants = clicks.click_instants(sessions)
    assert_same_rows(ops.last_paid_sessions(sessions, hot_visits=1), folder, clicks.LAST_PAID_SESSIONS_SQL)
    credited = ops.credit_leads(clicks.paid_clicks(sessions), leads, instants, hot_lead_rows=1)
    assert_same_rows(credited.select(*schemas.ATTRIBUTION_COLUMNS), folder, clicks.ATTRIBUTE_LEADS_SQL)
    outcomes = campaigns.outcomes_of_clicks(
        ops.last_paid_sessions_any_medium(sessions), leads, instants=instants, hot_lead_rows=1
    )
    assert_same_rows(outcomes, folder, campaigns.DAILY_OUTCOMES_SQL)
    assert_same_rows(ops.unattributed_leads(sessions, leads, hot_lead_rows=1), folder, reports.UNATTRIBUTED_LEADS_SQL)


def test_hot_visitors_leave_the_window_by_broadcast(spark, hot_folder):
    sessions = read_sessions(spark, hot_folder)
    df = ops.last_paid_sessions(sessions, hot_visits=30)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "LeftAnti" in final
    assert "WindowGroupLimit" in final
