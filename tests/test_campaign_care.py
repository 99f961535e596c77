"""Lead costs, bot screening, shared audiences, traffic alerts and the budget plan. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.plans import jobs
from clickcredit.sources.storage import StoredTable
from fixture_tables import ads_df, day, leads_df, sessions_df, ts


def paid(visitor, at, source="vk", campaign="x"):
    return (visitor, at, source, "cpc", campaign)


# Lead costs --------------------------------------------------------------------


def test_spend_is_charged_to_the_next_lead(spark, scratch):
    visits = [paid("a", ts("01-01", "09:00")), paid("a", ts("01-01", "09:00")), paid("a", ts("01-01", "15:00")), paid("b", ts("01-01", "10:00"))]
    visits += [paid(None, ts("01-01", "10:00")), paid("a", ts("01-02", "09:00"), campaign=None), paid("a", ts("01-03", "09:00"), campaign="free")]
    leads = [("a", "L1", ts("01-01", "09:00"), 1, 142), ("a", "L1", ts("01-01", "09:00"), 1, 142), ("a", "L2", ts("01-04", "09:00"), None, 1)]
    leads += [("a", "L3", ts("01-04", "09:00"), 1, 1), ("a", "L4", ts("01-05", "09:00"), 1, 1), (None, "L5", ts("01-05", "09:00"), 1, 1)]
    vk = ads_df(spark, [(day("01-01"), "vk", "cpc", "x", 60), (day("01-02"), "vk", "cpc", None, 7), (day("01-03"), "vk", "cpc", "free", None)])
    ya = ads_df(spark, [(day("01-01"), "vk", "cpc", "x", 40), (day("01-09"), "vk", "cpc", "x", 5)])
    for _ in range(2):
        costs = jobs.run_acquisition_costs(sessions_df(spark, visits), leads_df(spark, leads), [vk, ya], scratch).collect()
        # Five visits cost 20 each. L2 and L3 share the afternoon visit and the one without spend.
        assert {r.lead_id: (r.clicks_count, r.acquisition_cost) for r in costs} == {
            "L1": (2, 40.0), "L2": (2, 10.0), "L3": (2, 10.0), "L4": (0, 0.0), "L5": (0, 0.0)
        }
        unvisited = StoredTable(spark, f"{scratch}/spend_without_visits").read()
        assert sorted(r.spend for r in unvisited.collect()) == [5, 7]
        assert [(r.clicks_count, r.spend) for r in StoredTable(spark, f"{scratch}/spend_without_leads").read().collect()] == [(2, 40.0)]


def test_costs_that_do_not_add_up_are_not_published(spark, scratch, monkeypatch):
    visits, leads = sessions_df(spark, [paid("a", ts("01-01", "09:00"))]), leads_df(spark)
    ads = [ads_df(spark, [(day("01-01"), "vk", "cpc", "x", 60)])]
    real = ops.acquisition_costs
    monkeypatch.setattr(ops, "acquisition_costs", lambda *inputs: real(*inputs).withColumn("acquisition_cost", F.lit(0.0)))
    with pytest.raises(RuntimeError, match="add up"):
        jobs.run_acquisition_costs(visits, leads, ads, scratch)
    assert not StoredTable(spark, f"{scratch}/lead_costs").exists()


# Bots ----------------------------------------------------------------------------


def test_bots_match_brute_force(spark):
    pick = random.Random(5)
    start = ts("01-01", "00:00")
    times = {f"v{i}": [start + dt.timedelta(minutes=pick.randrange(0, 60 * pick.choice([20, 30, 40, 90]))) for _ in range(pick.randrange(8, 22))] for i in range(80)}
    exact = [start + dt.timedelta(hours=12, minutes=144 * i) for i in range(11)]
    times |= {"a whole day apart": exact, "just under": [*exact[:-1], exact[-1] - dt.timedelta(microseconds=1)], "repeats": exact[:10] * 3}
    rows = [paid(v, at) for v, visits in times.items() for at in visits] + [paid(None, at) for at in exact[:-1]] + [paid("just under", None)]

    def is_bot(visits):
        known = sorted(set(visits))
        return any(b - a < dt.timedelta(hours=24) for a, b in zip(known, known[10:]))

    expected = {v for v, visits in times.items() if is_bot(visits)}
    assert "just under" in expected and not expected & {"a whole day apart", "repeats"} and 10 < len(expected) < 70
    assert {r.visitor_id for r in ops.bots(sessions_df(spark, rows)).collect()} == expected


def test_visits_of_bots_are_set_aside_whole(spark, scratch):
    bot = [paid("bot", ts("01-01", f"10:{i:02}")) for i in range(11)] + [paid("bot", None), ("bot", ts("01-09", "09:00"), "g", "organic", None)]
    people = [paid("a", ts("01-01", "10:00")), paid(None, ts("01-01", "10:00")), paid("a", ts("01-02", "10:00"))]
    ads = [ads_df(spark, [(day("01-01"), "vk", "cpc", "x", 26), (day("01-02"), "vk", "cpc", "x", 9)])]
    report = jobs.run_invalid_clicks(sessions_df(spark, bot + people), ads, scratch).collect()
    found = {r.visit_date: tuple(r)[4:] for r in report}
    assert found == {day("01-01"): (13, 11, 26, 22.0), None: (1, 1, None, None)}
    assert StoredTable(spark, f"{scratch}/quarantine").read().count() == len(bot)
    assert {r.visitor_id for r in StoredTable(spark, f"{scratch}/visits").read().collect()} == {"a", None}
    # Without bots, the next run leaves an empty quarantine and report.
    assert jobs.run_invalid_clicks(sessions_df(spark, people), ads, scratch).count() == 0
    assert StoredTable(spark, f"{scratch}/quarantine").read().count() == 0


# Audiences and alerts --------------------------------------------------------------


def test_audiences_overlap_once_per_pair(spark):
    visits = [paid(v, ts("01-01", "09:00"), campaign=c) for v, c in ["ax", "ay", "ax", "bx", "by", "bz", "cx", "dz"]]
    visits += [paid("c", None, campaign="y"), paid("e", ts("01-01", "09:00"), campaign=None), ("c", ts("01-01", "09:00"), "vk", "organic", "z")]
    rows = ops.audience_overlap(sessions_df(spark, visits)).collect()
    assert {(r.campaign_a, r.campaign_b): tuple(r)[6:] for r in rows} == {
        ("x", "y"): (3, 3, 3, 1.0), ("x", "z"): (3, 2, 1, 0.5), ("y", "z"): (3, 2, 1, 0.5)
    }


def test_stopped_campaign_raises_an_alert(spark):
    days = [ts("01-01", "09:00") + dt.timedelta(days=i) for i in range(40) if i != 20]
    visits = [("o", at, "g", "organic", None) for at in days]
    visits += [paid(str(n), at) for i, at in enumerate(days) for n in range(0 if i in (30, 31) else 10 + i % 2)]
    visits += [paid("n", days[5], campaign=None)]
    rows = ops.campaign_traffic_alerts(sessions_df(spark, visits)).collect()
    stopped = [r for r in rows if r.utm_campaign == "x"]
    assert sorted(r.visit_date for r in stopped) == [at.date() for at in days[28:]]
    assert {r.visit_date for r in stopped if r.is_alert} == {days[30].date(), days[31].date()}
    first = min(stopped, key=lambda r: r.visit_date)
    assert (first.visits_count, first.usual_visits, first.usual_deviation) == (10, 10.5, 0.5)
    assert [r.visits_count for r in rows if r.utm_campaign is None] == [0] * 6


# Budget ------------------------------------------------------------------------------


def test_budget_moves_to_campaigns_whose_leads_respond(spark):
    pick, pulls = random.Random(1), {"strong": 0.6, "weak": 0.2, "none": 0.0}
    rows = []
    for name, pull in pulls.items():
        for i in range(400):
            spend = pick.choice([25, 100, 400, 1600])
            mean = pull * spend**0.5
            # A sum of many rare events is close to Poisson.
            rows.append((day("01-01") + dt.timedelta(days=i), "vk", "cpc", name, spend, sum(pick.random() < mean / 200 for _ in range(200))))
    days = spark.createDataFrame(rows, "campaign_date date, utm_source string, utm_medium string, utm_campaign string, spend long, leads long")
    plan = {r.utm_campaign: r for r in ops.budget_plan(days).collect()}
    spent = sum(r[4] for r in rows)
    assert sum(r.planned_spend for r in plan.values()) == pytest.approx(spent)
    assert sum(r.planned_leads for r in plan.values()) > 1.1 * sum(r.expected_leads for r in plan.values())
    # With leads growing as the root of spend, the best spend grows as the square of the pull.
    assert plan["strong"].planned_spend / plan["weak"].planned_spend == pytest.approx(9, rel=0.25)
    assert plan["none"].planned_spend < 0.01 * spent
    # No other division of two campaigns' money does better.
    a, b = plan["strong"], plan["weak"]
    bend = math.log(a.planned_leads / a.expected_leads) / math.log(a.planned_spend / a.spend)
    leads = lambda r, spend: r.planned_leads * (spend / r.planned_spend) ** bend
    both = a.planned_spend + b.planned_spend
    assert max(leads(a, both * k / 100) + leads(b, both * (1 - k / 100)) for k in range(1, 100)) <= a.planned_leads + b.planned_leads + 1e-6


def test_plan_without_leads_or_spend(spark):
    days = spark.createDataFrame([(day("01-01"), "vk", "cpc", "x", 5, 0)], "campaign_date date, utm_source string, utm_medium string, utm_campaign string, spend long, leads long")
    assert [r.planned_spend for r in ops.budget_plan(days).collect()] == [5.0]
    assert ops.budget_plan(days.limit(0)).collect() == []
