"""Attribution models, channel paths, lead scores, history, payback, cohorts, clean visits and audiences."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.functions.urls import percent_decoded, query_parameter
from clickcredit.operators import history, paths, reports, scores
from clickcredit.operators.timelines import running_totals
from clickcredit.plans import jobs
from clickcredit.plans import queries as q
from clickcredit.sources.tables import read_ad_tables, read_leads, read_sessions
from fixture_tables import ads_df, day, leads_df, sessions_df, ts
from oracle import assert_same_rows


def paid(visitor, at, source):
    return (visitor, at, source, "cpc", "x")


# Attribution models ------------------------------------------------------------


def test_each_model_shares_a_lead_among_its_touches(spark):
    visits = [paid("a", ts("01-01", "09:00"), "vk"), paid("a", ts("01-01", "09:00"), "vk"), paid("a", ts("01-02", "09:00"), "yandex")]
    visits += [("a", ts("01-02", "09:00"), "google", "organic", None), ("a", ts("01-03", "09:00"), "google", "organic", None)]
    leads = [("a", "L1", ts("01-03", "09:00"), 90, 142), ("a", "L1", ts("01-03", "09:00"), 90, 142), ("a", "L2", ts("01-01", "10:00"), None, 143)]
    leads += [("a", "L3", ts("01-01", "08:00"), 5, 142), (None, "L4", ts("01-03", "09:00"), 5, 142)]
    rows = ops.attribution_models(sessions_df(spark, visits), leads_df(spark, leads)).collect()
    found = {(r.model, r.utm_source): tuple(r)[2:] for r in rows}
    # L1 has four touches, L2 one; L3 came before the first visit.
    assert found == {
        ("first_click", "vk"): (2.0, 1.0, 90.0),
        ("last_click", "google"): (1.0, 1.0, 90.0),
        ("last_click", "vk"): (1.0, 0.0, 0.0),
        ("linear", "vk"): (1.25, 0.25, 22.5),
        ("linear", "yandex"): (0.25, 0.25, 22.5),
        ("linear", "google"): (0.5, 0.5, 45.0),
        ("last_paid_click", "yandex"): (1.0, 1.0, 90.0),
    }


def test_a_visitor_with_many_visits_and_leads_makes_no_pairs(spark):
    start, n = ts("01-01", "00:00"), 4_000
    at = F.lit(start) + F.make_dt_interval(mins=F.col("id"))
    tag = lambda value: F.lit(value).alias
    visits = spark.range(n).select(
        F.lit("bot").alias("visitor_id"), at.cast("timestamp_ntz").alias("visit_date"), F.lit("u").alias("landing_page"),
        F.when(F.col("id") % 2 == 0, "vk").otherwise("yandex").alias("source"), tag("cpc")("medium"), tag("x")("campaign"), tag("c")("content"),
    )
    leads = spark.range(n).select(
        F.col("id").cast("string").alias("lead_id"), F.lit("bot").alias("visitor_id"), at.cast("timestamp_ntz").alias("created_at"),
        F.lit(1).cast("long").alias("amount"), tag("won")("closing_reason"), F.lit(142).alias("status_id"), tag("group")("learning_format"),
    )
    rows = ops.attribution_models(visits, leads).where("model = 'linear'").collect()
    vk = sum((i // 2 + 1) / (i + 1) for i in range(n))
    assert {r.utm_source: pytest.approx(r.leads_credit) for r in rows} == {"vk": vk, "yandex": n - vk}


def test_running_totals_cross_hours_and_take_in_ties(spark):
    pick = random.Random(3)
    rows = [(v, ts("01-01", f"{pick.randrange(24):02}:{pick.randrange(0, 60, 20):02}"), pick.randrange(9)) for v in "ab" for _ in range(60)]
    frame = spark.createDataFrame(rows, "visitor_id string, at timestamp_ntz, n int")
    for backwards in (False, True):
        for r in running_totals(frame, {"total": F.col("n")}, backwards, {"most": F.col("n")}).collect():
            seen = [n for v, at, n in rows if v == r.visitor_id and (at >= r.at if backwards else at <= r.at)]
            assert (r.total, r.most) == (sum(seen), max(seen))


# Channel paths -------------------------------------------------------------------


def test_removal_effects_of_a_chain_solved_by_hand():
    a, b = ("channel", "a", "paid"), ("channel", "b", "paid")
    # start -> a always; a buys half the time, else b; b buys half the time, else nothing.
    counts = {(paths.START, a): 4, (a, paths.PURCHASE): 2, (a, b): 2, (b, paths.PURCHASE): 1, (b, paths.LOSS): 1}
    assert paths.removal_effects(counts) == {a: pytest.approx(1.0), b: pytest.approx(1 / 3)}
    assert paths.removal_effects({(paths.START, a): 1, (a, paths.LOSS): 1}) == {a: None}
    assert paths.removal_effects({}) == {}


def test_removal_effects_equal_solving_without_each_channel():
    pick = np.random.default_rng(1)
    states = [("channel", s, "paid") for s in "abcdef"]
    counts = {(o, t): int(pick.integers(1, 9)) for o, t in itertools.product([paths.START, *states], [*states, paths.PURCHASE, paths.LOSS])}

    def chance(removed=None):
        names = [paths.START, *states]
        leaving = {o: sum(n for (x, _), n in counts.items() if x == o) for o in names}
        p = np.array([[0 if o == removed else counts.get((o, t), 0) / leaving[o] for t in names] for o in names])
        bought = [0 if o == removed else counts.get((o, paths.PURCHASE), 0) / leaving[o] for o in names]
        return np.linalg.solve(np.eye(len(names)) - p, bought)[0]

    assert paths.removal_effects(counts) == {s: pytest.approx(1 - chance(s) / chance()) for s in states}


def test_paths_are_ordered_and_end_with_the_first_purchase(spark):
    visits = [paid("a", ts("01-01", "09:00"), None), paid("a", ts("01-01", "09:00"), "vk"), paid("a", ts("01-01", "09:00"), "vk")]
    visits += [("a", ts("01-02", "12:00"), "vk", "organic", None), paid("a", ts("01-03", "12:00"), "late"), paid(None, ts("01-01", "09:00"), "vk")]
    visits += [paid("b", ts("01-01", "09:00"), "vk"), paid("c", ts("01-05", "09:00"), "vk")]
    leads = [("a", "L1", ts("01-02", "12:00"), 1, 142), ("a", "L2", ts("01-09", "12:00"), 1, 142), ("b", "L3", ts("01-09", "09:00"), 1, 143)]
    leads += [("c", "L4", ts("01-04", "09:00"), 1, 142)]
    steps = paths.visitor_paths(sessions_df(spark, visits), leads_df(spark, leads))
    found = {(tuple(r.origin), tuple(r.target)): r.n for r in paths.path_transitions(steps).collect()}
    vk, none, organic = ("channel", "vk", "paid"), ("channel", None, "paid"), ("channel", "vk", "organic")
    assert found == {(paths.START, vk): 2, (vk, none): 1, (none, organic): 1, (organic, paths.PURCHASE): 1, (vk, paths.LOSS): 1}
    rows = ops.channel_removal_effects(sessions_df(spark, visits), leads_df(spark, leads)).collect()
    assert {(r.source, r.source_type, r.paths_count) for r in rows} == {("vk", "paid", 2), (None, "paid", 1), ("vk", "organic", 1)}
    assert sum(r.credit_share for r in rows) == pytest.approx(1, abs=1e-5)


# Lead scores ---------------------------------------------------------------------


def test_scores_rest_on_what_was_known_at_creation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    before = {r.lead_id: r.purchase_probability for r in ops.lead_purchase_scores(sessions, leads).collect()}
    assert len(before) == leads.select("lead_id").distinct().count() and all(0 < p < 1 for p in before.values())
    # Every visitor returns after its last lead.
    later = leads.where("visitor_id IS NOT NULL").groupBy("visitor_id").agg(F.max("created_at").alias("at"))
    late_visits = later.select(
        "visitor_id", (F.col("at") + F.expr("INTERVAL 1 HOUR")).alias("visit_date"), F.lit("u").alias("landing_page"),
        *[F.lit("vk").alias(c) for c in ("source", "medium", "campaign", "content")],
    )
    after = ops.lead_purchase_scores(sessions.unionByName(late_visits), leads).collect()
    assert {r.lead_id: r.purchase_probability for r in after} == pytest.approx(before)
    # What became of a lead plays no part in its own score.
    one = leads.where("status_id = 142").agg(F.min("lead_id")).first()[0]
    turned = leads.withColumn("status_id", F.when(F.col("lead_id") == one, 143).otherwise(F.col("status_id")))
    again = ops.lead_purchase_scores(sessions, turned).where(F.col("lead_id") == one).first()
    assert again.purchase_probability == pytest.approx(before[one])


def test_scores_find_a_format_that_sells(spark):
    rows = [(f"v{i}", str(i), ts("01-01", "10:00"), 1, 142 if i % 10 < (8 if i % 2 else 2) else 143) for i in range(2_000)]
    leads = leads_df(spark, rows).withColumn("learning_format", F.when(F.col("lead_id").cast("int") % 2 == 1, "good").otherwise("bad"))
    model = scores.learn_purchases(scores.lead_features(sessions_df(spark), leads))
    assert model.log_loss < 0.9 * model.share_log_loss
    assert scores.learn_purchases(scores.lead_features(sessions_df(spark), leads.withColumn("status_id", F.lit(10)))) is None
    open_only = ops.lead_purchase_scores(sessions_df(spark), leads.withColumn("status_id", F.lit(10)))
    assert open_only.where("purchase_probability IS NULL").count() == 2_000


# History, payback and cohorts -----------------------------------------------------


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_equals_a_table_computed_for_every_week(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    stored = jobs.campaign_history_backfill(spark, folder)
    assert_same_rows(stored, folder, history.CAMPAIGN_HISTORY_SQL)
    last = stored.agg(F.max("snapshot_date")).first()[0]
    latest, daily = stored.where(F.col("snapshot_date") == last).drop("snapshot_date"), q.daily_campaigns(spark, folder)
    assert latest.exceptAll(daily).count() == daily.exceptAll(latest).count() == 0
    assert jobs.campaign_history_backfill(spark, folder).count() == stored.count()


def test_history_splits_visitors_with_many_leads(spark, data_dir):
    folder = f"{data_dir}/odd"
    inputs = read_sessions(spark, folder), read_leads(spark, folder), *read_ad_tables(spark, folder)
    assert_same_rows(ops.campaign_history(*inputs, hot_lead_rows=1), folder, history.CAMPAIGN_HISTORY_SQL)


def test_payback_with_corrections_and_two_spend_totals(spark):
    visits = [paid(v, ts("01-01", "09:00"), "vk") for v in "ab"]
    leads = [("a", "L1", ts("01-01", "10:00"), 40, 142), ("a", "L2", ts("01-03", "00:00"), 70, 143), ("b", "L3", ts("01-04", "10:00"), -50, 142)]
    spend = [[(day("01-01"), "vk", "cpc", "x", 100)], [(day("01-01"), "vk", "cpc", "x", 40), (day("01-02"), "vk", "cpc", "x", 9)]]
    rows = ops.payback_days(sessions_df(spark, visits), leads_df(spark, leads), *[ads_df(spark, s) for s in spend]).collect()
    assert sorted((r.total_cost, r.revenue, r.payback_days) for r in rows) == [(40, 60, 0), (100, 60, 2)]


def test_conversion_curve_allows_for_recent_clicks(spark):
    days = ["01-01", "01-01", "01-01", "01-04", "01-06"]
    visits = [paid(v, ts(d, "09:00"), "vk") for v, d in zip("abcde", days, strict=True)]
    leads = [("a", "L1", ts("01-01", "10:00"), 1, 10), ("b", "L2", ts("01-04", "08:00"), 1, 10), ("b", "L3", ts("01-05", "08:00"), 1, 10)]
    rows = ops.lead_conversion_curves(sessions_df(spark, visits * 2), leads_df(spark, leads)).collect()
    # The last lead came on 01-05: e clicked later and is never at risk, d is watched for one day only.
    assert sorted(tuple(r)[1:4] for r in rows) == [(0, 4, 1), (3, 2, 1)]
    assert max(r.lead_share for r in rows) == pytest.approx(1 - 3 / 4 * 1 / 2)
    assert ops.lead_conversion_curves(sessions_df(spark, visits), leads_df(spark, [])).count() == 0


def test_pages_get_the_leads_that_followed_them(spark):
    visits = sessions_df(spark, [paid("a", ts("01-01", "09:00"), "vk")] * 2 + [paid("a", ts("01-02", "09:00"), "vk"), paid("b", ts("01-01", "09:00"), "vk")])
    pages = F.when(F.col("visitor_id") == "b", "https://x/c").when(F.to_date("visit_date") == "2024-01-02", "https://x/b#f?g").otherwise("https://x/a&yclid=1")
    leads = [("a", "L1", ts("01-01", "09:00"), 5, 142), ("a", "L1", ts("01-01", "09:00"), 5, 142), ("a", "L2", ts("01-03", "09:00"), None, 10)]
    rows = ops.landing_page_leads(visits.withColumn("landing_page", pages), leads_df(spark, leads)).collect()
    assert sorted(map(tuple, rows)) == [("https://x/a", 1, 1, 1, 5), ("https://x/b", 1, 1, 0, 0), ("https://x/c", 1, 0, 0, 0)]


def test_cohorts_ignore_repeats_and_earlier_leads(spark):
    visits = [paid("a", ts("01-01", "09:00"), "vk"), ("a", ts("01-15", "09:00"), "vk", None, None), paid("b", ts("01-07", "23:59"), "vk")]
    leads = [("a", "L1", ts("01-01", "08:00"), 9, 142), ("a", "L2", ts("01-23", "08:00"), 9, 142), ("b", "L3", ts("01-07", "23:59"), None, 10)]
    rows = ops.visitor_cohorts(sessions_df(spark, visits * 2), leads_df(spark, leads * 2)).collect()
    # 2024-01-01 is a Monday.
    assert sorted(tuple(r) for r in rows) == [
        (dt.date(2024, 1, 1), 0, 2, 2, 1, 0, 0), (dt.date(2024, 1, 1), 2, 2, 1, 0, 0, 0), (dt.date(2024, 1, 1), 3, 2, 0, 1, 1, 9)
    ]


# Clean visits and audiences --------------------------------------------------------


def test_escapes_decode_as_utf8_or_stay(spark):
    cases = {
        "a%20b+c": "a b c", "%D0%BF%d1%80": "пр", "%zz%4": "%zz%4", "%FF%41": "%FFA", "%C3%28": "%C3(", "100%": "100%",
        "%E2%82%AC%F0%9F%98%80": "€😀", "%ED%A0%80": "%ED%A0%80", "\x01%41": "\x01A", "%25%32%35": "%25", "%C0%80": "%C0%80", "": "",
    }
    rows = spark.createDataFrame([(c,) for c in cases], "v string").select("v", percent_decoded(F.col("v")).alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_parameters_are_the_first_of_their_name(spark):
    cases = {
        "https://x/?utm_source=a&utm_source=b": "a", "https://x/?xutm_source=a": "", "https://x/?UTM_SOURCE=a&utm_source=c?d": "c?d",
        "https://x/?a=1&utm_source=q#&utm_source=z": "q", "https://x/": "", "https://x/?utm_source": "", "https://x/?utm_source=&utm_source=b": "",
    }
    rows = spark.createDataFrame([(c,) for c in cases], "u string").select("u", query_parameter(F.col("u"), "utm_source").alias("v")).collect()
    assert {r.u: r.v for r in rows} == cases


def test_clean_visits_are_complete_distinct_and_stable(spark, scratch):
    page = "https://x/?utm_source=%20VK+&utm_medium=CPC&utm_campaign=a%2"
    at = ts("01-01", "09:00")
    rows = [("a", at, page, " Vk　", None, " ", None), ("a", at, page, "vk", "cpc\n", "a%2", "\t"), ("a", at, page, "vk", "cpm", None, None)]
    rows += [(None, at, page, " X ", None, None, None), ("b", None, page, None, None, None, None)]
    raw = spark.createDataFrame(rows, sessions_df(spark).schema)
    clean = jobs.run_clean_visits(raw, scratch)
    want = [("a", at, page, "vk", "cpc", "a%2", None), ("a", at, page, "vk", "cpm", "a%2", None)]
    assert sorted(map(tuple, clean.collect()), key=str) == want
    assert sorted(map(tuple, ops.clean_visits(clean).collect()), key=str) == want
    quarantined = jobs.StoredTable(spark, f"{scratch}/quarantine").read()
    assert sorted(map(tuple, quarantined.collect()), key=str) == sorted(rows[3:], key=str)


def test_audiences_replace_the_earlier_lists_even_when_empty(spark, scratch, data_dir):
    visits = [paid("a", ts("01-01", "09:00"), "vk"), paid("a", ts("01-01", "09:00"), "yandex"), paid("b", ts("01-01", "09:00"), "yandex")]
    visits += [paid("c", ts("01-01", "09:00"), "vk"), paid("c", ts("01-02", "09:00"), "telegram")]
    lists = jobs.run_retargeting_audiences(sessions_df(spark, visits), leads_df(spark, [(None, "L0", ts("01-01", "09:00"), 1, 10)]), scratch)
    assert sorted((r.utm_source, r.visitor_id) for r in lists.collect()) == [("vk", "a"), ("yandex", "a"), ("yandex", "b")]
    lists = jobs.run_retargeting_audiences(sessions_df(spark, visits), leads_df(spark, [("a", "L1", ts("01-01", "01:00"), 1, 10)]), scratch)
    assert [tuple(r)[:2] for r in lists.collect()] == [("yandex", "b")]
    assert jobs.StoredTable(spark, f"{scratch}/vk").read().count() == 0
    folder = f"{data_dir}/odd"
    assert_same_rows(jobs.retargeting_audiences_job(spark, folder), folder, reports.RETARGETING_AUDIENCES_SQL)


def test_click_models_credit_the_same_total(spark, data_dir):
    rows = q.attribution_models(spark, f"{data_dir}/sf0.01").groupBy("model").agg(F.sum("leads_credit").alias("n")).collect()
    total = {r.model: r.n for r in rows}
    assert [total["last_click"], total["linear"]] == pytest.approx([total["first_click"]] * 2)
    assert 0 < total["last_paid_click"] < total["first_click"]
