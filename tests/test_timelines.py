"""Joins of many rows with one value per key: same result as a plain join, whatever the share of one key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.operators import paths
from clickcredit.operators.scores import lead_features
from clickcredit.operators.timelines import join_spread, running_totals
from fixture_tables import leads_df, sessions_df, ts


def _tables(spark):
    """Key "bot" has 500 rows, 300 rows have no key and 50 keys have one row; values have other keys too."""
    key = F.when(F.col("id") < 500, "bot").when(F.col("id") >= 550, None).otherwise(F.col("id").cast("string"))
    rows = spark.range(850).select(key.alias("visitor_id"), (F.col("id") % 7).alias("n"))
    values = spark.range(525, 600).select(F.col("id").cast("string").alias("visitor_id"), F.col("id").alias("value"))
    return rows, values.union(spark.createDataFrame([("bot", 1), (None, 2)], "visitor_id string, value long"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_a_plain_join(spark, how):
    rows, values = _tables(spark)
    spread = join_spread(rows, values, ["visitor_id"], how, most_rows=40)
    plain = rows.join(values, "visitor_id", how)
    assert spread.columns == plain.columns
    assert sorted(map(repr, spread.collect())) == sorted(map(repr, plain.collect()))


def test_values_are_not_broadcast_however_small_their_files_look(spark):
    rows, values = _tables(spark)
    plan = join_spread(rows, values, ["visitor_id"], "left", most_rows=40)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_values_of_rare_keys_are_joined_once(spark):
    rows, values = _tables(spark)
    joined = join_spread(rows, values, ["visitor_id"], "right", most_rows=40)
    # A right join keeps every copy: one for each of the 75 + 2 values, and 12 more for the 500 rows of one key and 7 for 300 without.
    unmatched = joined.where("n IS NULL").count()
    assert unmatched <= 50 + 12 + 8


def test_cohorts_read_visits_once_for_visitors_and_once_for_leads(spark):
    visits = sessions_df(spark, [("a", ts("01-01", "09:00"), "vk", "cpc", "x"), ("a", ts("01-09", "09:00"), "vk", "cpc", "x")])
    leads = leads_df(spark, [("a", "L1", ts("01-09", "10:00"), 5, 142)])
    cohorts = ops.visitor_cohorts(visits, leads)
    assert [tuple(r)[1:] for r in cohorts.orderBy("weeks_since").collect()] == [(0, 1, 1, 0, 0, 0), (1, 1, 1, 1, 1, 5)]
    # Each reading shrinks visits to weeks by the earliest visit; a third would be for the cohorts' sizes.
    plan = cohorts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("min(visit_date") == 2


def test_hourly_totals_are_not_broadcast(spark):
    timeline = spark.createDataFrame([("a", ts("01-01", "09:00"), 1)], "visitor_id string, at timestamp_ntz, n int")
    plan = running_totals(timeline, {"total": F.col("n")})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan


def test_features_of_leads_broadcast_nothing(spark):
    visits = sessions_df(spark, [("a", ts("01-01", "09:00"), "vk", "cpc", "x")])
    features = lead_features(visits, leads_df(spark, [("a", "L1", ts("01-09", "10:00"), 5, 142)]))
    assert "BroadcastExchange" not in features._jdf.queryExecution().executedPlan().toString()
    assert [r.lead_id for r in features.collect()] == ["L1"]


def test_conversion_curves_read_visits_and_leads_once(spark):
    visits = sessions_df(spark, [("a", ts("01-01", "09:00"), "vk", "cpc", "x"), ("a", ts("01-01", "09:00"), "ya", "cpc", "x")])
    leads = leads_df(spark, [("a", "L1", ts("01-01", "08:00"), 5, 142), ("a", "L2", ts("01-03", "08:00"), 5, 142)])
    curves = ops.lead_conversion_curves(visits, leads)
    assert sorted(tuple(r)[:4] for r in curves.collect()) == [("vk", 2, 1, 1), ("ya", 2, 1, 1)]
    assert curves._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 2


def test_equal_steps_of_an_hour_meet_as_one_row(spark):
    visits = [("a", ts("01-01", f"09:{minute:02}"), "vk" if minute % 2 else "ya", "cpc", "x") for minute in range(60)]
    found = paths.visitor_paths(sessions_df(spark, visits * 2), leads_df(spark, [("a", "L1", ts("01-01", "10:00"), 5, 142)]))
    # The first step, both ways between the channels, and the purchase.
    assert found.count() == 4
    vk, ya = (("channel", source, "paid") for source in ("vk", "ya"))
    links = {(tuple(r.origin), tuple(r.target)): r.n for r in paths.path_transitions(found).collect()}
    assert links == {(paths.START, ya): 1, (ya, vk): 30, (vk, ya): 29, (vk, paths.PURCHASE): 1}
