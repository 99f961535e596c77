"""Incremental updates and streaming refreshes end equal to a full recomputation."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit import streaming
from clickcredit.plans.upsert import (
    build_daily_campaigns,
    build_daily_traffic,
    upsert_daily_campaigns,
    upsert_daily_traffic,
)
from clickcredit.sources.storage import StoredTable
from clickcredit.streaming.maintained import AttributionMaintainer, DailyCampaignMaintainer, tagged_union
from fixture_tables import ADS_ROWS_LATE, LEADS, SESSIONS, VK_ADS, YA_ADS, ads_df, leads_df, sessions_df, ts
from oracle import normalise

# Made-up late arrivals: a later paid click moves visitor "a" to another day,
# a late lead, a late visit on an old day and spend that arrives days late.
LATE_SESSIONS = [
    ("a", ts("01-06", "10:00"), "vk", "cpc", "z"),
    ("c", ts("01-02", "12:00"), "vk", "cpc", "x"),
    ("h", ts("01-01", "23:00"), "telegram", "cpc", "t"),
]
LATE_LEADS = [("a", "L9", ts("01-07", "10:00"), 400, 142), ("h", "L10", ts("01-02", "10:00"), 10, 143)]


def no_rows(df):
    return df.where(F.lit(False))


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_daily_traffic_upsert(spark, scratch):
    old, new = sessions_df(spark), sessions_df(spark, LATE_SESSIONS)
    everything = old.unionByName(new)
    build_daily_traffic(old, scratch)
    upsert_daily_traffic(everything, new, scratch)
    result = upsert_daily_traffic(everything, no_rows(new), scratch)
    assert _rows(result) == _rows(ops.daily_traffic(everything))
    assert StoredTable(spark, scratch).version() == 1


def test_daily_campaigns_upsert_moves_visitors_between_days(spark, scratch):
    s_old, l_old = sessions_df(spark), leads_df(spark)
    ads_old = [ads_df(spark, VK_ADS), ads_df(spark, YA_ADS)]
    s_new, l_new = sessions_df(spark, LATE_SESSIONS), leads_df(spark, LATE_LEADS)
    ads_new = [ads_df(spark, ADS_ROWS_LATE), ads_df(spark, [])]
    s_all, l_all = s_old.unionByName(s_new), l_old.unionByName(l_new)
    ads_all = [a.unionByName(b) for a, b in zip(ads_old, ads_new)]
    build_daily_campaigns(s_old, l_old, ads_old, scratch)
    upsert_daily_campaigns(s_all, l_all, ads_all, s_new, l_new, ads_new, scratch)
    result = upsert_daily_campaigns(
        s_all, l_all, ads_all, no_rows(s_new), no_rows(l_new), [no_rows(a) for a in ads_new], scratch
    )
    assert _rows(result) == _rows(ops.daily_campaigns(s_all, l_all, *ads_all))


def _land(df, landing, table, index):
    staging = f"{landing}/_staging_{table}_{index}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(f"{landing}/{table}", exist_ok=True)
    for name in os.listdir(staging):
        if name.startswith("part-"):
            shutil.move(f"{staging}/{name}", f"{landing}/{table}/{index}-{name}")


def test_streaming_refreshes_match_batch(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    batches = [
        {"sessions": SESSIONS, "leads": LEADS, "vk_ads": VK_ADS, "ya_ads": YA_ADS},
        {"sessions": LATE_SESSIONS, "leads": LATE_LEADS, "vk_ads": ADS_ROWS_LATE, "ya_ads": []},
    ]
    makers = {"sessions": sessions_df, "leads": leads_df, "vk_ads": ads_df, "ya_ads": ads_df}
    refreshes = {
        streaming.refresh_daily_traffic: lambda s, l, a: ops.daily_traffic(s),
        streaming.refresh_daily_leads: lambda s, l, a: ops.daily_leads(l),
        streaming.refresh_last_paid_time: lambda s, l, a: ops.last_paid_time(s),
        streaming.refresh_organic_vs_paid: lambda s, l, a: ops.organic_vs_paid(s),
        streaming.refresh_attribution: lambda s, l, a: ops.attribute_leads(s, l),
        streaming.refresh_daily_campaigns: lambda s, l, a: ops.daily_campaigns(s, l, *a),
    }
    for i, batch in enumerate(batches):
        for table, rows in batch.items():
            _land(makers[table](spark, rows), landing, table, i)
        for j, refresh in enumerate(refreshes):
            refresh(spark, landing, f"{state}/{j}")
    s = sessions_df(spark, SESSIONS + LATE_SESSIONS)
    leads = leads_df(spark, LEADS + LATE_LEADS)
    ads = [ads_df(spark, VK_ADS + ADS_ROWS_LATE), ads_df(spark, YA_ADS)]
    for j, (refresh, batch_query) in enumerate(refreshes.items()):
        got = streaming.current_result(spark, refresh, f"{state}/{j}")
        assert _rows(got) == _rows(batch_query(s, leads, ads)), refresh.__name__


def test_repeated_batches_change_nothing(spark, scratch):
    tables = {
        0: {"sessions": sessions_df(spark, SESSIONS), "leads": leads_df(spark, LEADS), "vk_ads": ads_df(spark, VK_ADS), "ya_ads": ads_df(spark, YA_ADS)},
        1: {"sessions": sessions_df(spark, LATE_SESSIONS), "leads": leads_df(spark, LATE_LEADS), "vk_ads": ads_df(spark, ADS_ROWS_LATE), "ya_ads": ads_df(spark, [])},
    }
    s, leads, *ads = (tables[0][name].union(tables[1][name]) for name in tables[0])
    attribution, campaigns = AttributionMaintainer(f"{scratch}/a"), DailyCampaignMaintainer(f"{scratch}/d")
    # After a failure, a batch comes again with the same rows.
    for batch in (0, 0, 1, 1):
        attribution(tagged_union({name: tables[batch][name] for name in ("sessions", "leads")}), batch)
        campaigns(tagged_union(tables[batch]), batch)
    assert _rows(StoredTable(spark, f"{scratch}/a/attribution").read()) == _rows(ops.attribute_leads(s, leads))
    assert _rows(StoredTable(spark, f"{scratch}/d/daily_campaigns/daily").read()) == _rows(ops.daily_campaigns(s, leads, *ads))


def test_daily_refreshes_recount_only_days_with_new_rows(spark, scratch):
    visits = [("a", ts("01-01", "10:00"), "vk", "cpc", "x"), ("a", ts("01-02", "10:00"), "vk", "cpc", "x")]
    leads = [("a", "L1", ts("01-01", "10:00"), 400, 142), ("a", "L2", ts("01-02", "10:00"), 10, 143)]
    cases = {
        streaming.refresh_daily_traffic: ("sessions", sessions_df, visits),
        streaming.refresh_daily_leads: ("leads", leads_df, leads),
    }
    for refresh, (table, maker, rows) in cases.items():
        landing, state = f"{scratch}/landing", f"{scratch}/{table}"
        parts = []
        for i, arriving in enumerate((rows, rows[1:])):
            _land(maker(spark, arriving), landing, table, i)
            query = refresh(spark, landing, state)
            assert not any(p["stateOperators"] for p in query.recentProgress)
            parts.append(StoredTable(spark, f"{state}/result").manifest().parts)
        changed = [day[-5:] for day in parts[0] if parts[0][day] != parts[1][day]]
        assert changed == ["01-02"]
        assert [r[-1] for r in streaming.current_result(spark, refresh, state).collect()] == [1, 1]


def test_streamed_attribution_keeps_the_last_paid_clicks_instead_of_reading_old_visits(spark, scratch):
    first = [("a", ts("01-01", "10:00"), "vk", "cpc", "x"), ("a", ts("01-03", "10:00"), "vk", "cpc", "y")]
    # A repeat of the last click, an older click, an organic visit and a later click of someone else.
    second = [first[1], first[0], ("a", ts("01-05", "10:00"), "site", "organic", None), ("b", ts("01-04", "10:00"), "vk", "cpc", "x")]
    leads = [("a", "L1", ts("01-02", "10:00"), 5, 142), ("a", "L2", ts("01-06", "10:00"), 7, 143)]
    maintainer = AttributionMaintainer(scratch)
    for i, visits in enumerate((first, second)):
        tables = {"sessions": sessions_df(spark, visits), "leads": leads_df(spark, leads[i:][:1])}
        maintainer(tagged_union(tables), i)
    every = sessions_df(spark, first + second)
    assert _rows(StoredTable(spark, f"{scratch}/clicks").read()) == _rows(ops.last_paid_sessions(every))
    assert _rows(StoredTable(spark, f"{scratch}/attribution").read()) == _rows(ops.attribute_leads(every, leads_df(spark, leads)))
