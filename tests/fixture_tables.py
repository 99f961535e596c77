"""A small hand-worked set of visits, leads and spend with known answers.

All rows are made up for the tests. Each row exercises one rule: a superseded
click, a later organic visit, exact repeats, an organic visit tied with the
paid click, NULL keys, a lead before the click, spend on both platforms.
"""

from __future__ import annotations

import datetime as dt

from clickcredit import schemas


def ts(month_day: str, hm: str) -> dt.datetime:
    month, day = (int(x) for x in month_day.split("-"))
    hour, minute = (int(x) for x in hm.split(":"))
    return dt.datetime(2024, month, day, hour, minute)


def day(month_day: str) -> dt.date:
    month, d = (int(x) for x in month_day.split("-"))
    return dt.date(2024, month, d)


SESSIONS = [
    ("a", ts("01-01", "09:00"), "vk", "cpc", "x"),
    ("a", ts("01-02", "10:00"), "yandex", "cpc", "y"),
    ("a", ts("01-03", "08:00"), "google", "organic", None),
    ("b", ts("01-02", "11:00"), "yandex", "cpc", "y"),
    ("b", ts("01-02", "11:00"), "yandex", "cpc", "y"),
    ("c", ts("01-02", "12:00"), "vk", "cpc", "x"),
    ("c", ts("01-02", "12:00"), "google", "organic", None),
    ("d", ts("01-04", "09:00"), "vk", "social", None),
    ("e", ts("01-04", "10:00"), "google", "organic", None),
    ("f", ts("01-04", "11:00"), "direct", None, None),
    (None, ts("01-04", "12:00"), "vk", "cpc", "x"),
    ("g", ts("01-05", "09:00"), "vk", "cpc", "z"),
]

LEADS = [
    ("a", "L1", ts("01-01", "12:00"), 500, 142),
    ("a", "L2", ts("01-05", "09:00"), 1000, 142),
    ("a", "L3", ts("01-02", "10:00"), 50, 143),
    ("b", "L4", ts("01-12", "00:00"), 300, 142),
    ("c", "L5", ts("01-03", "00:01"), None, 143),
    ("d", "L6", ts("01-06", "09:00"), 700, 142),
    ("e", "L7", ts("01-05", "10:00"), 900, 142),
    ("g", "L8", ts("01-05", "08:00"), 200, 142),
]

VK_ADS = [
    (day("01-01"), "vk", "cpc", "x", 40),
    (day("01-02"), "vk", "cpc", "x", 100),
    (day("01-04"), "vk", "social", None, 30),
    (day("01-05"), "vk", "cpc", "z", 80),
]

YA_ADS = [
    (day("01-02"), "yandex", "cpc", "y", 150),
    (day("01-02"), "yandex", "cpc", "y", 51),
    (day("01-02"), "vk", "cpc", "x", 100),
    (day("01-05"), "vk", "cpc", "z", 20),
]


def sessions_df(spark, rows=None):
    rows = SESSIONS if rows is None else rows
    full = [(v, t, f"https://school.example/?v={i}", s, m, c, None) for i, (v, t, s, m, c) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SESSIONS)


def leads_df(spark, rows=None):
    rows = LEADS if rows is None else rows
    full = [
        (lid, v, t, amt, "won" if st == 142 else "lost", st, "group") for (v, lid, t, amt, st) in rows
    ]
    return spark.createDataFrame(full, schemas.LEADS)


def ads_df(spark, rows):
    full = [(1, 10, "campaign", s, m, c, "ad", d, spent) for (d, s, m, c, spent) in rows]
    return spark.createDataFrame(full, schemas.AD_SPEND)


def inputs(spark):
    return sessions_df(spark), leads_df(spark), [ads_df(spark, VK_ADS), ads_df(spark, YA_ADS)]

# Spend that arrives late, on a day that already has clicks.
ADS_ROWS_LATE = [(day("01-02"), "vk", "cpc", "x", 7), (day("01-06"), "vk", "cpc", "z", 3)]
