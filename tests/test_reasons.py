"""Closing-reason folding and the per-channel closing-reason report on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickcredit import operators as ops
from clickcredit.functions import normalised_reason
from clickcredit.schemas import ATTRIBUTION_COLUMNS

# A made-up call note, long enough that a prefix would merge it with the second note.
LONG_NOTE = "Клиент просил перезвонить; " * 40
OTHER_NOTE = LONG_NOTE + "договор отправлен"


def test_folding_keeps_whole_text(spark):
    raw = [
        ("Не дозвонились",),
        ("  Не дозвонились",),
        ("НЕ ДОЗВОНИЛИСЬ\t",),
        ("Не\n\n дозвонились",),
        ("   ",),
        ("",),
        (None,),
        (LONG_NOTE,),
        (OTHER_NOTE,),
    ]
    df = spark.createDataFrame(raw, "closing_reason string")
    got = [r[0] for r in df.select(normalised_reason().alias("r")).collect()]
    assert got[:4] == ["не дозвонились"] * 4
    assert got[4:7] == [None, None, None]
    assert got[7] == LONG_NOTE.strip().lower()
    assert got[8] == OTHER_NOTE.lower()
    assert got[7] != got[8]


def test_report_counts_each_lead_once_per_source(spark):
    t = dt.datetime(2023, 6, 1, 10, 0)
    later = dt.datetime(2023, 6, 2, 9, 0)
    rows = [
        # Two tied clicks of one visitor give lead l1 two rows; it counts once.
        ("v1", t, "vk", "cpc", "a", "l1", later, 100, "Дорого ", 143),
        ("v1", t, "vk", "cpc", "b", "l1", later, 100, "Дорого ", 143),
        ("v2", t, "vk", "cpc", "a", "l2", later, 50, "дорого", 143),
        # Same lead credited to tied clicks of two sources counts for both.
        ("v3", t, "yandex", "cpc", "a", "l3", later, None, None, 142),
        ("v3", t, "vk", "cpc", "a", "l3", later, None, None, 142),
        # A click without a lead is not a lead.
        ("v4", t, "vk", "cpc", "a", None, None, None, None, None),
    ]
    attributed = spark.createDataFrame(
        rows,
        "visitor_id string, visit_date timestamp, utm_source string, utm_medium string, "
        "utm_campaign string, lead_id string, created_at timestamp, amount long, "
        "closing_reason string, status_id int",
    ).select(*ATTRIBUTION_COLUMNS)
    report = ops.closing_reasons_by_channel(attributed)
    got = sorted(
        (tuple(r) for r in report.orderBy(F.col("utm_source"), F.col("status_id")).collect()),
        key=lambda r: (r[0], r[1]),
    )
    assert got == [
        ("vk", 142, None, 1, None),
        ("vk", 143, "дорого", 2, 150),
        ("yandex", 142, None, 1, None),
    ]
